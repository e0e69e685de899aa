"""Recommendations of products that a user has not clicked yet.

Shoppers tend to browse a few categories and prefer popular products within them, so a product's score for a user is
``P(category | user) * P(product | category)``, with the user's category distribution smoothed towards the global one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickloom.functions.numbers import total
from clickloom.functions.text import null_if_missing_id
from clickloom.functions.times import day_start_seconds
from clickloom.models import DEFAULT_CUTOFF
from clickloom.operators.expansion import repeat_rows, spread
from clickloom.operators.joins import join_summary
from clickloom.operators.ranking import top_k
from clickloom.operators.sequences import with_running_sum
from clickloom.plans.actions import user_actions
from clickloom.plans.products.clicks import filter_product_clicks
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

# Smoothing strength: the global prior counts as this many of the user's own clicks.
PRIOR_CLICKS = 10.0

_GLOBAL_RANKING_KEY = "all"
_TIE_GROUPS = 256
_RANK_BUCKET_SIZE = 16
_USER_PRODUCT_KEY = ("user_id", "product_id")


def recommend(clicks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` unseen products for each user in ``clicks``, among products clicked by any user.

    Products are ranked by popularity within each category and globally; the ``shelf`` column identifies the ranking.
    If a user has clicked n products in a ranking, its best unseen products are within the top n + ``limit``. Scoring
    only those candidates gives exactly the same result as scoring every product, at a cost linear in the clicks.
    """
    interactions = materialize(
        clicks.groupBy("user_id", "product_id").agg(
            F.min(null_if_missing_id(col("click_category_id"))).alias("category_id")
        )
    )
    rankings = materialize(_rank_products_by_popularity(interactions))
    ranked_interactions = interactions.join(rankings.hint("merge"), "product_id")
    interests = materialize(
        ranked_interactions.groupBy("user_id", "shelf").agg(count("*").alias("clicked"))
    )
    max_rank = col("clicked") + limit
    category_score = when(
        col("shelf") != _GLOBAL_RANKING_KEY, col("clicked") * col("shelf_share")
    ).otherwise(0)
    candidates = _join_top_products(interests, rankings, max_rank).select(
        *_USER_PRODUCT_KEY,
        (category_score + PRIOR_CLICKS * col("shop_share")).alias("score"),
    )
    # Union in already clicked products with a null score, so the same aggregation can exclude them.
    pairs = candidates.unionByName(
        interactions.select(*_USER_PRODUCT_KEY), allowMissingColumns=True
    )
    [max_pairs] = interests.agg(total(max_rank + col("clicked"))).first()
    scores = (
        spread(pairs, *_USER_PRODUCT_KEY, expected_rows=max_pairs)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    ranked = top_k(
        scores, ["user_id"], [desc("score"), "product_id"], limit, "product_rank"
    )
    return ranked.select("user_id", "product_rank", "product_id")


def product_recommendations(
    spark: SparkSession, source: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend up to ten unseen products per user, based on clicks before the cutoff."""
    clicks = user_actions(filter_product_clicks(read_actions(spark, source)))
    return recommend(clicks.filter(col("second") < day_start_seconds(cutoff)))


def _join_top_products(
    interests: DataFrame, rankings: DataFrame, max_rank: Column
) -> DataFrame:
    """Join each user interest to the top ``max_rank`` products of its ranking, using rank buckets in the join key."""

    def rank_to_bucket(rank: Column) -> Column:
        return ceil(rank / _RANK_BUCKET_SIZE)

    products = collect_list(
        struct("place", "product_id", "shelf_share", "shop_share")
    ).alias("contents")
    buckets = rankings.groupBy("shelf", rank_to_bucket(col("place")).alias("box")).agg(
        products
    )
    joined = join_summary(
        repeat_rows(interests, rank_to_bucket(max_rank), "box"),
        buckets.hint("merge"),
        ["shelf", "box"],
    )
    return joined.select(*interests.columns, inline("contents")).filter(
        col("place") <= max_rank
    )


def _rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return each product's category and global rank (``place``), with its click share in that ranking and overall."""
    products = interactions.groupBy("product_id").agg(
        count("*").alias("users"), F.min("category_id").alias("category_id")
    )
    category_key = coalesce(col("category_id").cast("string"), lit("none"))
    # Break popularity ties by hash, which splits the long tail into groups that can be ranked in parallel.
    sort_key = (
        pmod(xxhash64("product_id"), lit(_TIE_GROUPS)) - col("users") * _TIE_GROUPS
    )
    ranking_entries = products.select(
        "product_id",
        "users",
        sort_key.alias("standing"),
        lit(1).alias("one"),
        explode(array(category_key, lit(_GLOBAL_RANKING_KEY))).alias("shelf"),
    )
    ranked = with_running_sum(
        ranking_entries,
        ["shelf"],
        ["standing", "product_id"],
        "one",
        "place",
        slice_width=1,
    )
    ranking_totals = ranking_entries.groupBy("shelf").agg(
        F.sum("users").alias("shelf_users")
    )
    return join_summary(ranked, ranking_totals, "shelf").select(
        "shelf",
        "place",
        "product_id",
        (col("users") / col("shelf_users")).alias("shelf_share"),
        try_divide("users", lit(interactions.count())).alias("shop_share"),
    )

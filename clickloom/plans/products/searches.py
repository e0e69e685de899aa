"""Search keyword metrics and search-to-click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, explode

from clickloom.functions.numbers import total
from clickloom.functions.text import is_not_empty
from clickloom.operators.sequences import join_as_of, with_neighbours
from clickloom.plans.actions import session_actions
from clickloom.plans.products.clicks import filter_product_clicks
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions


def filter_searches(actions: DataFrame) -> DataFrame:
    """Filter actions to searches and rename ``search_keyword`` to ``keyword``, leaving the text unchanged."""
    return actions.filter(is_not_empty(col("search_keyword"))).withColumnRenamed(
        "search_keyword", "keyword"
    )


def attribute_clicks_to_searches(clicks: DataFrame, searches: DataFrame) -> DataFrame:
    """Join clicks to the session's latest earlier ``search`` (``second``, ``keyword``), dropping unmatched clicks."""
    search_events = searches.select("session_id", "second", "keyword")
    matched = join_as_of(
        clicks, search_events, ["session_id"], "second", "search", strict=True
    )
    return matched.filter(col("search").isNotNull())


def compute_search_outcomes(actions: DataFrame) -> DataFrame:
    """Count attributed product ``clicks`` (null if none) per distinct search (``session_id``, ``second``, ``keyword``)."""
    session_events = session_actions(actions)
    clicks = (
        filter_product_clicks(session_events)
        .select("session_id", "second", "product_id")
        .distinct()
        .drop("product_id")
    )
    searches = materialize(
        filter_searches(session_events).select("session_id", "second", "keyword")
    )
    attributed_clicks = attribute_clicks_to_searches(clicks, searches).selectExpr(
        "session_id", "search.*", "1 AS clicks"
    )
    combined = searches.unionByName(attributed_clicks, allowMissingColumns=True)
    return combined.groupBy(*searches.columns).agg(F.sum("clicks").alias("clicks"))


def search_keyword_click_through(spark: SparkSession, source: str) -> DataFrame:
    """Report search count and click-through rate per keyword, counting product clicks up to the next search."""
    outcomes = compute_search_outcomes(read_actions(spark, source))
    return outcomes.groupBy("keyword").agg(
        count("*").alias("search_count"),
        total(col("clicks")).alias("click_count"),
        count("clicks").alias("clicked_searches"),
        (count("clicks") / count("*")).alias("click_through_rate"),
    )


def search_refinements(
    spark: SparkSession, source: str, within_seconds: int = 120
) -> DataFrame:
    """Report query refinements after zero-click searches and how often they get a click, to find synonym candidates."""
    outcomes = compute_search_outcomes(read_actions(spark, source)).withColumn(
        "clicked", col("clicks").isNotNull()
    )
    neighbour_specs = {
        f"next_{name}": (name, 1) for name in ("second", "keyword", "clicked")
    }
    return (
        with_neighbours(
            outcomes.drop("clicks"),
            ["session_id"],
            ["second", "keyword"],
            neighbour_specs,
        )
        .filter("NOT clicked AND next_keyword != keyword")
        .filter((col("next_second") - col("second")).between(1, within_seconds))
        .groupBy("keyword", "next_keyword")
        .agg(
            count("*").alias("refinement_count"),
            count_if("next_clicked").alias("clicked_count"),
        )
    )


def frequent_keywords_approx(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Report keywords that make up at least ``min_share`` of all searches, without shuffling the whole vocabulary.

    The first pass builds a Misra-Gries summary with ``2 / min_share`` counters, which has no false negatives. The
    second pass counts only those candidates, so the reported counts are exact.
    """
    keywords = filter_searches(read_actions(spark, source)).select("keyword")
    summary = keywords.freqItems(["keyword"], min_share / 2)
    candidates = broadcast(
        summary.select(explode("keyword_freqItems").alias("candidate"))
    )
    counts = (
        keywords.join(candidates, col("keyword") == col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    report = counts.selectExpr(
        "inline(collect_list(struct(candidate AS keyword, count AS approx_count)))",
        "sum(count) AS total_searches",
    )
    return report.filter(
        col("keyword").isNotNull()
        & (col("approx_count") / col("total_searches") >= min_share)
    )

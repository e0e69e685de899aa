"""Classification of search keywords into categories, trained on the clicks that follow each search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from clickloom.functions.numbers import total
from clickloom.functions.times import day_start_seconds
from clickloom.models import DEFAULT_CUTOFF
from clickloom.operators.joins import join_summary
from clickloom.plans.actions import has_id, session_actions
from clickloom.plans.products.searches import (
    attribute_clicks_to_searches,
    filter_searches,
)
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions

# Pseudo-count of negative examples added when computing a feature's confidence.
CONFIDENCE_SMOOTHING = 2.0


def extract_keyword_features(keyword: Column) -> Column:
    """Extract a keyword's features: its exact text, words, word prefixes and a fallback shared by all keywords.

    Words are lower-cased, with repeated letters collapsed and combining accents removed, so variants share features.
    """
    normalized = regexp_replace(
        regexp_replace(lower(keyword), r"\p{M}", ""), r"(\p{L})\1+", "$1"
    )
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    stems = regexp_extract_all(normalized, lit(r"(?<![\p{L}\p{N}])\p{L}{6}"), 0)
    return array_distinct(
        concat(array(lit(""), concat(lit("="), keyword)), words, stems)
    )


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn a decision list from weighted examples: the top category and its ``confidence`` per feature (``clue``)."""
    category_counts = (
        examples.select(
            explode(extract_keyword_features(col("keyword"))).alias("clue"),
            "category_id",
            "examples",
        )
        .groupBy("clue", "category_id")
        .agg(F.sum("examples").alias("examples"))
    )
    return category_counts.groupBy("clue").agg(
        _top_category_by("examples"),
        (F.max("examples") / (F.sum("examples") + CONFIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
    )


def classify(keywords: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``category_id`` of the highest-confidence matching rule. Rows in ``keywords`` must be distinct."""
    matched = join_summary(
        keywords.withColumn("clue", explode(extract_keyword_features(col("keyword")))),
        rules,
        "clue",
        "left",
    )
    return (
        matched.fillna(0, "confidence")
        .groupBy(*keywords.columns)
        .agg(_top_category_by("confidence"))
    )


def keyword_category_model(
    spark: SparkSession, source: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on clicks before the cutoff and predict a category for each keyword that leads to a click after it."""
    actions = session_actions(read_actions(spark, source))
    clicks = (
        actions.filter(has_id("click_category_id"))
        .groupBy("session_id", "second", col("click_category_id").alias("category_id"))
        .count()
    )
    examples = materialize(
        attribute_clicks_to_searches(materialize(clicks), filter_searches(actions))
        .groupBy(
            "search.keyword",
            "category_id",
            (col("second") < day_start_seconds(cutoff)).alias("is_training"),
        )
        .agg(F.sum("count").alias("examples"))
    )
    test_examples = total(col("examples"), ~col("is_training"))
    test_keywords = (
        examples.groupBy("keyword")
        .agg(test_examples.alias("test_examples"), bool_or("is_training").alias("seen"))
        .filter(col("test_examples") > 0)
    )
    return classify(test_keywords, learn_rules(examples.filter("is_training")))


def _top_category_by(score_col: str) -> Column:
    return min_by("category_id", struct(-col(score_col), "category_id")).alias(
        "category_id"
    )

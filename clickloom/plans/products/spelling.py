"""Spelling corrections that map mistyped search keywords to common ones.

Two terms have edit distance 1 if and only if they share a *pattern*: a prefix and a suffix with at most one character
between them. Selecting the most searched term per pattern avoids generating or comparing term pairs.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    count_distinct,
    desc,
    explode,
    length,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    translate,
    trim,
    xxhash64,
)

from clickloom.functions.text import is_not_empty
from clickloom.operators.expansion import spread
from clickloom.plans.actions import has_session
from clickloom.plans.products.searches import filter_searches
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_actions


def count_search_terms(actions: DataFrame) -> DataFrame:
    """Count distinct sessions per ``term``, the keyword with spaces trimmed and ASCII letters lowercased."""
    term = translate(trim("keyword"), ascii_uppercase, ascii_lowercase).alias("term")
    searches = (
        filter_searches(actions)
        .filter(has_session())
        .select(term, "session_id")
        .filter(is_not_empty(col("term")))
    )
    return searches.groupBy("term").agg(
        count_distinct("session_id").alias("session_count")
    )


def suggest_corrections(terms: DataFrame, min_ratio: float) -> DataFrame:
    """Map each term to the most searched term one edit away, if it has at least ``min_ratio`` times as many sessions.

    An edit inserts, deletes or replaces one code point. Ties are broken lexicographically; corrections are not chained.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a correction must be more common than its term, so the ratio must exceed 1"
        )
    # Assign ids in rank order so that the pattern rows of a long term do not need to carry its text.
    ranked_terms = terms.orderBy(desc("session_count"), "term")
    indexed_terms = materialize(
        ranked_terms.withColumn("number", monotonically_increasing_id())
    )
    # A pattern matches at most one term per code point, which bounds the window partition size.
    top_term = F.min(struct("number", "session_count")).over(
        Window.partitionBy("beginning", "end")
    )
    best_matches = (
        _hash_edit_patterns(indexed_terms)
        .withColumn("leader", top_term)
        .filter(col("leader.session_count") >= min_ratio * col("session_count"))
        .groupBy("number")
        .agg(F.min("leader.number").alias("chosen"))
    )
    candidates = indexed_terms.selectExpr(
        "number AS chosen", "term AS correction", "session_count AS correction_sessions"
    )
    corrections = best_matches.join(indexed_terms, "number").join(candidates, "chosen")
    return corrections.select(
        "term", "session_count", "correction", "correction_sessions"
    )


def keyword_spelling_corrections(
    spark: SparkSession, source: str, min_ratio: float = 5
) -> DataFrame:
    """Map mistyped keywords to the much more common keyword one edit away, for search suggestions and task criteria."""
    return suggest_corrections(
        count_search_terms(read_actions(spark, source)), min_ratio
    )


def _hash_edit_patterns(terms: DataFrame) -> DataFrame:
    """Hash the prefix (``beginning``) and suffix (``end``) of every pattern of every term.

    Each hash is the XOR of per-character hashes, which include the offset from the term's start (prefix) or end
    (suffix). A cumulative XOR therefore yields all patterns in time linear in the term's length.
    """
    # Append an empty character to cover insertions at the end of the term.
    characters = posexplode(array_append(split("term", ""), "")).alias(
        "place", "character"
    )
    terms_with_length = spread(terms, "number").withColumn("length", length("term"))
    exploded = terms_with_length.select("number", "session_count", "length", characters)
    forward_hash = xxhash64("character", "place")
    backward_hash = xxhash64("character", col("length") - col("place"))
    term_window = Window.partitionBy("number").orderBy("place")
    running_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashed = exploded.withColumns(
        {
            "beginning": bit_xor(forward_hash)
            .over(running_window)
            .bitwiseXOR(forward_hash),
            "rest": bit_xor(backward_hash)
            .over(full_window)
            .bitwiseXOR(bit_xor(backward_hash).over(running_window)),
        }
    )
    suffix_hashes = array("rest", col("rest").bitwiseXOR(backward_hash))
    return hashed.select(
        "number", "session_count", "beginning", explode(suffix_hashes).alias("end")
    )

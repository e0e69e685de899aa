"""An exact similarity join for sets stored as one row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    xxhash64,
)

from clickloom.operators.expansion import spread
from clickloom.operators.joins import join_summary
from clickloom.sources.scratch import materialize

ROWS_PER_TILE = 256

_CLASSES_PER_OCTAVE = 64
_ROUNDING_TOLERANCE = 1e-9


def similar_sets(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Find all pairs ``set_a < set_b`` with a ``jaccard`` of at least ``threshold``, and their ``shared`` item count.

    ``members`` has the columns ``set_id`` and ``item``. Identical sets are deduplicated to one representative.
    Candidate pairs of representatives are found by prefix filtering, verified, and then expanded to the original sets.
    Sets are never collected into a single row, so they can be of any size.
    """
    members = materialize(members.distinct())
    sets = materialize(_with_representatives(members, min_size))
    representatives = sets.filter(col("set_id") == col("representative"))
    items = materialize(
        members.join(representatives.select("set_id", "size"), "set_id")
    )
    similar = _compute_jaccard(_find_candidate_pairs(items, threshold), items).filter(
        col("jaccard") >= threshold
    )
    identical = representatives.filter(col("copies") > 1).selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS shared", "1D AS jaccard"
    )
    return _expand_representatives(similar.unionByName(identical), sets)


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's size, with the smallest id and the count of the sets sharing its 128-bit fingerprint."""
    fingerprint = ["size", "high", "low"]
    hashes = [
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    ]
    sets = (
        members.groupBy("set_id")
        .agg(count("*").alias("size"), *hashes)
        .filter(col("size") >= min_size)
    )
    groups = sets.groupBy(*fingerprint).agg(
        F.min("set_id").alias("representative"), count("*").alias("copies")
    )
    return join_summary(sets, groups, fingerprint).select(
        "set_id", "size", "representative", "copies"
    )


def _find_candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets of compatible size that share one of their least frequent items.

    Two sets that meet the threshold must share an item among the first ``size - ceil(threshold * size) + 1`` of each
    (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Items are ordered by a few thousand frequency
    classes rather than individually, which bounds each set's window. Including a whole class only lengthens a prefix.
    """
    log_frequency = floor(log2(count("*")))
    frequency_class = log_frequency * _CLASSES_PER_OCTAVE + pmod(
        xxhash64("item"), lit(_CLASSES_PER_OCTAVE)
    )
    classified_items = join_summary(
        items, items.groupBy("item").agg(frequency_class.alias("class")), "item"
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("set_id").orderBy("class")
    ) - col("count")
    prefix_classes = (
        classified_items.groupBy("set_id", "size", "class")
        .count()
        .withColumn("rarer", preceding_count)
        .filter(col("rarer") <= (1 - threshold + _ROUNDING_TOLERANCE) * col("size"))
    )
    prefixes = materialize(
        classified_items.join(prefix_classes, ["set_id", "class"], "left_semi").drop(
            "class"
        )
    )

    # Salt the self-join so that no single task compares all the sets that share a prefix item.
    item_counts = prefixes.groupBy("item").count().filter(col("count") > 1)
    tiled = join_summary(prefixes, item_counts, "item").withColumn(
        "tiles", ceil(col("count") / ROWS_PER_TILE)
    )
    salted = tiled.selectExpr(
        "item",
        "pmod(xxhash64(set_id), tiles) AS tile",
        "set_id AS set_a",
        "size AS size_a",
    )
    replicas = tiled.selectExpr(
        "item",
        "explode(sequence(0, tiles - 1)) AS tile",
        "set_id AS set_b",
        "size AS size_b",
    )
    size_filter = least("size_a", "size_b") >= (
        threshold - _ROUNDING_TOLERANCE
    ) * greatest("size_a", "size_b")
    pairs = salted.join(replicas, ["item", "tile"]).filter(
        (col("set_a") < col("set_b")) & size_filter
    )
    return pairs.select(
        "set_a", "set_b", (col("size_a") + col("size_b")).alias("both_sizes")
    ).distinct()


def _compute_jaccard(candidates: DataFrame, items: DataFrame) -> DataFrame:
    overlaps = (
        candidates.join(items.select(col("set_id").alias("set_a"), "item"), "set_a")
        .join(
            items.select(col("set_id").alias("set_b"), "item"),
            ["set_b", "item"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
    )
    return overlaps.withColumn(
        "jaccard", col("shared") / (col("both_sizes") - col("shared"))
    ).drop("both_sizes")


def _expand_representatives(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each representative to all the sets it represents, repartitioning between the two joins."""

    def get_copies(side: str) -> DataFrame:
        return sets.select(
            col("representative").alias(f"set_{side}"),
            col("set_id").alias(f"copy_{side}"),
        )

    expanded = spread(pairs.join(get_copies("a"), "set_a"), "copy_a", "set_b").join(
        get_copies("b"), "set_b"
    )
    return expanded.filter(
        (col("set_a") != col("set_b")) | (col("copy_a") < col("copy_b"))
    ).select(
        least("copy_a", "copy_b").alias("set_a"),
        greatest("copy_a", "copy_b").alias("set_b"),
        "shared",
        "jaccard",
    )

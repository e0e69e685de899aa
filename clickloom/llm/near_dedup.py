"""Near-duplicate clustering with DartMinHash signatures, LSH banding and exact verification.

Each document is represented as a bag of word shingles weighted by count. Identical bags are deduplicated into one
*node*, and nodes whose signatures match on a band share a bucket. Buckets are neither capped nor expanded into all
pairs:

1. Prune nodes that cannot reach the threshold because too many of their shingles occur in no other candidate. This
   empties the buckets caused by shared boilerplate.
2. Compare each bucket member with the bucket's *hub*, the node with the lowest fraction of exclusive shingles. This
   links a group of near-duplicates with one comparison per member.
3. Compare members that do not match their hub with all of the hub's other members. This runs in tiles of bounded
   size, each of which returns a spanning forest of its links.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.arrays import (
    derive_hashes,
    to_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from clickloom.llm.corpus import (
    annotate,
    map_chunks,
    row_key,
    doc_order_key,
    make_table_builder,
    sanitize_text,
    workspace,
)
from clickloom.llm.darts import dart_minhash_signatures
from clickloom.llm.texts import Texts, Words
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import join_summary
from clickloom.sources.scratch import materialize

# Ensures that a similarity equal to the threshold matches despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12
_MAX_MATRIX_ENTRIES = 2**22
_MIN_TILE_LOAD = 256


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Return each document's ``class_id`` (the smallest ``doc_id`` in its class), ``class_size`` and ``is_duplicate``.

    Two documents are linked if the weighted Jaccard similarity of their shingle counts is at least ``threshold``. A
    class is a connected component, and all but one of its documents are marked as duplicates. Every link is verified;
    the false negative probability is ``(1 - similarity ** band_size) ** bands``, below 1 in 20 million by default.

    Case and punctuation are ignored, and long text is not truncated. A text with fewer than ``shingle_words`` words
    forms a single shingle, and texts without words match only exact duplicates. Null text is treated as empty. Rows
    with the same id and text produce one result row, and empty input gives empty output. Null ids sort last within a
    class, and ties on id are broken by hash. Other columns are ignored, regardless of their names.
    """
    return _assign_classes(
        docs, threshold, shingle_words, bands, band_size, tile_shingles
    ).drop("row_key")


def remove_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Keep one row, with all its columns, from each class found by :func:`near_duplicate_classes`."""
    classes = _assign_classes(
        docs, threshold, shingle_words, bands, band_size, tile_shingles
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return keyed_docs.join(
        classes.filter("NOT is_duplicate"), "row_key", "left_semi"
    ).select("row.*")


def _assign_classes(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    bands: int,
    band_size: int,
    tile_shingles: int,
) -> DataFrame:
    threshold -= _ROUNDING_TOLERANCE
    keyed_docs = docs.select("doc_id", row_key(), sanitize_text())
    compute_sketches = partial(
        _compute_sketches, shingle_words=shingle_words, bands=bands, band_size=band_size
    )
    with workspace(docs.sparkSession) as store:
        # row_bytes is high because a signature needs about a thousand darts even for a short text.
        sketches = store(
            annotate(
                keyed_docs,
                compute_sketches,
                "bag binary, bands array<bigint>",
                ["row_key"],
                row_bytes=8192,
            )
        )
        nodes = store(
            sketches.dropDuplicates(["bag"]).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        bucket_entries = nodes.select("node", explode("bands").alias("bucket"))
        collision_buckets = bucket_entries.groupBy("bucket").count().filter("count > 1")
        collisions = store(
            join_summary(bucket_entries, collision_buckets, "bucket", "left_semi")
        )

        candidates = nodes.select("node", "row_key").join(
            collisions.select("node").distinct(), "node"
        )
        texts = (
            keyed_docs.select("row_key", "text")
            .dropDuplicates(["row_key"])
            .join(candidates, "row_key")
        )
        build_bags = partial(_build_shingle_bags, shingle_words=shingle_words)
        bags = store(
            map_chunks(
                texts, build_bags, "node bigint, weight bigint, cells array<bigint>"
            )
        )

        eligible_entries = store(
            collisions.join(_compute_exclusive_weights(bags, threshold), "node")
        )
        members = store(_compare_with_hubs(eligible_entries, bags, threshold))
        hub_links = members.filter("linked").select("node", "hub")
        roots = connected_components(
            hub_links.union(
                _find_links_by_tile(members, bags, threshold, tile_shingles)
            )
        )

        labels = nodes.join(roots, "node", "left").select(
            "bag", coalesce("root", "node").alias("root")
        )
        assignments = store(sketches.drop("bands").distinct().join(labels, "bag"))
        canonical_doc = F.min(struct(doc_order_key(), "row_key", "doc_id")).alias(
            "first"
        )
        summary = assignments.groupBy("root").agg(
            canonical_doc, count("*").alias("class_size")
        )
        columns = (
            "doc_id",
            "first.doc_id AS class_id",
            "class_size",
            "row_key != first.row_key AS is_duplicate",
        )
        return materialize(
            join_summary(assignments, summary, "root").selectExpr(*columns, "row_key")
        )


def _compute_exclusive_weights(bags: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes that could reach the threshold, with their total (``weight``) and exclusive (``private``) weights."""
    by_cell = bags.select("node", explode("cells").alias("cell")).groupBy("cell")
    exclusive_cells = by_cell.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    exclusive_weights = exclusive_cells.groupBy("node").agg(count("*").alias("private"))
    weights = (
        bags.select("node", "weight")
        .join(exclusive_weights, "node", "left")
        .fillna({"private": 0})
    )
    return weights.filter(col("weight") - col("private") >= threshold * col("weight"))


def _compare_with_hubs(
    bucket_entries: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of each ``hub``'s buckets, with their ``weight`` and whether they are ``linked`` to it."""
    weight = col("weight")
    exclusive_weight = col("private")
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min(struct(exclusive_weight / weight, "node"))["node"].alias("hub"),
        F.min(weight).alias("least_weight"),
        F.min(exclusive_weight).alias("least_private"),
    )
    # Lower bound on the union size: it contains all of one bag plus the exclusive part of the other.
    min_union_size = greatest(
        weight + col("least_private"), col("least_weight") + exclusive_weight
    )
    pairs = (
        join_summary(bucket_entries, buckets, "bucket")
        .filter(
            (col("node") != col("hub"))
            & (weight - exclusive_weight >= threshold * min_union_size)
        )
        .select("hub", "node")
        .distinct()
    )
    hubs = bags.selectExpr("node AS hub", "cells AS hub_cells")
    intersection_size = size(array_intersect("cells", "hub_cells"))
    is_linked = _meets_jaccard_threshold(
        intersection_size, weight + size("hub_cells"), threshold
    ).alias("linked")
    return (
        pairs.join(bags, "node")
        .join(hubs, "hub")
        .select("hub", "node", "weight", is_linked)
    )


def _find_links_by_tile(
    members: DataFrame, bags: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Compare each unlinked member with its hub's other members and return a spanning forest of links per tile."""
    load = greatest("weight", lit(_MIN_TILE_LOAD))
    is_unlinked = ~col("linked")
    grids = members.groupBy("hub").agg(
        ceil(F.sum(when(is_unlinked, load)) / tile_shingles).alias("rows"),
        ceil(F.sum(load) / tile_shingles).alias("columns"),
        count("*").alias("members"),
    )
    row, column = (
        pmod(xxhash64("node"), col(count_col)) for count_col in ("rows", "columns")
    )

    def make_tile_struct(row: Column, column: Column, is_left: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_left).alias("is_left")
        )

    right_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda i: make_tile_struct(i, column, False)
    )
    left_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda j: make_tile_struct(row, j, True)
    )
    tiles = (
        join_summary(members, grids.filter("rows > 0 AND members > 1"), "hub")
        .join(bags.drop("weight"), "node")
        .select(
            "hub",
            "node",
            "cells",
            inline(
                when(is_unlinked, concat(left_tiles, right_tiles)).otherwise(
                    right_tiles
                )
            ),
        )
    )
    schema = "node bigint, root bigint"
    build_table = make_table_builder(schema)
    return tiles.groupBy("hub", "row", "column").applyInArrow(
        lambda tile: build_table(_build_spanning_forest(tile, threshold)), schema
    )


def _meets_jaccard_threshold(intersection_size, total_weight, threshold: float):
    """Check ``intersection_size / (total_weight - intersection_size) >= threshold`` for columns or arrays."""
    return intersection_size * (1 + threshold) >= total_weight * threshold


def _build_spanning_forest(tile: pa.Table, threshold: float) -> list[np.ndarray]:
    """Compare a tile's left and right bags exactly, and link each node to the smallest node in its component."""
    nodes = tile["node"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    weights = pc.list_value_length(tile["cells"]).to_numpy()
    intersection_sizes = _count_intersections(
        pc.list_flatten(tile["cells"]).to_numpy(),
        sizes_to_parent_indices(weights),
        is_left,
    )
    left, right = np.nonzero(
        _meets_jaccard_threshold(
            intersection_sizes,
            np.add.outer(weights[is_left], weights[~is_left]),
            threshold,
        )
    )
    left = np.flatnonzero(is_left)[left]
    right = np.flatnonzero(~is_left)[right]

    roots = nodes.copy()
    while np.any(roots[left] != roots[right]):
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return [nodes[roots != nodes], roots[roots != nodes]]


def _count_intersections(
    cells: np.ndarray, bag_idx: np.ndarray, is_left: np.ndarray
) -> np.ndarray:
    """Count the cells shared by each pair of left and right bags by multiplying their incidence matrices."""
    _, cell_idx, cell_counts = np.unique(cells, return_inverse=True, return_counts=True)
    left_counts = np.bincount(cell_idx, is_left[bag_idx])
    is_shared = (left_counts > 0) & (left_counts < cell_counts)
    bag_idx = bag_idx[is_shared[cell_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[cell_idx[is_shared[cell_idx]]]

    intersection_sizes = np.zeros((is_left.sum(), (~is_left).sum()))
    num_cols = is_shared.sum()
    block_width = max(1, _MAX_MATRIX_ENTRIES // len(is_left))
    for start in range(0, num_cols, block_width):
        incidence = np.zeros(
            (len(is_left), min(block_width, num_cols - start)), np.float32
        )
        in_block = (col_idx >= start) & (col_idx < start + block_width)
        incidence[bag_idx[in_block], col_idx[in_block] - start] = 1
        intersection_sizes += incidence[is_left] @ incidence[~is_left].T
    return intersection_sizes


def _count_shingles(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingle hashes, their counts, and the document offsets."""
    words = Words(texts)
    # Pad each document so that a short text still produces one complete shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], shingle_words), 0)
    window_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    sizes = np.maximum(words.counts - shingle_words + 1, 1)
    shingles = window_hashes[
        concat_ranges(words.offsets[:-1] + shingle_words * np.arange(len(texts)), sizes)
    ]

    offsets = sizes_to_offsets(sizes)
    for doc_idx in np.flatnonzero(words.counts == 0):
        start, end = texts.offsets[doc_idx : doc_idx + 2]
        shingles[offsets[doc_idx]] = xxhash.xxh3_64_intdigest(texts.data[start:end])
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )


def _compute_sketches(
    texts: Texts, shingle_words: int, bands: int, band_size: int
) -> list:
    """Return each document's bag digest and the LSH bucket for each band of its signature."""
    shingles, counts, offsets = _count_shingles(texts, shingle_words)
    entry_hashes = derive_hashes(shingles, counts).data
    digests = [
        xxhash.xxh3_128_digest(entry_hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    buckets = np.tile(np.arange(bands, dtype=np.uint64), len(texts))
    for minhashes in (
        dart_minhash_signatures(shingles, counts, offsets, bands * band_size)
        .reshape(-1, band_size)
        .T
    ):
        buckets = mix64(mix64(buckets) + minhashes)
    return [
        digests,
        to_list_array(bands * np.arange(len(texts) + 1), buckets.view(np.int64)),
    ]


def _build_shingle_bags(chunk: pa.Table, shingle_words: int) -> list:
    """Encode each bag as a set with one hash (*cell*) per shingle occurrence, so set Jaccard equals weighted Jaccard."""
    shingles, counts, offsets = _count_shingles(Texts(chunk["text"]), shingle_words)
    cells = derive_hashes(np.repeat(shingles, counts), concat_ranges(0, counts))
    cell_offsets = sizes_to_offsets(counts)[offsets]
    return [
        chunk["node"],
        np.diff(cell_offsets),
        to_list_array(cell_offsets, cells.view(np.int64)),
    ]

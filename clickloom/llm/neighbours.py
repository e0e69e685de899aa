"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Vectors and queries are sorted along several Hilbert curves using range partitioning. A query's candidates are the
vectors within a window of its position on any curve; they are scored exactly, merged and ranked. The required window
size depends on the data, so it is calibrated by running a brute-force search for a bounded sample of queries and
choosing the smallest window that reaches the target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    first,
    forall,
    hypot,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    zip_with,
)

from clickloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from clickloom.llm.corpus import hash128, make_table_builder, workspace
from clickloom.llm.hilbert import curve_keys
from clickloom.operators.joins import join_summary
from clickloom.operators.ranking import top_k
from clickloom.sources.frames import create_small_df
from clickloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_SCORED_SCHEMA = "query binary, point binary, first_id bigint, score double"
_LEAST_BLOCK = 128
_BLOCK_NUMBERS = 2**21
_SCORES_AT_ONCE = 2**20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 4,
    axes: int = 16,
    recall: float = 0.95,
    sample_queries: int = 256,
    window: int | None = None,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product within each query's search windows, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, ``rank``
    (1-based), ``vec_id`` and the exact ``score`` in double precision. Ties are broken by the smaller id.

    Each of the ``curves`` uses a projection onto ``axes`` dimensions. A query searches at least ``window`` positions in
    each direction. If omitted, the window is fitted to reach ``recall`` on up to ``sample_queries`` queries and logged.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Shorter vectors are zero-padded. An id with multiple rows appears once, with its best score. If either input
    is empty, the result is empty.
    """
    spark = vectors.sparkSession
    vectors = _prepare_vectors(vectors, is_query=False)
    queries = _prepare_vectors(queries, is_query=True)
    with workspace(spark) as store:
        # Deduplicate identical vectors into one point so that they cannot fill a window or skew a task.
        by_point = vectors.unionByName(queries).groupBy("point", "is_query")
        points = store(
            by_point.agg(
                first("embedding").alias("embedding"), F.min("vec_id").alias("first_id")
            )
        )
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        num_points, num_queries, dimensions, radius = points.agg(
            count("*"),
            count_if("is_query"),
            F.max(F.size("embedding")),
            F.max(when(~col("is_query"), norm)),
        ).first()
        if num_queries in (0, num_points):
            return create_small_df(spark, [], _RESULT_SCHEMA)

        key_fn = partial(
            _compute_curve_keys,
            dimensions=dimensions,
            radius=radius,
            curves=curves,
            axes=axes,
        )
        positions = store(
            _compute_curve_positions(
                _map_batches(points, key_fn, "curve int, key binary, point binary"),
                num_points,
                store,
            )
        )
        # Fetch one extra neighbour to allow for the self-match.
        score_fn = partial(_score_top_k_pairs, dimensions=dimensions, k=k + 1)
        if window is None:
            window = _fit_window(
                points, positions, score_fn, k + 1, recall, sample_queries
            )
            log.info(
                "windows reach %d of %d places either way for a recall of %g",
                window,
                num_points,
                recall,
            )

        block_size = max(_LEAST_BLOCK, min(window // 4, _BLOCK_NUMBERS // dimensions))
        candidates = _search_windows(
            points.join(positions, "point"),
            score_fn,
            num_points,
            max(window, 2 * (k + 1)),
            block_size,
        )
        return materialize(
            _rank_ids(_top_k_per_query(candidates, k + 1), vectors, queries, k)
        )


def _prepare_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_df = df.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.withColumns(
        {"is_query": lit(is_query), "point": hash128(lit(is_query), "embedding")}
    )


def _compute_curve_positions(
    keys: DataFrame, num_points: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``point`` with ``places``, its zero-based position among the ``num_points`` points on each curve."""
    sort_cols = ("curve", "key", "point")
    sorted_keys = keys.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = store(
        sorted_keys.select(
            "curve", "point", monotonically_increasing_id().alias("number")
        )
    )
    # The generated ids are consecutive within a partition, so one shift per partition gives a global index.
    indexed = indexed.withColumn("range", shiftright("number", 33))
    partition_stats = sorted(
        indexed.groupBy("range").agg(F.min("number"), count("*")).collect()
    )
    offsets = sizes_to_offsets([size for _, _, size in partition_stats]).tolist()
    shifts = [
        (partition_id, offset - min_id)
        for (partition_id, min_id, _), offset in zip(
            partition_stats, offsets, strict=False
        )
    ]
    shifted = indexed.join(
        broadcast(
            create_small_df(keys.sparkSession, shifts, "range bigint, shift bigint")
        ),
        "range",
    )
    position = (
        col("number") + col("shift") - col("curve").cast("bigint") * num_points
    ).alias("place")
    return shifted.groupBy("point").agg(
        sort_array(collect_list(struct("curve", position)))["place"].alias("places")
    )


def _fit_window(
    points: DataFrame,
    positions: DataFrame,
    score_fn: Callable,
    k: int,
    recall: float,
    sample_size: int,
) -> int:
    """Return the smallest window that reaches ``recall`` for a sample of queries, counting matches on any curve."""
    sample = points.filter("is_query").orderBy("point").limit(sample_size).toArrow()
    ground_truth = _top_k_per_query(
        _map_batches(
            points.filter("NOT is_query"), partial(score_fn, sample), _SCORED_SCHEMA
        ),
        k,
    )
    curve_distances = zip_with(
        "places",
        "query_places",
        lambda point_pos, query_pos: F.abs(point_pos - query_pos),
    )
    query_positions = positions.toDF("query", "query_places").join(
        broadcast(ground_truth), "query"
    )
    min_distances = (
        positions.join(broadcast(query_positions), "point")
        .select(array_min(curve_distances))
        .toArrow()[0]
        .to_numpy()
    )
    # Adjust the quantile so that self-matches, which are always found, do not count towards recall.
    return int(np.quantile(min_distances, recall + (1 - recall) / k, method="higher"))


def _search_windows(
    points: DataFrame, score_fn: Callable, num_points: int, window: int, block_size: int
) -> DataFrame:
    """Split each curve into fixed-size blocks and score each block against the queries whose windows overlap it."""
    curve_points = points.select(
        "point",
        "is_query",
        "embedding",
        "first_id",
        posexplode("places").alias("curve", "place"),
    )
    curve_points = curve_points.withColumn(
        "reach", when(col("is_query"), window).otherwise(0)
    )
    overlapping_blocks = expr(
        f"sequence(greatest(place - reach, 0) div {block_size}, least(place + reach, {num_points - 1}) div {block_size})"
    )
    build_table = make_table_builder(_SCORED_SCHEMA)

    def score_block(tile: pa.Table) -> pa.Table:
        return build_table(
            score_fn(
                tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
            )
        )

    # Split each block's queries by curve segment to keep group sizes bounded for any window size.
    segment_size = 16 * block_size
    query_segments = expr(
        f"sequence(greatest(block * {block_size} - {window}, 0) div {segment_size},"
        f" least((block + 1) * {block_size} + {window}, {num_points - 1}) div {segment_size})"
    )
    origins = when(col("is_query"), array(expr(f"place div {segment_size}"))).otherwise(
        query_segments
    )
    tiles = curve_points.withColumn("block", explode(overlapping_blocks)).withColumn(
        "origin", explode(origins)
    )
    return (
        tiles.drop("place", "reach")
        .groupBy("curve", "block", "origin")
        .applyInArrow(score_block, _SCORED_SCHEMA)
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_k(
        scored.distinct(), ["query"], [desc("score"), "first_id", "point"], k, "rank"
    ).drop("rank")


def _rank_ids(
    candidates: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Expand point pairs into ranked id pairs. Among duplicate vectors, only the smallest ids can be in the top ``k``."""
    sort_cols = [desc("score"), "vec_id"]
    vector_ids = top_k(
        vectors.select("point", "vec_id").distinct(),
        ["point"],
        ["vec_id"],
        k + 1,
        "rank",
    ).drop("rank")
    nearest = top_k(
        join_summary(candidates, vector_ids, "point"),
        ["query"],
        sort_cols,
        k + 1,
        "rank",
    )
    query_ids = queries.selectExpr("point AS query", "vec_id AS query_id").distinct()
    pairs = join_summary(query_ids, nearest, "query").filter("vec_id != query_id")
    max_scores = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top_k(max_scores, ["query_id"], sort_cols, k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _map_batches(
    df: DataFrame, batch_fn: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from build_table(batch_fn(pa.table(batch))).to_batches()

    return df.mapInArrow(process_partition, schema)


def _to_embedding_matrix(points: pa.Table, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(points["embedding"]).to_numpy()
    matrix = np.zeros((len(points), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        points["embedding"]
    ).to_numpy()
    return matrix


def _compute_curve_keys(
    points: pa.Table, dimensions: int, radius: float, curves: int, axes: int
) -> list:
    vectors = _to_embedding_matrix(points, dimensions)
    is_query = points["is_query"].to_numpy()
    # Rescaling a query does not change the ranking of its neighbours.
    vectors[is_query] *= radius / np.hypot.reduce(
        vectors[is_query], axis=1, keepdims=True, initial=0
    )
    keys = [
        key.tobytes()
        for curve in range(curves)
        for key in curve_keys(vectors, radius, axes, curve)
    ]
    return [
        sizes_to_parent_indices(np.full(curves, len(points))),
        keys,
        pa.concat_arrays(points["point"].chunks * curves),
    ]


def _score_top_k_pairs(
    queries: pa.Table, points: pa.Table, dimensions: int, k: int
) -> list:
    """Return the ``k`` highest-scoring points for each query."""
    query_matrix = _to_embedding_matrix(queries, dimensions)
    point_matrix = _to_embedding_matrix(points, dimensions)
    ids = points["first_id"].to_numpy()
    batch_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = max(1, _SCORES_AT_ONCE // max(1, len(point_matrix)))
    for start in range(0, len(query_matrix) if len(point_matrix) else 0, batch_size):
        query_idx, point_idx, scores = _find_top_k_candidates(
            query_matrix[start : start + batch_size],
            point_matrix,
            min(k, len(point_matrix)),
        )
        top_idx = np.lexsort((ids[point_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        batch_results.append(
            (query_idx[top_idx] + start, point_idx[top_idx], scores[top_idx])
        )
    query_idx, point_idx, scores = map(np.concatenate, zip(*batch_results, strict=True))
    return [
        queries["point"].take(query_idx),
        points["point"].take(point_idx),
        ids[point_idx],
        scores,
    ]


def _find_top_k_candidates(
    query_matrix: np.ndarray, point_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs for each query's top ``k``, with their scores.

    Rounding in a matrix product depends on a pair's position in the matrix, so the product is only used to select
    candidates. Their scores are then recomputed by summing in dimension order, making them identical in every window.
    """
    products = query_matrix @ point_matrix.T
    tolerance = (
        1e-12
        * np.abs(query_matrix).sum(axis=1)
        * max(point_matrix.max(), -point_matrix.min())
    )
    query_idx, point_idx = np.nonzero(
        products >= (np.partition(products, -k, axis=1)[:, -k] - tolerance)[:, None]
    )
    scores = np.zeros(len(query_idx))
    for query_values, point_values in zip(query_matrix.T, point_matrix.T, strict=True):
        scores += query_values[query_idx] * point_values[point_idx]
    return query_idx, point_idx, scores

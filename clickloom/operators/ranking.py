"""Rankings and percentiles that avoid sorting an entire group of raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, when


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group (or overall if ``keys`` is empty), with a 1-based rank in ``rank_col``.

    Spark also applies a constant limit on ``row_number`` before the shuffle, so a group of any size receives at most
    ``k`` rows from each input partition. This holds for ``k`` up to Spark's default threshold of 1000.
    """
    if not keys:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def percentiles(
    histogram: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute each group's ``count`` and exact nearest-rank percentiles, in columns such as ``p50``.

    ``histogram`` has one row per group and distinct value, with its frequency in ``count``.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum("count").over(window.orderBy(value_col)),
            "_all": F.sum("count").over(window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(
                when(100 * col("_up_to") >= percent * col("_all"), col(value_col))
            ).alias(f"p{percent}")
            for percent in percents
        ),
    )


def value_tiles(
    df: DataFrame, value_col: str, num_tiles: int, output_col: str
) -> DataFrame:
    """Assign each distinct value a quantile bucket from 1 to ``num_tiles``, based on the fraction of rows below it.

    Unlike ``ntile``, this puts ties in the same bucket and sorts only the histogram. Intended for low-cardinality
    columns such as days and small counts.
    """
    count_below = F.sum("count").over(Window.orderBy(value_col)) - col("count")
    tile = (
        floor(num_tiles * count_below / F.sum("count").over(Window.partitionBy())) + 1
    )
    return (
        df.groupBy(value_col)
        .count()
        .select(value_col, tile.cast("int").alias(output_col))
    )

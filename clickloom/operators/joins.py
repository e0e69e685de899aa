"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

SALT, SALTS = "_salt", 32
MAX_BROADCAST_KEYS = 500_000


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary that was just aggregated by the join key.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime. Otherwise it splits skewed
    partitions of ``df`` across tasks, but only when both sides read directly from a shuffle, which an aggregate
    already partitioned by the key does not. Wrapping the key in a no-op expression forces that shuffle on the summary.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        summary.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def with_salt(df: DataFrame, row_id: Column | None = None) -> DataFrame:
    """Add a ``SALT`` column by hashing ``row_id``, which defaults to the row's position in the scan.

    AQE detects skew from compressed sizes, so it misses large numbers of identical rows. Adding the salt to the join
    key distributes those too. The other side should be much smaller and prepared with :func:`replicate_per_salt`.
    """
    return df.withColumn(
        SALT,
        pmod(
            F.hash(monotonically_increasing_id() if row_id is None else row_id), SALTS
        ),
    )


def replicate_per_salt(df: DataFrame) -> DataFrame:
    """Replicate each row once per ``SALT`` value."""
    return df.withColumn(SALT, explode(sequence(lit(0), lit(SALTS - 1))))


def with_membership_flag(df: DataFrame, keys: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, flagging rows whose key is in ``keys``, which must be distinct and cheap to count.

    Small key sets are broadcast without salting; large ones are salted and shuffled. The strategy is chosen explicitly
    because Spark's size estimate ignores salt replication, so it would broadcast every replica.
    """
    flagged_keys = keys.withColumn(output_col, lit(True))
    if keys.count() <= MAX_BROADCAST_KEYS:
        joined = df.join(broadcast(flagged_keys), keys.columns, "left")
    else:
        joined = with_salt(df).join(
            replicate_per_salt(flagged_keys).hint("merge"),
            [*keys.columns, SALT],
            "left",
        )
    return joined.select(*df.columns, col(output_col).isNotNull().alias(output_col))

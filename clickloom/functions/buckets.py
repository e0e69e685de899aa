"""Fixed buckets for grouping session lengths and user ages in reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Session duration buckets: label to inclusive upper bound in seconds. The last bucket is unbounded.
VISIT_BUCKETS = {
    "0s": 0,
    "1s_3s": 3,
    "4s_6s": 6,
    "7s_9s": 9,
    "10s_30s": 30,
    "30s_60s": 60,
    "1m_3m": 180,
    "3m_10m": 600,
    "10m_30m": 1800,
    "30m": None,
}

# Inclusive upper bounds for the number of actions in a session.
STEP_BUCKETS = {"1_3": 3, "4_6": 6, "7_9": 9, "10_30": 30, "30_60": 60, "60": None}

# Inclusive upper bounds for user age in years.
AGE_BANDS = {"under_20": 19, "20_to_50": 50, "over_50": None}


def bucket_conditions(column: str, buckets: Mapping[str, int | None]) -> dict[str, str]:
    """Map each bucket label to a SQL predicate that checks whether the column falls in that bucket."""
    conditions, lower_predicates = {}, []
    for label, upper in buckets.items():
        conditions[label] = " AND ".join(
            lower_predicates
            if upper is None
            else [*lower_predicates, f"{column} <= {upper}"]
        )
        lower_predicates = [f"{column} > {upper}"]
    return conditions


def age_band() -> Column:
    """Return the band label for the ``age`` column, or ``unknown`` if the age is null."""
    cases = " ".join(
        f"WHEN {cond} THEN '{band}'"
        for band, cond in bucket_conditions("age", AGE_BANDS).items()
    )
    return expr(f"CASE {cases} ELSE 'unknown' END")

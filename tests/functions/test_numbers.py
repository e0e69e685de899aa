from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from clickloom.functions.buckets import age_band
from clickloom.functions.numbers import rounded_share
from clickloom.sources.frames import create_small_df
from tests.support import evaluate, collect_sorted_rows


@pytest.mark.parametrize(("places", "whole"), [(2, 200), (2, 7), (4, 20_000)])
def test_rounded_share_matches_exact_half_up_rounding(spark, places, whole):
    scale, parts = 10**places, range(whole + 1)
    shares = evaluate(
        spark, lambda part: rounded_share(part, lit(whole), places), parts, "bigint"
    )
    assert shares == [
        (2 * part * scale + whole) // (2 * whole) / scale for part in parts
    ]


def test_rounded_share_is_zero_for_zero_or_null_denominator(spark):
    assert evaluate(
        spark, lambda whole: rounded_share(lit(0), whole, 2), [0, None], "bigint"
    ) == [0.0, 0.0]


def test_age_band_bounds_are_inclusive(spark):
    bands = {
        None: "unknown",
        -1: "under_20",
        19: "under_20",
        20: "20_to_50",
        50: "20_to_50",
        51: "over_50",
    }
    ages = create_small_df(spark, [(age,) for age in bands], "age int")
    assert dict(collect_sorted_rows(ages.select("age", age_band()))) == bands

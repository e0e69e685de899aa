"""Approximate distinct user counts per category, computed from persisted daily sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from clickloom.functions.times import to_utc_date
from clickloom.plans.actions import has_id, user_actions
from clickloom.sources.scratch import resolve_output_folder
from clickloom.sources.tables import read_actions
from clickloom.sources.versioned import VersionedTable

# 2**13 HyperLogLog registers: at most 8 KB per sketch and a standard error of about 1.2%.
SKETCH_PRECISION = 13


class CategoryReach:
    """HyperLogLog sketches of the users who clicked each category per day, stored under ``folder``.

    Late-arriving data spreads a day's clicks across multiple loads and filing dates. Each combination has its own
    sketch, and the sketches are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sketches = VersionedTable(
            spark,
            f"{folder}/category_reach",
            key=["load", "date", "category_id", "day"],
            schema="load string, date string, category_id bigint, day date, click_count bigint, users binary",
        )

    def summarize(self, actions: DataFrame, load: str | None = None) -> None:
        """Idempotently upsert the sketches for a batch of actions.

        Reusing a ``load`` name replaces that load's sketches for the filing dates in the batch. The name defaults to
        a checksum of the clicks.
        """
        clicks = user_actions(actions.filter(has_id("click_category_id")))
        if load is None:
            checksum = F.sum(
                xxhash64("user_id", "second", "click_category_id").cast("decimal(38)")
            )
            load = str(clicks.agg(checksum).first()[0])
        filing_date = col("date") if "date" in actions.columns else lit("")
        group_cols = col("click_category_id").alias("category_id"), to_utc_date(
            col("second")
        ).alias("day")
        grouped_clicks = clicks.groupBy(
            lit(load).alias("load"), filing_date.alias("date"), *group_cols
        )
        user_sketch = hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users")
        self._sketches.write(
            grouped_clicks.agg(count("*").alias("click_count"), user_sketch)
        )
        self._sketches.compact()

    def daily(self) -> DataFrame:
        """Return click counts and approximate distinct users per category and day."""
        return _merge_sketches(self._sketches.read(), col("day").cast("string"))

    def over(
        self, period: str, first_day: str = "0001-01-01", last_day: str = "9999-12-31"
    ) -> DataFrame:
        """Roll up stored sketches in a date range to clicks and approximate users per category, labelled ``period``."""
        return _merge_sketches(
            self._sketches.read(where=col("day").between(first_day, last_day)),
            lit(period),
        )


def category_reach_approx(
    spark: SparkSession, source: str, output: str | None = None, load: str | None = None
) -> DataFrame:
    """Estimate how many distinct users click each category, per day and over all days."""
    reach = CategoryReach(spark, resolve_output_folder(spark, output, "reach"))
    reach.summarize(read_actions(spark, source), load or source)
    return reach.daily().unionByName(reach.over("all"))


def _merge_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    reach = hll_sketch_estimate(hll_union_agg("users")).alias("approx_users")
    return sketches.groupBy("category_id", period.alias("period")).agg(
        F.sum("click_count").alias("click_count"), reach
    )

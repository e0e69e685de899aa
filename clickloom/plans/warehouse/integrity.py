"""Referential integrity checks for the dimension tables that actions reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from clickloom.functions.numbers import total
from clickloom.plans.actions import has_id
from clickloom.sources.schemas import CITIES, PRODUCTS, USERS
from clickloom.sources.tables import read_actions, read_table

# Maps each dimension to its table, its key column and the foreign key column in the actions table.
_DIMENSIONS = {
    "user": (USERS, "user_id", "user_id"),
    "product": (PRODUCTS, "product_id", "click_product_id"),
    "city": (CITIES, "city_id", "city_id"),
}


def dimension_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report users, products and cities with missing, duplicate or conflicting rows, and count the affected actions.

    Actions and dimension rows are unioned and aggregated together, so the actions are scanned once and never joined.
    """
    references = (
        read_actions(spark, source)
        .select(
            *(
                col(foreign_key).alias(dimension)
                for dimension, (_, _, foreign_key) in _DIMENSIONS.items()
            )
        )
        .unpivot([], list(_DIMENSIONS), "dimension", "entity_id")
    )
    for dimension, (table, id_column, _) in _DIMENSIONS.items():
        variants = _count_row_variants(
            read_table(spark, source, table), id_column
        ).withColumn("dimension", lit(dimension))
        references = references.unionByName(variants, allowMissingColumns=True)
    row_count = col("copies")
    violation_type = (
        when(count(row_count) == 0, "missing")
        .when(count(row_count) > 1, "conflicting")
        .when(F.sum(row_count) > 1, "repeated")
    )
    return (
        references.filter(has_id("entity_id"))
        .groupBy("dimension", "entity_id")
        .agg(
            violation_type.alias("problem"),
            total(row_count).alias("dimension_rows"),
            count_if(row_count.isNull()).alias("action_count"),
        )
        .filter(col("problem").isNotNull())
    )


def _count_row_variants(df: DataFrame, id_column: str) -> DataFrame:
    """Return the ``entity_id`` and occurrence count (``copies``) of each distinct dimension row."""
    return (
        df.groupBy(*df.columns)
        .count()
        .select(id_column, "count")
        .toDF("entity_id", "copies")
    )

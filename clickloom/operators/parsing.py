"""Filter out unparseable rows while parsing each row only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_parsed(df: DataFrame, output_col: str, parse_expr: Column) -> DataFrame:
    """Add an expensive expression as ``output_col`` and drop rows where it is null.

    Spark would inline the expression into a plain filter and into every null check it infers later. Wrapping it in a
    generator prevents that, while filters on other columns are still pushed down and discard rows before parsing.
    """
    return df.withColumn(output_col, explode(array(parse_expr))).filter(
        f"{output_col} IS NOT NULL"
    )

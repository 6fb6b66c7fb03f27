"""Data-quality measures: null cells per column, implausible values, chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from carelake.functions.text import NULL_TOKENS, token_array

MIN_AGE = 0
MAX_AGE = 120


def null_cells_per_column(df: DataFrame, table_name: str, tokens=NULL_TOKENS) -> DataFrame:
    """Per top-level column: null cells, null-token strings, NaN doubles and table rows.

    One pass over the table with one conditional count per column and measure;
    the single result row is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    token_set = token_array(tokens)
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(F.array_contains(token_set, c)).alias(f"t{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"t{i}"))
        if isinstance(field.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
        entries.append((field.name, i))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("null_cells"),
                F.col(f"t{i}").cast("bigint").alias("token_cells"),
                F.col(f"x{i}").cast("bigint").alias("nan_cells"),
            )
            for name, i in entries
        ]
    )
    return one.select(F.lit(table_name).alias("table_name"), F.inline(rows), F.col("_rows").cast("bigint").alias("rows"))


def invalid_age_count(aged: DataFrame, low: int = MIN_AGE, high: int = MAX_AGE) -> DataFrame:
    """One row: rows whose ``age`` is below ``low`` or above ``high`` (null ages excluded)."""
    return aged.agg(F.count_if((F.col("age") < low) | (F.col("age") > high)).alias("invalid_age"))


def combine_single_rows(parts) -> DataFrame:
    """Merge one-row results ``[(df, column)]`` into one row without a cross join.

    The parts are stacked as (name, value) rows and folded back by one global aggregate.
    """
    stacked = None
    names = []
    for df, col in parts:
        names.append(col)
        s = df.select(F.lit(col).alias("_name"), F.col(col).cast("bigint").alias("_value"))
        stacked = s if stacked is None else stacked.unionByName(s)
    return stacked.agg(*[F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n) for n in names])


def quality_chart_rows(report: DataFrame) -> DataFrame:
    """Two rows per dataset of a quality report: duplicates removed and nulls handled."""
    return report.select(
        "dataset",
        F.inline(
            F.array(
                F.struct(F.lit("duplicates_removed").alias("issue"), F.col("issues_found.duplicates_removed").cast("bigint").alias("value")),
                F.struct(F.lit("nulls_handled").alias("issue"), F.col("issues_found.nulls_handled").cast("bigint").alias("value")),
            )
        ),
    )

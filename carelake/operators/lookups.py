"""Joins against reference tables such as lab ranges and diagnosis chapters.

Every lookup is a plain join, whatever its size: Spark broadcasts the reference
table if it is small, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import strip_ws


def parse_code_ranges(chapters: DataFrame, range_col: str = "code_range") -> DataFrame:
    """Split 'A00-B99' into trimmed ``range_start`` and ``range_end``, keeping file order."""
    return chapters.select(
        "*",
        strip_ws(F.split_part(F.col(range_col), F.lit("-"), F.lit(1))).alias("range_start"),
        strip_ws(F.split_part(F.col(range_col), F.lit("-"), F.lit(2))).alias("range_end"),
        F.monotonically_increasing_id().alias("range_ordinal"),
    )


def with_range_label(
    df: DataFrame,
    code_col: str,
    chapters: DataFrame,
    out_col: str = "chapter_name",
    label_col: str = "chapter_name",
    default: str = "Unknown",
) -> DataFrame:
    """Attach the label of the first range with start <= code <= end to every row of ``df``.

    Codes compare as whole strings, by code point; a null code or one outside
    every range gets ``default``. Each distinct code is looked up once, and the
    rows are then joined to their codes.
    """
    # A code inside [start, end] starts with a code point between those of start
    # and end, so each range is listed under each such first code point and the
    # join gets an equality key; the exact range test stays as a residual condition.
    ranges = parse_code_ranges(chapters).select(
        "range_start",
        "range_end",
        F.col(label_col).alias("_label"),
        "range_ordinal",
        F.explode(F.sequence(F.ascii("range_start"), F.ascii("range_end"))).alias("_first"),
    )
    codes = df.select(F.col(code_col).alias("_code")).distinct()
    code = F.col("_code")
    inside = (F.ascii(code) == F.col("_first")) & (code >= F.col("range_start")) & (code <= F.col("range_end"))
    labels = codes.join(ranges, inside).groupBy("_code").agg(F.min_by("_label", "range_ordinal").alias("_label"))
    return (
        df.join(labels, F.col(code_col) == code, "left")
        .withColumn(out_col, F.coalesce(F.col("_label"), F.lit(default)))
        .drop("_code", "_label")
    )

"""Column expressions: tokens, stripping, sex and label normalisation, dates, ages."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from carelake.functions import (
    DAY_FIRST_DATE_FORMATS,
    age_band,
    age_years,
    format_date,
    is_pathogenic,
    normalize_sex,
    null_if_token,
    parse_collection_time,
    parse_date,
    strip_ws,
)
from carelake.functions.dates import parse_event_time


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_null_tokens_are_case_sensitive(spark):
    out = one_col(spark, ["none", "NULL", "NONE", "", "x", None, " NA"]).select(null_if_token(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == [None, None, "NONE", None, "x", None, " NA"]


def test_strip_removes_unicode_white_space(spark):
    out = one_col(spark, ["  a b\t　", " x\n", "y"]).select(strip_ws(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == ["a b", "x", "y"]


def test_normalize_sex(spark):
    vals = [" male ", "FEMALE", "f", "M", "other", "U", None, "unknown", " Female"]
    out = one_col(spark, vals).select(normalize_sex(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == ["M", "F", "F", "M", None, None, None, None, "F"]


def test_pathogenic_labels(spark):
    vals = [" Likely Pathogenic ", "likely_pathogenic", None, "PATHOGENIC", "Benign"]
    out = one_col(spark, vals).select(is_pathogenic(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == [True, False, False, True, False]


def test_report_dates_are_month_first_then_day_first(spark):
    vals = ["1985-10-12", "03/04/1990", "18-09-2024", "31-02-1980", "not a date", "unknown", "2024-13-45", None]
    out = one_col(spark, vals).select(parse_date(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == [
        dt.date(1985, 10, 12),
        dt.date(1990, 3, 4),
        dt.date(2024, 9, 18),
        None,
        None,
        None,
        None,
        None,
    ]


def test_day_first_rewrite(spark):
    vals = ["18-09-2024", "31-02-2024", "03/04/1990", "1990-01-02", "NULL"]
    out = one_col(spark, vals).select(format_date(parse_date(F.col("v"), DAY_FIRST_DATE_FORMATS)).alias("o"))
    assert [r.o for r in out.collect()] == ["2024-09-18", None, "1990-04-03", "1990-01-02", None]


def test_collection_time_layouts(spark):
    vals = ["2024-01-31", "2024-01-31 08:09:10", "2024-01-31T08:09:10", "01/31/2024", "31/01/2024", "pending", "2024-02-30"]
    out = one_col(spark, vals).select(parse_collection_time(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == [
        dt.datetime(2024, 1, 31),
        dt.datetime(2024, 1, 31, 8, 9, 10),
        dt.datetime(2024, 1, 31, 8, 9, 10),
        dt.datetime(2024, 1, 31),
        None,
        None,
        None,
    ]


def test_age_counts_whole_365_day_years(spark):
    as_of = dt.date(2026, 1, 1)
    births = [as_of - dt.timedelta(days=364), as_of - dt.timedelta(days=365), as_of + dt.timedelta(days=1)]
    out = spark.createDataFrame([(b,) for b in births], "b date").select(age_years(F.col("b"), as_of).alias("a"))
    assert [r.a for r in out.collect()] == [0, 1, -1]


def test_age_bands_are_right_closed(spark):
    ages = [0, 1, 18, 19, 60, 61, 100, 101, None]
    out = one_col(spark, ages, "int").select(age_band(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == [None, "0-18", "0-18", "19-30", "46-60", "60+", "60+", None, None]


def test_dates_reject_trailing_line_breaks(spark):
    out = one_col(spark, ["2024-01-01\n", "2024-01-01"]).select(parse_date(F.col("v")).alias("o"))
    assert [r.o for r in out.collect()] == [None, dt.date(2024, 1, 1)]


def test_event_times(spark):
    vals = ["2024-02-29", "2024-02-29 10:11", "2024-02-29T10:11:12", "2023-02-29", "0000-01-01", "2024-02-29 10:11:60", "2024-02-29 10", "", None]
    out = [r.o for r in one_col(spark, vals).select(parse_event_time(F.col("v")).alias("o")).collect()]
    assert out == [dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 10, 11), dt.datetime(2024, 2, 29, 10, 11, 12), *[None] * 6]


def test_event_times_without_a_time_of_day_are_as_fast(spark):
    def seconds(ending):
        text = F.concat(F.lit("2024-01-"), F.lpad((F.col("id") % 28 + 1).cast("string"), 2, "0"), F.lit(ending))
        times = spark.range(0, 100_000, 1, 1).select(parse_event_time(text).alias("t")).agg(F.max("t"))
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            assert times.first()[0].day == 28
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds("") < 4 * seconds(" 10:11:12")

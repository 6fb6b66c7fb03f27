"""Lab results: range flags, statistics, trends, latest versions and chart series.

The quality-control patient holds a large share of all lab rows, so every
per-patient or per-test result here is an aggregate (partial aggregation before
the shuffle) rather than a window or a sort over a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.clinical import nan_to_null
from carelake.functions.dates import parse_collection_time
from carelake.functions.text import null_if_token, strip_ws
from carelake.operators.quantiles import exact_quantiles

FLAGS = ("critical", "abnormal", "normal", "unknown")
TREND_TESTS = ("hba1c", "creatinine")
LAB_COLUMNS = (
    "lab_id",
    "patient_ref",
    "test_name",
    "test_value",
    "unit",
    "collection_date",
    "site",
    "received_at",
    "comment",
)


def range_flag(value, critical_low, critical_high, normal_low, normal_high, has_range):
    """'unknown' without a range; bounds exclusive; a null value fails every test -> 'normal'."""
    return (
        F.when(~has_range, F.lit("unknown"))
        .when((value < critical_low) | (value > critical_high), F.lit("critical"))
        .when((value < normal_low) | (value > normal_high), F.lit("abnormal"))
        .otherwise(F.lit("normal"))
    )


def flag_labs(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every lab row with ``collection_date`` parsed, NaN as null and a range ``flag``.

    The test name is looked up by exact text. Spark broadcasts the range
    table if it is small, so that the lab table isn't shuffled for the lookup.
    """
    bounds = ranges.select(
        F.col("test_name").alias("_range_test"),
        F.col("critical_low").alias("_cl"),
        F.col("critical_high").alias("_ch"),
        F.col("normal_low").alias("_nl"),
        F.col("normal_high").alias("_nh"),
    )
    joined = labs.join(bounds, labs["test_name"] == bounds["_range_test"], "left")
    value = nan_to_null(F.col("test_value"))
    flag = range_flag(value, F.col("_cl"), F.col("_ch"), F.col("_nl"), F.col("_nh"), F.col("_range_test").isNotNull())
    return joined.select(
        "lab_id",
        "patient_ref",
        "test_name",
        value.alias("test_value"),
        "unit",
        parse_collection_time(F.col("collection_date")).alias("collection_date"),
        "site",
        "received_at",
        flag.alias("flag"),
    )


def lab_statistics(labs: DataFrame) -> DataFrame:
    """Per exact test name: mean, exact median and sample standard deviation.

    NaN counts as null and nulls are skipped. The median is an exact,
    interpolated rank selection spread over range partitions, so a test holding
    most of the rows is never gathered in one task; ``approx_lab_medians`` is
    the cheaper fixed-memory alternative.
    """
    value = nan_to_null(F.col("test_value"))
    rows = labs.filter(F.col("test_name").isNotNull()).select("test_name", value.alias("v"))
    stats = rows.groupBy("test_name").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))
    medians = exact_quantiles(rows, "test_name", "v", [0.5], ["median"]).drop("n")
    # One row per test on each side; tests without any value keep a null median.
    return stats.join(medians, "test_name", "left").select("test_name", "mean", "median", "std")


def approx_lab_medians(labs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per test: exact count and mean, and an approximate median in fixed memory."""
    value = nan_to_null(F.col("test_value"))
    return (
        labs.filter(F.col("test_name").isNotNull())
        .select("test_name", value.alias("v"))
        .groupBy("test_name")
        .agg(
            F.count("v").alias("value_count"),
            F.avg("v").alias("mean"),
            F.percentile_approx("v", 0.5, accuracy).alias("approx_median"),
        )
    )


def lab_trends(labs: DataFrame) -> DataFrame:
    """Per (patient_ref, test_name): compare the last value with the first.

    Rows are ordered by parsed collection time (unparseable last), then lab_id,
    then received_at. ``min_by``/``max_by`` find both ends in one aggregation.
    """
    ts = parse_collection_time(F.col("collection_date"))
    order = F.struct(ts.isNull().alias("undated"), ts.alias("ts"), F.col("lab_id"), F.col("received_at"))
    value = nan_to_null(F.col("test_value"))
    ends = (
        labs.filter(F.col("patient_ref").isNotNull() & F.col("test_name").isNotNull())
        .select("patient_ref", "test_name", value.alias("v"), order.alias("o"))
        .groupBy("patient_ref", "test_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("v", "o").alias("first_v"),
            F.max_by("v", "o").alias("last_v"),
        )
    )
    trend = (
        F.when(F.col("n") < 2, F.lit("insufficient_data"))
        .when(F.col("last_v") > F.col("first_v"), F.lit("worsening"))
        .when(F.col("last_v") < F.col("first_v"), F.lit("improving"))
        .otherwise(F.lit("stable"))
    )
    return ends.select("patient_ref", "test_name", trend.alias("trend"))


def lab_trend_summary(trends: DataFrame) -> DataFrame:
    """Number of patient-test series per (test_name, trend)."""
    return trends.groupBy("test_name", "trend").agg(F.count(F.lit(1)).alias("series_count"))


def lab_series(labs: DataFrame, tests=TREND_TESTS) -> DataFrame:
    """Mean value and row count per (lower-cased test, collection time) for chart tests."""
    name = F.lower(F.col("test_name"))
    ts = parse_collection_time(F.col("collection_date"))
    return (
        labs.filter(name.isin(list(tests)))
        .select(name.alias("test_name"), ts.alias("collection_date"), nan_to_null(F.col("test_value")).alias("v"))
        .filter(F.col("collection_date").isNotNull())
        .groupBy("test_name", "collection_date")
        .agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("rows"))
    )


def latest_versions(labs: DataFrame, key: str = "lab_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, columns unchanged.

    A ``max_by`` aggregate, so re-sends of one accession collapse map-side.
    The result is the same for any order or batching of the input.
    """
    cols = [c for c in labs.columns]
    latest = labs.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_row"))
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def flag_rates_by_site(flagged: DataFrame) -> DataFrame:
    """Rows per (site, test_name, flag) and their share of the (site, test_name) rows."""
    counts = (
        flagged.filter(F.col("test_name").isNotNull())
        .groupBy("site", "test_name", "flag")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # Each (site, test_name) window holds at most one row per flag.
    per_test = Window.partitionBy("site", "test_name")
    return counts.select(
        "site", "test_name", "flag", "row_count", (F.col("row_count") / F.sum("row_count").over(per_test)).alias("share")
    )


def results_per_patient(flagged: DataFrame) -> DataFrame:
    """Per patient_ref: rows per flag and in total."""
    return (
        flagged.filter(F.col("patient_ref").isNotNull())
        .groupBy("patient_ref")
        .agg(
            F.count_if(F.col("flag") == "critical").alias("critical_count"),
            F.count_if(F.col("flag") == "abnormal").alias("abnormal_count"),
            F.count_if(F.col("flag") == "normal").alias("normal_count"),
            F.count_if(F.col("flag") == "unknown").alias("unknown_count"),
            F.count(F.lit(1)).alias("total_count"),
        )
    )


def high_hba1c_patients(labs: DataFrame, test: str = "hba1c", above: float = 7.0) -> DataFrame:
    """Distinct patient_ref with a lower-cased ``test`` value strictly above ``above``."""
    value = F.col("test_value")
    return (
        labs.filter(
            (value > above) & ~F.isnan(value) & (F.lower(F.col("test_name")) == test) & F.col("patient_ref").isNotNull()
        )
        .select(F.col("patient_ref").alias("patient_id"))
        .distinct()
    )


def negative_value_count(labs: DataFrame) -> DataFrame:
    """One row: lab rows with a value below zero (null and NaN excluded)."""
    return labs.agg(F.count_if(nan_to_null(F.col("test_value")) < 0).alias("negative_lab_values"))


def result_corrections(labs: DataFrame) -> DataFrame:
    """Per lab accession received in more than one version: versions, delay and value change.

    Exact re-sends (same accession and receive time) are one version. One
    aggregation per accession finds the first and last version with
    ``min_by``/``max_by``, so no accession is sorted.
    """
    value = nan_to_null(F.col("test_value"))
    versions = labs.groupBy("lab_id", "received_at").agg(F.first(value, ignorenulls=True).alias("v"))
    per = versions.groupBy("lab_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("v", "received_at").alias("first_value"),
        F.max_by("v", "received_at").alias("last_value"),
    )
    changed = ~F.col("first_value").eqNullSafe(F.col("last_value"))
    delay = (F.unix_timestamp("last_received_at") - F.unix_timestamp("first_received_at")) / F.lit(86400.0)
    return per.filter(F.col("versions") > 1).select(
        "lab_id", "versions", "first_received_at", "last_received_at", "first_value", "last_value",
        changed.alias("value_changed"), delay.alias("correction_delay_days"),
    )


def late_arrivals(labs: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per performing site and collection month: rows and rows received more than N days after collection.

    Rows without a parseable collection time are left out.
    """
    collected = parse_collection_time(F.col("collection_date"))
    # Receive times are instants; collection times carry no zone and are read as UTC,
    # so the lag does not depend on the session time zone.
    rows = labs.select(
        "site",
        F.date_trunc("month", collected).cast("date").alias("collection_month"),
        (F.unix_timestamp(F.col("received_at")) - F.unix_timestamp(collected)).alias("_lag"),
    ).filter(F.col("collection_month").isNotNull())
    return rows.groupBy("site", "collection_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_lag") > F.lit(late_after_days * 86400)).alias("late_rows"),
    ).withColumn("late_share", F.col("late_rows") / F.col("row_count"))


def standardized_results(latest: DataFrame, ranges: DataFrame) -> DataFrame:
    """Current lab results with one spelling per test, and why some of them can't be used.

    ``latest`` holds one row per result. ``reasons`` is empty for usable results; the
    others lack a patient, test, collection time or value, or have a negative value.
    A missing unit is that of the test's range. Flags use the new test names.
    """

    def known(c):
        return null_if_token(strip_ws(F.col(c)))

    rows = latest.withColumns({"patient_ref": null_if_token(F.col("patient_ref")), "test_name": F.lower(known("test_name")), "unit": known("unit")})
    units = ranges.select("test_name", F.col("unit").alias("_unit"))
    flagged = flag_labs(rows, ranges).join(units, "test_name", "left")
    problems = {
        "no patient": F.col("patient_ref").isNull(),
        "no test": F.col("test_name").isNull(),
        "no collection time": F.col("collection_date").isNull(),
        "no value": F.col("test_value").isNull(),
        "negative value": F.col("test_value") < 0,
    }
    return flagged.select(
        "lab_id",
        F.col("patient_ref").alias("patient_id"),
        "test_name",
        "test_value",
        F.coalesce("unit", "_unit").alias("unit"),
        F.col("collection_date").alias("collected_at"),
        "site",
        "received_at",
        "flag",
        F.array_compact(F.array(*[F.when(problem, reason) for reason, problem in problems.items()])).alias("reasons"),
    )

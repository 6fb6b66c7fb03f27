"""How lab values differ between the last result before and the first after a drug is started.

Pairing each course of a drug with all of its patient's results would explode for
heavily tested patients. Results are reduced to the first and last of each day
instead, and the nearest days on both sides are found in one pass each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import nan_to_null
from carelake.functions.dates import parse_collection_time, parse_timestamp
from carelake.functions.text import strip_ws

WINDOW_DAYS = 365


def drug_starts(medications: DataFrame) -> DataFrame:
    """Distinct ``patient_id``, ``drug`` and ``start`` day of parsed medication records that have all three."""
    start = F.to_date(parse_timestamp(F.col("start_date"), ("YYYY-MM-DD",)))
    return medications.select("patient_id", "drug", start.alias("start")).dropna().distinct()


def daily_results(labs: DataFrame) -> DataFrame:
    """The earliest and latest result of each patient, test and day.

    ``opening`` and ``closing`` hold a time and the mean of the values at that time.
    Test names are compared without white space around them and in lower case.
    """
    rows = labs.select(
        F.col("patient_ref").alias("patient_id"),
        F.lower(strip_ws(F.col("test_name"))).alias("test_name"),
        parse_collection_time(F.col("collection_date")).alias("time"),
        nan_to_null(F.col("test_value")).alias("value"),
    ).dropna()
    at_once = rows.groupBy("patient_id", "test_name", "time").agg(F.avg("value").alias("value"))
    result = F.struct("time", "value")
    return at_once.groupBy("patient_id", "test_name", F.to_date("time").alias("day")).agg(F.min(result).alias("opening"), F.max(result).alias("closing"))


def medication_lab_response(medications: DataFrame, labs: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per drug and test: courses with a result on both sides of their start, the mean values, and how many rose or fell.

    ``labs`` holds one row per result, its latest version. The result before is the
    last one earlier than the start day, the one after the first from that day on,
    each at most ``window_days`` away from the day's beginning.
    """
    courses = drug_starts(medications)
    days = daily_results(labs)
    # Drugs started together by a patient look at the same results.
    starts = courses.groupBy("patient_id", "start").agg(F.collect_list("drug").alias("drugs"))
    tests = days.select("patient_id", "test_name").distinct()
    asked = starts.join(tests, "patient_id").select("patient_id", "test_name", F.col("start").alias("day"), "drugs")

    both = days.unionByName(asked, allowMissingColumns=True)
    series = Window.partitionBy("patient_id", "test_name")
    earlier = series.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    later = series.orderBy(F.unix_date("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("before", F.last("closing", ignorenulls=True).over(earlier)).withColumn("after", F.last("opening", ignorenulls=True).over(later))

    start = F.col("day").cast("timestamp_ntz")
    reach = F.make_dt_interval(F.lit(window_days))
    near = found.where(F.col("drugs").isNotNull() & (F.col("before.time") >= start - reach) & (F.col("after.time") <= start + reach))
    pairs = near.select(F.explode("drugs").alias("drug"), "test_name", F.col("before.value").alias("before"), F.col("after.value").alias("after"))
    return pairs.groupBy("drug", "test_name").agg(
        F.count(F.lit(1)).alias("courses"),
        F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") > F.col("before")).alias("rose"),
        F.count_if(F.col("after") < F.col("before")).alias("fell"),
    )

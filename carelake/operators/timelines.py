"""Events in time: who is in hospital each day, and everything that happened to a patient in order.

A patient or facility may hold a large share of all rows. Their rows are first
reduced to days, of which there are few in any group, and only those are put in
order. What remains to be ranked lies within one day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import nan_to_null
from carelake.functions.dates import parse_event_time, parse_timestamp
from carelake.functions.text import strip_ws
from carelake.operators.graph import stored
from carelake.operators.patients import FILL_VALUE


def hospital_stays(refined: DataFrame) -> DataFrame:
    """``site`` (one spelling), ``patient_id``, and the ``first`` and ``last`` day of each stay with valid times and a patient."""
    stays = refined.where(F.col("patient_id") != FILL_VALUE).select(
        F.lower(strip_ws(F.col("site"))).alias("site"),
        "patient_id",
        F.to_date(parse_event_time(F.col("admission_dt"))).alias("first"),
        F.to_date(parse_event_time(F.col("discharge_dt"))).alias("last"),
    )
    return stays.where("first <= last")


def site_occupancy(refined: DataFrame) -> DataFrame:
    """Per facility and day with anyone in it: distinct ``patients`` there, and those ``admitted`` that day.

    A stay covers its days from admission to discharge, both included. Rows
    without a patient id, or whose times are missing or in the wrong order, are left
    out. A patient's overlapping stays are cut so that they cover each day once;
    each piece then adds one patient on its first day and takes one away after its
    last, and running sums give the days in between.
    """
    stays = hospital_stays(refined).groupBy("site", "patient_id", "first").agg(F.max("last").alias("last"))

    earlier = Window.partitionBy("site", "patient_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("last").over(earlier)
    pieces = stays.withColumn("from", F.greatest("first", F.date_add(covered, 1))).where("from <= last")

    change = F.inline(F.array(F.struct(F.col("from").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change"))))
    changes = pieces.select("site", change).groupBy("site", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("site").orderBy("day")
    levels = changes.select("site", "day", F.sum("change").over(by_day).alias("patients"), F.lead("day").over(by_day).alias("next")).where("patients > 0")
    days = levels.select("site", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "patients")

    admitted = stays.groupBy("site", F.col("first").alias("day")).agg(F.count(F.lit(1)).alias("admitted"))
    return days.join(admitted, ["site", "day"], "left").select("site", "day", "patients", F.coalesce("admitted", F.lit(0)).cast("bigint").alias("admitted"))


def utc_time(c: Column) -> Column:
    """An instant as its date and time in UTC, whatever the session's time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.unix_micros(c) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))


def patient_events(refined: DataFrame, diagnoses: DataFrame, medications: DataFrame, labs: DataFrame, variants: DataFrame) -> DataFrame:
    """All dated events: ``patient_id``, ``event_time``, ``event_type``, ``detail`` and ``value``.

    ``labs`` holds one row per result, its latest version. Events without a valid
    time or patient id are left out, and equal ones give one row.
    """

    def events(table: DataFrame, kind: str, patient: str, time: Column, detail: str, value: Column | None = None) -> DataFrame:
        value = F.lit(None).cast("double") if value is None else value
        return table.select(F.col(patient).alias("patient_id"), time.alias("event_time"), F.lit(kind).alias("event_type"), F.col(detail).alias("detail"), value.alias("value"))

    collected = F.coalesce(parse_event_time(F.col("collection_date")), parse_timestamp(F.col("collection_date"), ("MM/DD/YYYY",)))
    tables = [
        events(refined, "admission", "patient_id", parse_event_time(F.col("admission_dt")), "site"),
        events(refined, "discharge", "patient_id", parse_event_time(F.col("discharge_dt")), "site"),
        events(diagnoses, "diagnosis", "patient_id", parse_event_time(F.col("diagnosis_date")), "icd10_code"),
        events(medications, "medication", "patient_id", parse_event_time(F.col("start_date")), "drug"),
        events(labs, "lab", "patient_ref", collected, "test_name", nan_to_null(F.col("test_value"))),
        events(variants, "variant", "patient_ref", utc_time(F.col("called_at")), "gene"),
    ]
    return reduce(DataFrame.unionByName, tables).dropna(subset=["patient_id", "event_time"]).distinct()


def number_events(events: DataFrame) -> DataFrame:
    """Add ``event_no``: 1 and the number of the patient's earlier events. Simultaneous events share it.

    Each day's first number comes from counts per day, so a patient with very many
    events is numbered by many tasks, a day at a time.
    """
    events = events.withColumn("_day", F.to_date("event_time"))
    counts = events.groupBy("patient_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("patient_id", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = events.withColumn("_rank", F.rank().over(Window.partitionBy("patient_id", "_day").orderBy("event_time")))
    numbered = ranked.join(starts, ["patient_id", "_day"])
    return numbered.select("patient_id", (F.col("_start") + F.col("_rank")).cast("bigint").alias("event_no"), "event_time", "event_type", "detail", "value")


def patient_timeline(refined: DataFrame, diagnoses: DataFrame, medications: DataFrame, labs: DataFrame, variants: DataFrame) -> DataFrame:
    """Every dated event of the patients in ``refined``, in order. Ids match as exact text."""
    known = refined.where(F.col("patient_id") != FILL_VALUE).select("patient_id").distinct()
    events = patient_events(refined, diagnoses, medications, labs, variants).join(known, "patient_id", "left_semi")
    return number_events(stored(events, "timeline_events"))


def inpatient_episodes(refined: DataFrame, diagnoses: DataFrame, medications: DataFrame, flagged_labs: DataFrame) -> DataFrame:
    """Join each patient's overlapping stays, at any sites, into episodes, and count what happened during each.

    ``flagged_labs`` holds the latest version of each result with its flag. Stays that
    share a day belong together, over any number of stays. Events are counted per
    day first and then placed in the last episode that had begun.
    """
    stays = hospital_stays(refined)
    starts = stays.groupBy("patient_id", "first").agg(F.max("last").alias("last"), F.collect_set("site").alias("sites"))
    in_order = Window.partitionBy("patient_id").orderBy("first")
    covered = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = starts.withColumn("new", F.coalesce(F.col("first") > covered, F.lit(True)).cast("int"))
    episodes = begins.withColumn("episode", F.sum("new").over(in_order)).groupBy("patient_id", "episode")
    episodes = episodes.agg(F.min("first").alias("first_day"), F.max("last").alias("last_day"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("sites")))).alias("sites")).drop("episode")

    def daily(table: DataFrame, patient: str, day: Column, **counts: Column) -> DataFrame:
        rows = table.select(F.col(patient).alias("patient_id"), day.alias("day"), *[c.cast("int").alias(name) for name, c in counts.items()])
        return rows.dropna(subset=["patient_id", "day"]).groupBy("patient_id", "day").agg(*[F.sum(name).alias(name) for name in counts])

    def date(c: str) -> Column:
        return F.to_date(parse_timestamp(F.col(c), ("YYYY-MM-DD",)))

    one = F.lit(1)
    events = [
        daily(diagnoses, "patient_id", date("diagnosis_date"), diagnoses=one),
        daily(medications, "patient_id", date("start_date"), medications=one),
        daily(flagged_labs, "patient_ref", F.to_date("collection_date"), labs=one, critical_labs=F.col("flag") == "critical"),
    ]
    names = ["diagnoses", "medications", "labs", "critical_labs"]
    line = episodes.select("patient_id", F.col("first_day").alias("day"), F.struct("first_day", "last_day").alias("begun"))
    line = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [line, *events])
    begun = F.last("begun", ignorenulls=True).over(Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, 0))
    during = line.withColumn("episode", begun).where("day <= episode.last_day").groupBy("patient_id", F.col("episode.first_day").alias("first_day"))
    return episodes.join(during.agg(*[F.sum(name).alias(name) for name in names]), ["patient_id", "first_day"], "left").select(
        "patient_id", "first_day", "last_day", "sites", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names]
    )

"""Comparison groups: the patients most like each case, without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def matched_controls(cases: DataFrame, controls: DataFrame, k: int = 3) -> DataFrame:
    """For each case, the ``k`` controls of its sex that were born the fewest days apart, ties by smaller id.

    Both tables have ``patient_id``, ``sex`` and ``date_of_birth``. Of the controls
    born on one day, only the ``k`` smallest ids can be chosen. That leaves a short
    list of days, on which the nearest controls before and after each day are found
    by one pass in each direction. One control can serve several cases.
    """
    same_day = F.slice(F.array_sort(F.collect_set("patient_id")), 1, k)
    days = controls.groupBy("sex", F.col("date_of_birth").alias("day")).agg(same_day.alias("ids"))
    # A day's list reaches over k days with controls, which hold at least k of them.
    person = F.transform("ids", lambda id: F.struct(id.alias("control_id"), F.col("day").alias("born")))
    by_sex = Window.partitionBy("sex")
    reach = {"earlier": by_sex.orderBy("day").rowsBetween(1 - k, 0), "later": by_sex.orderBy(F.col("day").desc()).rowsBetween(1 - k, 0)}
    days = days.withColumn("people", person)
    days = days.select("sex", "day", *[F.flatten(F.collect_list("people").over(frame)).alias(side) for side, frame in reach.items()])

    asked = cases.select("sex", F.col("date_of_birth").alias("day")).distinct().withColumn("asked", F.lit(True))
    line = days.join(asked, ["sex", "day"], "full")
    before = by_sex.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    after = by_sex.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    near = line.select("sex", "day", "asked", F.last("earlier", ignorenulls=True).over(before).alias("earlier"), F.last("later", ignorenulls=True).over(after).alias("later"))

    none = F.array().cast("array<struct<control_id:string,born:date>>")
    both = F.array_union(F.coalesce("earlier", none), F.coalesce("later", none))
    ranked = F.array_sort(F.transform(both, lambda p: F.struct(F.abs(F.date_diff(p.born, F.col("day"))).cast("bigint").alias("days_apart"), p.control_id.alias("control_id"))))
    chosen = near.where("asked").select("sex", F.col("day").alias("date_of_birth"), F.slice(ranked, 1, k).alias("chosen"))
    found = cases.join(chosen, ["sex", "date_of_birth"]).select(F.col("patient_id").alias("case_id"), F.posexplode("chosen").alias("at", "control"))
    return found.select("case_id", "control.control_id", (F.col("at") + 1).alias("position"), "control.days_apart")

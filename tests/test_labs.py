"""Lab flags, statistics, trends and latest versions."""

from __future__ import annotations

import datetime as dt
import math
import random

from carelake.operators import labs as lb
from tests.helpers import LAB_SCHEMA, hba1c_range

T0 = dt.datetime(2024, 1, 1)


def lab(lab_id, value, test="hba1c", patient="P1", date="2024-01-01", received=T0, site="L"):
    return (lab_id, patient, test, value, "%", date, site, received, None)


def test_flags_use_exclusive_bounds(spark):
    values = [3.1, 3.2, 4.1, 13.5, 13.6, None, float("nan")]
    labs = spark.createDataFrame([lab(i, v) for i, v in enumerate(values)], LAB_SCHEMA)
    got = [r.flag for r in lb.flag_labs(labs, hba1c_range(spark)).orderBy("lab_id").collect()]
    assert got == ["critical", "abnormal", "normal", "abnormal", "critical", "normal", "normal"]


def test_unranged_and_case_variant_tests_are_unknown(spark):
    labs = spark.createDataFrame([lab(1, 7.0, "HbA1c"), lab(2, 1.0, None), lab(3, 1.0, "ferritin")], LAB_SCHEMA)
    assert {r.flag for r in lb.flag_labs(labs, hba1c_range(spark)).collect()} == {"unknown"}


def test_statistics(spark):
    labs = spark.createDataFrame(
        [lab(1, 1.0), lab(2, 2.0), lab(3, 4.0), lab(4, None), lab(5, float("nan")), lab(6, 5.0, "ldl"), lab(7, None, "x")],
        LAB_SCHEMA,
    )
    got = {r.test_name: r for r in lb.lab_statistics(labs).collect()}
    assert math.isclose(got["hba1c"].mean, 7 / 3) and got["hba1c"].median == 2.0
    assert math.isclose(got["hba1c"].std, math.sqrt(((1 - 7 / 3) ** 2 + (2 - 7 / 3) ** 2 + (4 - 7 / 3) ** 2) / 2))
    assert got["ldl"].std is None and got["ldl"].median == 5.0
    assert got["x"].mean is None and got["x"].median is None


def test_trend_examples(spark):
    rows, i = [], 0
    cases = {"A": [6], "B": [6, 9, 6], "C": [6, 7], "D": [7, 6], "E": [None, 7]}
    for patient, vals in cases.items():
        for day, v in enumerate(vals, start=1):
            i += 1
            rows.append(lab(i, None if v is None else float(v), patient=patient, date=f"2024-01-0{day}"))
    # 6 and 7 dated, 5 undated: the undated row sorts last.
    rows += [lab(100, 6.0, patient="F", date="2024-01-01"), lab(101, 7.0, patient="F", date="2024-01-02"),
             lab(102, 5.0, patient="F", date="pending")]
    got = {r.patient_ref: r.trend for r in lb.lab_trends(spark.createDataFrame(rows, LAB_SCHEMA)).collect()}
    assert got == {"A": "insufficient_data", "B": "stable", "C": "worsening", "D": "improving", "E": "stable",
                   "F": "improving"}


def test_latest_version_is_order_independent(spark):
    rows = [lab(1, 5.0, received=T0), lab(1, 6.0, received=T0 + dt.timedelta(days=30), date="2023-01-01"),
            lab(1, 6.0, received=T0 + dt.timedelta(days=30), date="2023-01-01"), lab(2, 1.0)]
    expected = {1: 6.0, 2: 1.0}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, LAB_SCHEMA).repartition(3)
        assert {r.lab_id: r.test_value for r in lb.latest_versions(df).collect()} == expected


def test_flag_shares_sum_to_one(spark, sf0001):
    from pyspark.sql import functions as F

    from carelake.plans.labs import lab_flag_rates_by_site

    sums = lab_flag_rates_by_site(spark, sf0001).groupBy("site", "test_name").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)

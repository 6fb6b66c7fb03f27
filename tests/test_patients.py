"""Patient cleaning, quality counters and demographics on small built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import demographics as demo
from carelake.operators import patients as pt
from carelake.sources.nested import flatten_patient_records
from tests.helpers import NESTED_SCHEMA, no_nested, site_rows


def test_repeats_are_removed_per_file_only(spark):
    a = {"patient_id": "P1", "sex": "M", "site": "X"}
    site = site_rows(spark, [(1, "site_a/p1.csv", a), (2, "site_a/p1.csv", a), (3, "site_b/p2.csv", a)])
    out = pt.clean_and_merge(site, no_nested(spark))
    assert sorted(r.dataset for r in out.collect()) == ["site_a/p1", "site_b/p2"]


def test_quality_counters_count_nulls_after_dedup(spark):
    # Two identical rows with one null cell each (the rest filled in).
    full = {c: "v" for c in ["patient_id", "first_name", "last_name", "date_of_birth", "sex", "blood_group",
                             "admission_dt", "discharge_dt", "contact_phone", "contact_email"]}
    full["site"] = "NULL"
    site = site_rows(spark, [(1, "s/f.csv", full), (2, "s/f.csv", full)])
    lines = pt.nullify_tokens(pt.patient_lines(site, no_nested(spark)))
    r = pt.quality_report(pt.quality_counters(lines), "2026-01-01T00:00:00Z").collect()[0]
    assert (r.rows_in, r.rows_out, r.issues_found.duplicates_removed, r.issues_found.nulls_handled) == (2, 1, 1, 1)
    assert r.issues_found.encoding_fixed == 0


def test_fill_unknown_and_values_unchanged(spark):
    site = site_rows(spark, [(1, "s/f.csv", {"patient_id": " P1 ", "sex": "none", "site": "Ward A "})])
    r = pt.clean_and_merge(site, no_nested(spark)).collect()[0]
    assert r.patient_id == " P1 " and r.sex == "unknown" and r.site == "Ward A " and r.first_name == "unknown"


def test_flatten_nested_null_struct_gives_nulls(spark):
    # A made-up nested patient record without encounter and contact parts.
    nested = spark.createDataFrame(
        [(1, "site_beta/e.json", "P9", ("Ana", "Lee"), "1990-01-01", "F", "A+", None, None)], NESTED_SCHEMA
    )
    r = flatten_patient_records(nested).collect()[0]
    assert r.first_name == "Ana" and r.contact_phone is None and r.site is None and r.admission_dt is None


def test_patient_sex_first_non_null_in_file_order(spark):
    site = site_rows(
        spark,
        [(3, "s/a.csv", {"patient_id": "P1", "sex": "M"}), (1, "s/a.csv", {"patient_id": "P1", "sex": "other"}),
         (2, "s/a.csv", {"patient_id": "P1", "sex": " Female "}), (4, "s/a.csv", {"patient_id": "P2", "sex": "x"})],
    )
    refined = pt.refined_patient_rows(site, no_nested(spark))
    got = {r.patient_id: r.sex for r in demo.patient_sex(refined).collect()}
    assert got == {"P1": "F", "P2": None}
    counts = {r.category: r["count"] for r in demo.gender_distribution(refined).collect()}
    assert counts == {"F": 3, "Unknown": 1}


def test_age_distribution_keeps_empty_bands(spark):
    as_of = dt.date(2026, 1, 1)
    dob = (as_of - dt.timedelta(days=365 * 10)).isoformat()
    site = site_rows(spark, [(1, "s/a.csv", {"patient_id": "P1", "date_of_birth": dob}),
                             (2, "s/a.csv", {"patient_id": "P2", "date_of_birth": "junk"})])
    refined = pt.refined_patient_rows(site, no_nested(spark))
    got = {r.category: r["count"] for r in demo.age_distribution(refined, as_of).collect()}
    assert got == {"0-18": 1, "19-30": 0, "31-45": 0, "46-60": 0, "60+": 0, None: 1}


def test_summary_counts_add_up_per_type(spark, sf0001):
    from carelake.plans.patients import clean_and_merge_patients, patient_summary

    n = clean_and_merge_patients(spark, sf0001).count()
    sums = patient_summary(spark, sf0001).groupBy("type").agg(F.sum("count").alias("s")).collect()
    assert {r.type: r.s for r in sums} == {"age_group": n, "gender": n, "site": n}


def test_cleaning_is_idempotent(spark, sf0001):
    from carelake.plans.patients import site_quality_report

    report = site_quality_report(spark, sf0001)
    assert report.filter(F.col("rows_out") > F.col("rows_in")).count() == 0

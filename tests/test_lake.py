"""The end-to-end lake refresh: zones, reports and the quality report."""

from __future__ import annotations

from pyspark.sql import functions as F
from carelake.plans import lake, patients
from carelake.sources.files import read_csv_as_text, write_csv
from carelake.sources.tables import PATIENT_COLUMNS


def test_refresh_fills_all_zones(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/lake"
    listing = {r.table_name: r for r in lake.refresh(spark, sf0001, root).collect()}
    assert {"landing_files", "patients", "genomics_filtered", "lab_results", "patient_summary", "lab_statistics",
            "diagnosis_frequency", "variant_hotspots", "high_risk_patients", "chart_data_quality"} <= set(listing)
    assert {r.zone for r in listing.values()} == {"raw", "refined", "consumption"}
    refined_rows = spark.read.parquet(f"{root}/refined/patients").count()
    assert refined_rows == patients.clean_and_merge_patients(spark, sf0001).count()
    assert set(spark.read.parquet(f"{root}/refined/patients").columns) == {"dataset", *PATIENT_COLUMNS}
    dated = spark.read.parquet(f"{root}/refined/dates/site_patients")
    assert dated.columns == spark.read.parquet(f"{sf0001}/site_patients.parquet").columns
    assert dated.where("admission_dt is not null").count() > 0 == dated.where("length(discharge_dt) != 10").count()
    report = spark.read.json(f"{root}/data_quality_report")
    expected = {r.dataset: (r.rows_in, r.rows_out, r.issues_found.nulls_handled)
                for r in patients.site_quality_report(spark, sf0001).collect()}
    got = {r.dataset: (r.rows_in, r.rows_out, r.issues_found.nulls_handled) for r in report.collect()}
    assert got == expected
    manifests = spark.read.json(f"{root}/refined/_manifests")
    manifest_rows = manifests.count()
    assert manifests.filter(F.col("path").contains("/refined/patients/")).agg(F.sum("rows")).first()[0] == refined_rows
    # A rerun replaces tables and adds manifest entries.
    lake.refresh(spark, sf0001, root)
    assert spark.read.parquet(f"{root}/refined/patients").count() == refined_rows
    assert spark.read.json(f"{root}/refined/_manifests").count() == 2 * manifest_rows


def test_empty_text_and_null_stay_apart_in_csv(spark, scratch_dir):
    table = spark.createDataFrame([("1", "", None), ("2", None, ""), ("3", " ", '"')], "id string, a string, b string")
    write_csv(table, f"{scratch_dir}/out")
    assert sorted(map(tuple, read_csv_as_text(spark, f"{scratch_dir}/out", table.columns).collect())) == [("1", "", None), ("2", None, ""), ("3", " ", '"')]

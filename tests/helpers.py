"""Builders of small patient, lab and variant tables for tests."""

from __future__ import annotations

from carelake.sources.tables import PATIENT_COLUMNS

SITE_SCHEMA = "line_id bigint, source_file string, " + ", ".join(f"{c} string" for c in PATIENT_COLUMNS)
NESTED_SCHEMA = (
    "record_no bigint, source_file string, patientID string, name struct<given:string,family:string>, "
    "birthDate string, gender string, bloodType string, "
    "encounter struct<admissionDate:string,dischargeDate:string,facility:string>, "
    "contact struct<phone:string,email:string>"
)
LAB_SCHEMA = (
    "lab_id bigint, patient_ref string, test_name string, test_value double, unit string, "
    "collection_date string, site string, received_at timestamp, comment string"
)
VARIANT_SCHEMA = (
    "patient_ref string, gene string, clinical_significance string, allele_frequency double, read_depth bigint, "
    "chromosome string, position bigint, ref_allele string, alt_allele string, sample_id string, called_at timestamp"
)
RANGE_SCHEMA = "test_name string, unit string, normal_low double, normal_high double, critical_low double, critical_high double"


def site_rows(spark, rows):
    """rows: (line_id, source_file, {column: value}) with absent columns null."""
    data = [(lid, src, *[vals.get(c) for c in PATIENT_COLUMNS]) for lid, src, vals in rows]
    return spark.createDataFrame(data, SITE_SCHEMA)


def no_nested(spark):
    return spark.createDataFrame([], NESTED_SCHEMA)


def hba1c_range(spark):
    # Range values of the example in the lab flag rules: 3.2 / 4.1 / 5.8 / 13.5.
    return spark.createDataFrame([("hba1c", "%", 4.1, 5.8, 3.2, 13.5)], RANGE_SCHEMA)

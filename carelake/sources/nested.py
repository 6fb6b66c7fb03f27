"""Nested patient JSON records flattened to the eleven patient columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Flat patient column -> path in a nested patient record.
NESTED_PATIENT_PATHS = (
    ("patient_id", "patientID"),
    ("first_name", "name.given"),
    ("last_name", "name.family"),
    ("date_of_birth", "birthDate"),
    ("sex", "gender"),
    ("blood_group", "bloodType"),
    ("admission_dt", "encounter.admissionDate"),
    ("discharge_dt", "encounter.dischargeDate"),
    ("contact_phone", "contact.phone"),
    ("contact_email", "contact.email"),
    ("site", "encounter.facility"),
)


def flatten_patient_records(nested: DataFrame, keep=("record_no", "source_file")) -> DataFrame:
    """One flat row per nested record; a null struct or field gives null, values unchanged."""
    cols = [F.col(k) for k in keep if k in nested.columns]
    cols += [F.col(path).cast("string").alias(name) for name, path in NESTED_PATIENT_PATHS]
    return nested.select(*cols)

"""Medication exposure per patient and drug from parsed medication log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import parse_date


def exposure(medications: DataFrame) -> DataFrame:
    """Per (patient_id, drug): log entries, first start date, entries with a numeric dose, largest dose.

    A dose counts as numeric when its whole text is a number ('500', '2.5');
    text such as '5 mg' does not. Start dates are read as 'YYYY-MM-DD'.
    """
    dose = F.when(F.col("dose_mg").rlike(r"^-?\d+(\.\d+)?$"), F.col("dose_mg").try_cast("double"))
    start = parse_date(F.col("start_date"), ("YYYY-MM-DD",))
    return (
        medications.filter(F.col("patient_id").isNotNull() & F.col("drug").isNotNull())
        .select("patient_id", "drug", dose.alias("dose"), start.alias("start"))
        .groupBy("patient_id", "drug")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("start").alias("first_start_date"),
            F.count("dose").alias("numeric_dose_entries"),
            F.max("dose").alias("max_dose_mg"),
        )
    )


def treatment_pathways(medications: DataFrame) -> DataFrame:
    """In which order patients first start their drugs, and how many ``patients`` share each ``pathway``.

    A pathway lists days in order, each with the drugs that first start on it. Every
    drug counts once per patient, so repeated and later courses change nothing.
    """
    start = parse_date(F.col("start_date"), ("YYYY-MM-DD",))
    courses = medications.select("patient_id", "drug", start.alias("day")).dropna()
    first = courses.groupBy("patient_id", "drug").agg(F.min("day").alias("day"))
    days = first.groupBy("patient_id", "day").agg(F.array_sort(F.collect_list("drug")).alias("drugs"))
    lines = days.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("day", "drugs"))).alias("days"))
    return lines.groupBy(F.col("days.drugs").alias("pathway")).agg(F.count(F.lit(1)).alias("patients"))

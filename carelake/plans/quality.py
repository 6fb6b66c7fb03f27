"""Quality jobs: null cells per column, anomaly counts, quality chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.clinical import AS_OF_DEFAULT
from carelake.operators import quality as qa
from carelake.operators.demographics import with_age
from carelake.operators.labs import negative_value_count

from carelake.plans.inputs import JobInputs
from carelake.plans.patients import AGE_SQL, REFINED_PATIENTS_CTE, site_quality_report
from carelake.sources.tables import Tables

RAW_CLINICAL_TABLES = ("site_patients", "nested_patients", "lab_results", "diagnoses", "genomic_variants")


def null_cells_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null cells, null-token cells and NaN cells per column of each raw clinical table."""
    t = Tables(spark, source_dir)
    out = None
    for name in RAW_CLINICAL_TABLES:
        part = qa.null_cells_per_column(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def detect_anomalies(spark: SparkSession, source_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """One row: implausible ages among refined patient rows and negative lab values."""
    i = JobInputs(spark, source_dir)
    aged = with_age(i.refined_rows.select("date_of_birth"), as_of)
    labs = i.tables.lab_results
    return qa.combine_single_rows(
        [(qa.invalid_age_count(aged), "invalid_age"), (negative_value_count(labs), "negative_lab_values")]
    )


def chart_data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicates removed and nulls handled per patient dataset, for the quality chart."""
    return qa.quality_chart_rows(site_quality_report(spark, source_dir))


# Reference SQL (DuckDB, tables as views under their names) stating the job's result.

DETECT_ANOMALIES_SQL = f"""WITH {REFINED_PATIENTS_CTE}
SELECT (SELECT count(*) FROM (SELECT {AGE_SQL} AS age FROM refined) WHERE age < 0 OR age > 120) AS invalid_age,
       (SELECT count(*) FROM lab_results WHERE test_value < 0 AND NOT isnan(test_value)) AS negative_lab_values"""

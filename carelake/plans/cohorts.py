"""Cohort jobs: high-risk patients, unified records and their counts, orphan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import cohorts as co
from carelake.operators import medications as med
from carelake.operators.graph import stored
from carelake.plans.inputs import JobInputs
from carelake.plans.patients import PATIENT_SEX_CTE, REFINED_PATIENTS_CTE


def medication_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medication log elements that are JSON objects, one column per known key."""
    return JobInputs(spark, source_dir).medications


def high_risk_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known patients with any HbA1c above 7.0 and any pathogenic variant."""
    return JobInputs(spark, source_dir).high_risk


def unified_rows_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient id: child row counts and the unified rows they produce, without the join."""
    return JobInputs(spark, source_dir).unified_counts


def unify_patient_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide unified record of every refined patient row and its child rows."""
    i = JobInputs(spark, source_dir)
    t = i.tables
    return co.unify_records(i.refined, t.diagnoses, i.medications, t.genomic_variants, t.lab_results)


def chart_high_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-risk cohort counts in unified rows by stored sex and top sites, plus patients."""
    i = JobInputs(spark, source_dir, share=True)
    t = i.tables
    # The cohort is small next to the tables: found once, it cuts each of them before anything is counted.
    cohort = stored(i.high_risk, "high_risk_cohort")

    def members(table: DataFrame, key: str = "patient_id") -> DataFrame:
        return table.join(cohort.withColumnRenamed("patient_id", key), key, "left_semi")

    refined = members(i.refined)
    counts = co.unified_rows_per_patient(
        refined, members(t.diagnoses), members(i.medications), members(t.genomic_variants, "patient_ref"), members(t.lab_results, "patient_ref")
    )
    return co.cohort_summary(cohort, refined, stored(counts, "high_risk_counts"))


def high_risk_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct high-risk patients per site and per consistent sex."""
    i = JobInputs(spark, source_dir, share=True)
    return co.cohort_by_site_and_sex(i.high_risk, i.refined_rows)


def orphan_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per child table: rows, rows without a key, and rows/patients unknown to the patient table."""
    i = JobInputs(spark, source_dir, share=True)
    t = i.tables
    parts = [
        co.orphan_rows("diagnoses", t.diagnoses, "patient_id", i.known_ids),
        co.orphan_rows("medications", i.medications, "patient_id", i.known_ids),
        co.orphan_rows("genomic_variants", t.genomic_variants, "patient_ref", i.known_ids),
        co.orphan_rows("lab_results", t.lab_results, "patient_ref", i.known_ids),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables as views under their names) stating each job's result.

_PATHOGENIC_REF_SQL = (
    "coalesce(lower(regexp_replace(clinical_significance, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))"
    " IN ('pathogenic', 'likely pathogenic'), false)"
)
HIGH_RISK_CTE = f"""cohort AS (
    SELECT DISTINCT patient_id FROM refined
    WHERE patient_id IN (SELECT patient_ref FROM lab_results
                         WHERE lower(test_name) = 'hba1c' AND test_value > 7.0 AND NOT isnan(test_value))
      AND patient_id IN (SELECT patient_ref FROM genomic_variants WHERE {_PATHOGENIC_REF_SQL})
)"""
_MEDICATIONS_CTE = """parsed_medications AS (
    SELECT record_id,
           CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.patient_id') END AS patient_id
    FROM medication_records
), medications AS (
    SELECT record_id, patient_id FROM parsed_medications WHERE kind = 'OBJECT'
)"""
_COUNTS_CTE = f"""{_MEDICATIONS_CTE}, per_patient AS (
    SELECT p.patient_id, p.patient_rows,
           coalesce(d.n, 0) AS diagnosis_rows, coalesce(m.n, 0) AS medication_rows,
           coalesce(v.n, 0) AS variant_rows, coalesce(l.n, 0) AS lab_rows
    FROM (SELECT patient_id, count(*) AS patient_rows FROM refined GROUP BY 1) p
    LEFT JOIN (SELECT patient_id, count(*) AS n FROM diagnoses WHERE patient_id IS NOT NULL GROUP BY 1) d
           ON p.patient_id = d.patient_id
    LEFT JOIN (SELECT patient_id, count(*) AS n FROM medications WHERE patient_id IS NOT NULL GROUP BY 1) m
           ON p.patient_id = m.patient_id
    LEFT JOIN (SELECT patient_ref, count(*) AS n FROM genomic_variants WHERE patient_ref IS NOT NULL GROUP BY 1) v
           ON p.patient_id = v.patient_ref
    LEFT JOIN (SELECT patient_ref, count(*) AS n FROM lab_results WHERE patient_ref IS NOT NULL GROUP BY 1) l
           ON p.patient_id = l.patient_ref
)"""

HIGH_RISK_PATIENTS_SQL = f"WITH {REFINED_PATIENTS_CTE}, {HIGH_RISK_CTE} SELECT patient_id FROM cohort"

UNIFIED_ROWS_PER_PATIENT_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {_COUNTS_CTE}
SELECT patient_id, CAST(patient_rows AS BIGINT) AS patient_rows, CAST(diagnosis_rows AS BIGINT) AS diagnosis_rows,
       CAST(medication_rows AS BIGINT) AS medication_rows, CAST(variant_rows AS BIGINT) AS variant_rows,
       CAST(lab_rows AS BIGINT) AS lab_rows,
       CAST(CAST(patient_rows AS DECIMAL(38,0)) * greatest(diagnosis_rows, 1) * greatest(medication_rows, 1)
            * greatest(variant_rows, 1) * greatest(lab_rows, 1) AS DECIMAL(38,0)) AS unified_rows
FROM per_patient"""

CHART_HIGH_RISK_SUMMARY_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {HIGH_RISK_CTE}, {_COUNTS_CTE}, weighted AS (
    SELECT r.sex, r.site,
           CAST(greatest(p.diagnosis_rows, 1) AS DECIMAL(38,0)) * greatest(p.medication_rows, 1)
           * greatest(p.variant_rows, 1) * greatest(p.lab_rows, 1) AS w
    FROM refined r JOIN per_patient p ON r.patient_id = p.patient_id
    WHERE r.patient_id IN (SELECT patient_id FROM cohort)
)
SELECT 'sex' AS type, sex AS category, CAST(sum(w) AS DECIMAL(38,0)) AS count FROM weighted GROUP BY sex
UNION ALL
SELECT * FROM (SELECT 'site', site, CAST(sum(w) AS DECIMAL(38,0)) AS c FROM weighted GROUP BY site
               ORDER BY c DESC, site LIMIT 10)
UNION ALL
SELECT 'patients', 'all', CAST(count(*) AS DECIMAL(38,0)) FROM cohort"""

HIGH_RISK_BY_SITE_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {HIGH_RISK_CTE}, members AS (
    SELECT * FROM refined WHERE patient_id IN (SELECT patient_id FROM cohort)
), {PATIENT_SEX_CTE.replace("FROM refined", "FROM members")}
SELECT 'site' AS type, site AS category, count(DISTINCT patient_id) AS patient_count FROM members GROUP BY site
UNION ALL
SELECT 'sex', coalesce(sex, 'Unknown'), count(*) FROM patient_sex GROUP BY 2"""

ORPHAN_CHILD_ROWS_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {_MEDICATIONS_CTE}, known AS (SELECT DISTINCT patient_id FROM refined),
children AS (
    SELECT 'diagnoses' AS child_table, patient_id AS k FROM diagnoses
    UNION ALL SELECT 'medications', patient_id FROM medications
    UNION ALL SELECT 'genomic_variants', patient_ref FROM genomic_variants
    UNION ALL SELECT 'lab_results', patient_ref FROM lab_results
), marked AS (
    SELECT c.child_table, c.k, c.k IS NOT NULL AND kn.patient_id IS NULL AS orphan
    FROM children c LEFT JOIN known kn ON c.k = kn.patient_id
)
SELECT child_table, count(*) AS rows, count(*) FILTER (WHERE k IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows, count(DISTINCT k) FILTER (WHERE orphan) AS orphan_patients
FROM marked GROUP BY child_table"""


def medication_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient and drug: entries, first start date and numeric doses from the medication logs."""
    return med.exposure(JobInputs(spark, source_dir).medications)

MEDICATION_EXPOSURE_SQL = """
WITH parsed AS (
    SELECT CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.patient_id') END AS patient_id,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.drug') END AS drug,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.dose_mg') END AS dose_mg,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.start_date') END AS start_date
    FROM medication_records
), rows AS (
    SELECT patient_id, drug,
           CASE WHEN regexp_full_match(dose_mg, '-?\\d+(\\.\\d+)?') THEN TRY_CAST(dose_mg AS DOUBLE) END AS dose,
           CASE WHEN regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}')
                THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start
    FROM parsed WHERE kind = 'OBJECT' AND patient_id IS NOT NULL AND drug IS NOT NULL
)
SELECT patient_id, drug, count(*) AS entries, min(start) AS first_start_date, count(dose) AS numeric_dose_entries,
       max(dose) AS max_dose_mg
FROM rows GROUP BY patient_id, drug
"""

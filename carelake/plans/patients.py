"""Patient jobs: cleaning and merging, quality report, demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import utc_now_text
from carelake.functions.clinical import AS_OF_DEFAULT
from carelake.functions.dates import DAY_FIRST_DATE_FORMATS, format_date, parse_date
from carelake.functions.text import null_if_token, source_system
from carelake.operators import demographics as demo
from carelake.operators import encounters as enc
from carelake.operators import patients as pt
from carelake.sources.nested import flatten_patient_records
from carelake.plans.inputs import JobInputs
from carelake.sources.tables import Tables


def refined_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined patient rows with file position ``line_no`` (used by several reports)."""
    return JobInputs(spark, source_dir).refined_rows


def clean_and_merge_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refined patient table: every site file and nested export cleaned, then unioned."""
    return refined_rows(spark, source_dir).drop("line_no")


def site_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset: rows in/out, repeats removed, null cells handled, encoding fallback."""
    t = Tables(spark, source_dir)
    lines = pt.cleaned_lines(t.site_patients, t.nested_patients)
    return pt.quality_report(pt.quality_counters(lines), utc_now_text())


def convert_patient_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested patient records flattened to ``record_no`` plus the eleven patient columns."""
    t = Tables(spark, source_dir)
    return flatten_patient_records(t.nested_patients, keep=("record_no",))


def patient_summary(spark: SparkSession, source_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Age band, sex and site counts of the refined patient rows, stacked in one table."""
    return demo.patient_summary(JobInputs(spark, source_dir, share=True).refined_rows, as_of)


def age_distribution(spark: SparkSession, source_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return demo.age_distribution(refined_rows(spark, source_dir), as_of)


def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return demo.gender_distribution(refined_rows(spark, source_dir))


def site_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return demo.site_distribution(refined_rows(spark, source_dir))


def patient_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    return demo.patient_sex(refined_rows(spark, source_dir))


def chart_age_distribution(spark: SparkSession, source_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Age band counts for the age chart: the summary's five bands, empty ones with 0.

    Only the age part of the summary is computed; its rows are the summary's
    'age_group' rows without the no-band row.
    """
    return age_distribution(spark, source_dir, as_of).filter(F.col("category").isNotNull())


def chart_gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sex counts for the gender chart: the summary's 'gender' rows, null as 'Unknown'."""
    dist = gender_distribution(spark, source_dir)
    return dist.select(F.coalesce(F.col("category"), F.lit(demo.UNKNOWN)).alias("category"), "count")


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date columns of site patient lines rewritten as YYYY-MM-DD, ambiguous dates day-first.

    Date columns are those whose name contains 'date' in any case.
    """
    sp = Tables(spark, source_dir).site_patients
    date_cols = [c for c in sp.columns if "date" in c.lower()]
    return sp.select(
        "line_id",
        *[format_date(parse_date(F.col(c), DAY_FIRST_DATE_FORMATS)).alias(c) for c in date_cols],
    )


def patient_age_bands(spark: SparkSession, source_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Age and age band of every site patient line (null tokens give null)."""
    sp = Tables(spark, source_dir).site_patients.select("line_id", "date_of_birth")
    return demo.with_age(sp, as_of).select("line_id", "age", "age_group")


def _raw_identity_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(patient_id, sex, system)`` of every raw patient row of both sources."""
    t = Tables(spark, source_dir)
    site = t.site_patients.select(
        null_if_token(F.col("patient_id")).alias("patient_id"),
        F.col("sex"),
        source_system(F.col("source_file")).alias("system"),
    )
    nested = t.nested_patients.select(
        null_if_token(F.col("patientID")).alias("patient_id"),
        F.col("gender").alias("sex"),
        source_system(F.col("source_file")).alias("system"),
    )
    return site.unionByName(nested)


def sex_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose rows disagree on sex after normalisation."""
    return demo.sex_conflicts(_raw_identity_lines(spark, source_dir))


def cross_site_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients recorded by more than one source system."""
    return demo.cross_site_patients(_raw_identity_lines(spark, source_dir))



# Reference SQL (DuckDB, tables as views under their names) stating each job's result.

TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'none'"
)
_COLS = ("patient_id", "first_name", "last_name", "date_of_birth", "sex", "blood_group", "admission_dt",
         "discharge_dt", "contact_phone", "contact_email", "site")
_NULLED = ", ".join(f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in _COLS)
_FILLED = ", ".join(f"coalesce({c}, 'unknown') AS {c}" for c in _COLS)
REFINED_PATIENTS_CTE = f"""lines AS (
    SELECT regexp_replace(source_file, '\\.[^./]*$', '') AS dataset, line_id AS line_no, {", ".join(_COLS)}
    FROM site_patients
    UNION ALL
    SELECT regexp_replace(source_file, '\\.[^./]*$', ''), record_no, patientID, name.given, name.family, birthDate,
           gender, bloodType, encounter.admissionDate, encounter.dischargeDate, contact.phone, contact.email,
           encounter.facility
    FROM nested_patients
), nulled AS (
    SELECT dataset, line_no, {_NULLED} FROM lines
), kept AS (
    SELECT dataset, {", ".join(_COLS)}, min(line_no) AS line_no, count(*) AS copies
    FROM nulled GROUP BY dataset, {", ".join(_COLS)}
), refined AS (
    SELECT dataset, line_no, {_FILLED} FROM kept
)"""

REPORT_DOB_SQL = """coalesce(
    CASE WHEN regexp_full_match(date_of_birth, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date_of_birth, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(date_of_birth, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(date_of_birth, '\\d{2}-\\d{2}-\\d{4}') THEN try_strptime(date_of_birth, '%m-%d-%Y') END,
    CASE WHEN regexp_full_match(date_of_birth, '\\d{2}-\\d{2}-\\d{4}') THEN try_strptime(date_of_birth, '%d-%m-%Y') END,
    CASE WHEN regexp_full_match(date_of_birth, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(date_of_birth, '%d/%m/%Y') END
)::DATE"""
AGE_SQL = f"CAST(floor(datediff('day', {REPORT_DOB_SQL}, DATE '2026-01-01') / 365.0) AS BIGINT)"
AGE_BAND_SQL = """CASE WHEN age > 0 AND age <= 18 THEN '0-18' WHEN age > 18 AND age <= 30 THEN '19-30'
    WHEN age > 30 AND age <= 45 THEN '31-45' WHEN age > 45 AND age <= 60 THEN '46-60'
    WHEN age > 60 AND age <= 100 THEN '60+' END"""
_SEX_NORM_SQL = """CASE WHEN lower(regexp_replace(sex, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) IN ('m', 'male') THEN 'M'
    WHEN lower(regexp_replace(sex, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) IN ('f', 'female') THEN 'F' END"""
PATIENT_SEX_CTE = f"""normed AS (
    SELECT patient_id, dataset, line_no, {_SEX_NORM_SQL} AS nsex FROM refined
), patient_sex AS (
    SELECT patient_id, arg_min(nsex, (dataset, line_no)) FILTER (WHERE nsex IS NOT NULL) AS sex, count(*) AS rows
    FROM normed GROUP BY patient_id
)"""

CLEAN_AND_MERGE_PATIENTS_SQL = f"WITH {REFINED_PATIENTS_CTE} SELECT dataset, {', '.join(_COLS)} FROM refined"

PATIENT_SEX_SQL = f"WITH {REFINED_PATIENTS_CTE}, {PATIENT_SEX_CTE} SELECT patient_id, sex FROM patient_sex"

GENDER_DISTRIBUTION_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {PATIENT_SEX_CTE}
SELECT coalesce(sex, 'Unknown') AS category, CAST(sum(rows) AS BIGINT) AS count FROM patient_sex GROUP BY 1"""

SITE_DISTRIBUTION_SQL = f"""WITH {REFINED_PATIENTS_CTE}
SELECT coalesce(site, 'Unknown') AS category, count(*) AS count FROM refined GROUP BY 1"""

_AGE_DIST_CTE = f"""aged AS (
    SELECT {AGE_SQL} AS age FROM refined
), banded AS (
    SELECT {AGE_BAND_SQL} AS band FROM aged
), bands(category) AS (VALUES ('0-18'), ('19-30'), ('31-45'), ('46-60'), ('60+')
), age_dist AS (
    SELECT b.category, count(x.band) AS count FROM bands b LEFT JOIN banded x ON x.band = b.category GROUP BY 1
    UNION ALL
    SELECT NULL, count(*) FROM banded WHERE band IS NULL HAVING count(*) > 0
)"""

AGE_DISTRIBUTION_SQL = f"WITH {REFINED_PATIENTS_CTE}, {_AGE_DIST_CTE} SELECT * FROM age_dist"

CHART_AGE_DISTRIBUTION_SQL = f"WITH {REFINED_PATIENTS_CTE}, {_AGE_DIST_CTE} SELECT * FROM age_dist WHERE category IS NOT NULL"

PATIENT_SUMMARY_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {PATIENT_SEX_CTE}, {_AGE_DIST_CTE}
SELECT category, count, 'age_group' AS type FROM age_dist
UNION ALL
SELECT coalesce(sex, 'Unknown'), CAST(sum(rows) AS BIGINT), 'gender' FROM patient_sex GROUP BY 1
UNION ALL
SELECT coalesce(site, 'Unknown'), count(*), 'site' FROM refined GROUP BY 1"""

CHART_GENDER_DISTRIBUTION_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {PATIENT_SEX_CTE}
SELECT coalesce(sex, 'Unknown') AS category, CAST(sum(rows) AS BIGINT) AS count FROM patient_sex GROUP BY 1"""

NORMALIZE_DATES_SQL = """
SELECT line_id, strftime(coalesce(
    CASE WHEN regexp_full_match(date_of_birth, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date_of_birth, '\\d{2}-\\d{2}-\\d{4}') THEN try_strptime(date_of_birth, '%d-%m-%Y') END,
    CASE WHEN regexp_full_match(date_of_birth, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(date_of_birth, '%d/%m/%Y') END
), '%Y-%m-%d') AS date_of_birth
FROM site_patients
"""

PATIENT_AGE_BANDS_SQL = f"""
SELECT line_id, age, {AGE_BAND_SQL} AS age_group FROM (SELECT line_id, {AGE_SQL} AS age FROM site_patients)
"""

_IDENTITY_CTE = f"""ident AS (
    SELECT CASE WHEN patient_id IN ({TOKENS_SQL}) THEN NULL ELSE patient_id END AS patient_id, sex,
           split_part(source_file, '/', 1) AS system FROM site_patients
    UNION ALL
    SELECT CASE WHEN patientID IN ({TOKENS_SQL}) THEN NULL ELSE patientID END, gender,
           split_part(source_file, '/', 1) FROM nested_patients
)"""

SEX_CONFLICTS_SQL = f"""WITH {_IDENTITY_CTE}
SELECT patient_id, list_sort(list(DISTINCT nsex) FILTER (WHERE nsex IS NOT NULL)) AS sexes, count(*) AS rows
FROM (SELECT patient_id, {_SEX_NORM_SQL} AS nsex FROM ident WHERE patient_id IS NOT NULL)
GROUP BY patient_id HAVING count(DISTINCT nsex) >= 2"""

CROSS_SITE_PATIENTS_SQL = f"""WITH {_IDENTITY_CTE}
SELECT patient_id, list_sort(list(DISTINCT system)) AS systems, count(*) AS rows
FROM ident WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(DISTINCT system) >= 2"""

CONVERT_PATIENT_JSON_SQL = """
SELECT record_no, patientID AS patient_id, name.given AS first_name, name.family AS last_name,
       birthDate AS date_of_birth, gender AS sex, bloodType AS blood_group,
       encounter.admissionDate AS admission_dt, encounter.dischargeDate AS discharge_dt,
       contact.phone AS contact_phone, contact.email AS contact_email, encounter.facility AS site
FROM nested_patients
"""


def readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: admissions, and admissions within 30 days after an earlier discharge."""
    return enc.readmissions(JobInputs(spark, source_dir, share=True).refined_rows)

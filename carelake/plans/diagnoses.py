"""Diagnosis jobs: chapter mapping, chapter frequencies, chapters by age band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import AS_OF_DEFAULT
from carelake.operators import diagnoses as dx
from carelake.operators.demographics import with_age
from carelake.operators.patients import FILL_VALUE
from carelake.plans.inputs import JobInputs
from carelake.plans.patients import AGE_BAND_SQL, AGE_SQL, REFINED_PATIENTS_CTE
from carelake.sources.tables import Tables


def map_icd_chapter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chapter name of every diagnosis by range lookup on the whole code."""
    t = Tables(spark, source_dir)
    return dx.map_chapters(t.diagnoses.select("diagnosis_id", "icd10_code"), t.icd_chapters).select(
        "diagnosis_id", "chapter_name"
    )


def _pairs(i: JobInputs) -> DataFrame:
    return dx.patient_chapters(i.tables.diagnoses, i.tables.icd_chapters, i.known_ids)


def diagnosis_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 chapters with the most distinct known patients."""
    return dx.top_chapters(dx.patients_per_chapter(_pairs(JobInputs(spark, source_dir))))


def patients_per_chapter_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct known patients for every chapter that occurs."""
    return dx.patients_per_chapter(_pairs(JobInputs(spark, source_dir)))


def chart_diagnosis_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top chapters ascending by patient count, with chart positions."""
    return dx.chart_order(diagnosis_frequency(spark, source_dir))


def approx_patients_per_chapter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct known patients for every chapter, from theta sketches.

    Rows go straight from the semi-join into per-chapter sketches: no exact
    distinct (patient, chapter) shuffle is needed.
    """
    i = JobInputs(spark, source_dir)
    t = i.tables
    rows = dx.map_chapters(
        t.diagnoses.filter(F.col("diagnosis_id").isNotNull() & F.col("patient_id").isNotNull()).select(
            "diagnosis_id", "patient_id", "icd10_code"
        ),
        t.icd_chapters,
    ).join(i.known_ids, "patient_id", "left_semi")
    return dx.approx_patients_per_chapter(rows)


def chapters_by_age_group(spark: SparkSession, source_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Distinct known patients per (chapter, age band); a patient counts in each of its bands."""
    i = JobInputs(spark, source_dir, share=True)
    pairs = _pairs(i)
    bands = with_age(i.refined_rows.select("patient_id", "date_of_birth"), as_of).select(
        "patient_id", "age_group"
    ).distinct()
    # Both sides are distinct per patient (at most one row per chapter, one per band).
    return (
        pairs.join(bands, "patient_id")
        .groupBy("chapter_name", "age_group")
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )


def comorbidity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis chapters that occur together in known patients, and how much more often than by chance."""
    i = JobInputs(spark, source_dir)
    known = i.known_ids.where(F.col("patient_id") != FILL_VALUE)
    return dx.comorbidity_pairs(dx.patient_chapters(i.tables.diagnoses, i.tables.icd_chapters, known))


# Reference SQL (DuckDB, tables as views under their names) stating each job's result.

CHAPTERS_CTE = """chapters AS (
    SELECT trim(split_part(code_range, '-', 1)) AS range_start, trim(split_part(code_range, '-', 2)) AS range_end,
           chapter_name, row_number() OVER () AS ordinal
    FROM icd_chapters
), mapped AS (
    SELECT d.diagnosis_id, d.patient_id,
           coalesce(arg_min(c.chapter_name, c.ordinal), 'Unknown') AS chapter_name
    FROM diagnoses d LEFT JOIN chapters c ON d.icd10_code >= c.range_start AND d.icd10_code <= c.range_end
    GROUP BY d.diagnosis_id, d.patient_id
)"""
_PAIRS_CTE = """pairs AS (
    SELECT DISTINCT patient_id, chapter_name FROM mapped
    WHERE diagnosis_id IS NOT NULL AND patient_id IN (SELECT patient_id FROM refined)
), top AS (
    SELECT chapter_name, count(*) AS patient_count FROM pairs GROUP BY 1
    ORDER BY patient_count DESC, chapter_name LIMIT 15
)"""

MAP_ICD_CHAPTER_SQL = f"WITH {CHAPTERS_CTE} SELECT diagnosis_id, chapter_name FROM mapped"

DIAGNOSIS_FREQUENCY_SQL = f"WITH {REFINED_PATIENTS_CTE}, {CHAPTERS_CTE}, {_PAIRS_CTE} SELECT * FROM top"

CHART_DIAGNOSIS_FREQUENCY_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {CHAPTERS_CTE}, {_PAIRS_CTE}
SELECT CAST(row_number() OVER (ORDER BY patient_count ASC, chapter_name DESC) AS INTEGER) AS position,
       chapter_name, patient_count
FROM top"""

CHAPTERS_BY_AGE_GROUP_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {CHAPTERS_CTE}, {_PAIRS_CTE}, bands AS (
    SELECT DISTINCT patient_id, {AGE_BAND_SQL} AS age_group
    FROM (SELECT patient_id, {AGE_SQL} AS age FROM refined)
)
SELECT p.chapter_name, b.age_group, count(*) AS patient_count
FROM pairs p JOIN bands b ON p.patient_id = b.patient_id GROUP BY 1, 2"""

COMORBIDITY_PAIRS_SQL = f"""WITH {REFINED_PATIENTS_CTE}, {CHAPTERS_CTE}, known_pairs AS (
    SELECT DISTINCT patient_id, chapter_name FROM mapped
    WHERE chapter_name != 'Unknown' AND patient_id != 'unknown' AND patient_id IN (SELECT patient_id FROM refined)
), alone AS (SELECT chapter_name, count(*) AS n FROM known_pairs GROUP BY 1)
SELECT p.chapter_name AS chapter_a, q.chapter_name AS chapter_b, count(*) AS patients,
       count(*) * (SELECT count(DISTINCT patient_id) FROM known_pairs) / (any_value(a.n) * any_value(b.n)) AS lift
FROM known_pairs p JOIN known_pairs q ON p.patient_id = q.patient_id AND p.chapter_name < q.chapter_name
JOIN alone a ON a.chapter_name = p.chapter_name JOIN alone b ON b.chapter_name = q.chapter_name GROUP BY 1, 2"""

"""Lab jobs: flags, statistics, trends, chart series, latest versions, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import job_folder
from carelake.operators import labs as lb
from carelake.plans.patients import TOKENS_SQL
from carelake.sources.tables import Tables


def lab_flagged_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lab row with its collection time parsed and a reference-range flag."""
    t = Tables(spark, source_dir)
    return lb.flag_labs(t.lab_results, t.lab_ranges)


def lab_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, exact median and sample standard deviation per exact test name."""
    return lb.lab_statistics(Tables(spark, source_dir).lab_results)


def approx_lab_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact counts and means with an approximate median per test, in fixed memory."""
    return lb.approx_lab_medians(Tables(spark, source_dir).lab_results)


def lab_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient and test: worsening, improving, stable or insufficient_data."""
    return lb.lab_trends(Tables(spark, source_dir).lab_results)


def lab_trend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of patient-test series per test and trend."""
    return lb.lab_trend_summary(lab_trends(spark, source_dir))


def chart_lab_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean HbA1c and creatinine value per collection time, for the trend chart."""
    return lb.lab_series(Tables(spark, source_dir).lab_results)


def latest_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per lab accession: the latest received version."""
    return lb.latest_versions(Tables(spark, source_dir).lab_results)


def lab_flag_rates_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per performing site, test and flag, with each flag's share."""
    return lb.flag_rates_by_site(lab_flagged_data(spark, source_dir))


def critical_results_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: critical, abnormal, normal and unranged lab rows."""
    return lb.results_per_patient(lab_flagged_data(spark, source_dir))


def standardize_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the refined lab table, and set unusable results aside with the reasons."""
    t = Tables(spark, source_dir)
    root = job_folder(spark, "standardize_lab_results", source_dir)
    results, usable = lb.standardized_results(lb.latest_versions(t.lab_results), t.lab_ranges), F.size("reasons") == 0
    # Both outputs come from one pass over the results.
    results.withColumn("usable", usable).write.mode("overwrite").partitionBy("usable").parquet(f"{root}/_standardized")
    written = spark.read.schema(results.withColumn("usable", usable).schema).parquet(f"{root}/_standardized")
    written.where("not usable").drop("usable").write.mode("overwrite").parquet(f"{root}/refined/_quarantine/lab_results")
    written.where("usable").drop("usable", "reasons").write.mode("overwrite").parquet(f"{root}/refined/lab_results")
    return spark.read.parquet(f"{root}/refined/lab_results")


# Reference SQL (DuckDB, tables as views under their names) stating each job's result.

_VALUE_SQL = "CASE WHEN isnan(test_value) THEN NULL ELSE test_value END"
_COLLECTION_TIME_SQL = """coalesce(
    CASE WHEN regexp_full_match(collection_date, '\\d{4}-\\d{2}-\\d{2}')
         THEN try_strptime(collection_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(collection_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(collection_date, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(collection_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(collection_date, '%Y-%m-%dT%H:%M:%S') END,
    CASE WHEN regexp_full_match(collection_date, '\\d{2}/\\d{2}/\\d{4}')
         THEN try_strptime(collection_date, '%m/%d/%Y') END)"""
_FLAGGED_CTE = f"""flagged AS (
    SELECT l.lab_id, l.patient_ref, l.test_name, {_VALUE_SQL} AS test_value, l.unit,
           {_COLLECTION_TIME_SQL} AS collection_date, l.site, l.received_at,
           CASE WHEN r.test_name IS NULL THEN 'unknown'
                WHEN {_VALUE_SQL} < r.critical_low OR {_VALUE_SQL} > r.critical_high THEN 'critical'
                WHEN {_VALUE_SQL} < r.normal_low OR {_VALUE_SQL} > r.normal_high THEN 'abnormal'
                ELSE 'normal' END AS flag
    FROM lab_results l LEFT JOIN lab_ranges r ON l.test_name = r.test_name
)"""

LAB_FLAGGED_DATA_SQL = f"WITH {_FLAGGED_CTE} SELECT * FROM flagged"

LAB_STATISTICS_SQL = f"""
SELECT test_name, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std
FROM (SELECT test_name, {_VALUE_SQL} AS v FROM lab_results WHERE test_name IS NOT NULL)
GROUP BY test_name
"""

_TRENDS_CTE = f"""ordered AS (
    SELECT patient_ref, test_name, {_VALUE_SQL} AS v,
           row_number() OVER (PARTITION BY patient_ref, test_name
                              ORDER BY {_COLLECTION_TIME_SQL} ASC NULLS LAST, lab_id, received_at) AS rn_first,
           row_number() OVER (PARTITION BY patient_ref, test_name
                              ORDER BY {_COLLECTION_TIME_SQL} DESC NULLS FIRST, lab_id DESC, received_at DESC) AS rn_last,
           count(*) OVER (PARTITION BY patient_ref, test_name) AS n
    FROM lab_results WHERE patient_ref IS NOT NULL AND test_name IS NOT NULL
), trends AS (
    SELECT patient_ref, test_name,
           CASE WHEN max(n) < 2 THEN 'insufficient_data'
                WHEN max(v) FILTER (WHERE rn_last = 1) > max(v) FILTER (WHERE rn_first = 1) THEN 'worsening'
                WHEN max(v) FILTER (WHERE rn_last = 1) < max(v) FILTER (WHERE rn_first = 1) THEN 'improving'
                ELSE 'stable' END AS trend
    FROM ordered GROUP BY patient_ref, test_name
)"""

LAB_TRENDS_SQL = f"WITH {_TRENDS_CTE} SELECT * FROM trends"

LAB_TREND_SUMMARY_SQL = f"WITH {_TRENDS_CTE} SELECT test_name, trend, count(*) AS series_count FROM trends GROUP BY ALL"

CHART_LAB_SERIES_SQL = f"""
SELECT lower(test_name) AS test_name, {_COLLECTION_TIME_SQL} AS collection_date, avg({_VALUE_SQL}) AS mean_value,
       count(*) AS rows
FROM lab_results
WHERE lower(test_name) IN ('hba1c', 'creatinine') AND {_COLLECTION_TIME_SQL} IS NOT NULL
GROUP BY ALL
"""

LATEST_LAB_RESULTS_SQL = """
SELECT lab_id, patient_ref, test_name, test_value, unit, collection_date, site, received_at, comment
FROM (SELECT *, row_number() OVER (PARTITION BY lab_id ORDER BY received_at DESC) AS rn FROM lab_results)
WHERE rn = 1
"""

LAB_FLAG_RATES_BY_SITE_SQL = f"""
WITH {_FLAGGED_CTE}, c AS (
    SELECT site, test_name, flag, count(*) AS row_count FROM flagged WHERE test_name IS NOT NULL GROUP BY ALL)
SELECT site, test_name, flag, row_count, row_count / sum(row_count) OVER (PARTITION BY site, test_name) AS share
FROM c
"""

CRITICAL_RESULTS_PER_PATIENT_SQL = f"""
WITH {_FLAGGED_CTE}
SELECT patient_ref,
       count(*) FILTER (WHERE flag = 'critical') AS critical_count,
       count(*) FILTER (WHERE flag = 'abnormal') AS abnormal_count,
       count(*) FILTER (WHERE flag = 'normal') AS normal_count,
       count(*) FILTER (WHERE flag = 'unknown') AS unknown_count,
       count(*) AS total_count
FROM flagged WHERE patient_ref IS NOT NULL GROUP BY patient_ref
"""


def lab_result_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab accessions received in several versions, with delay and whether the value changed."""
    return lb.result_corrections(Tables(spark, source_dir).lab_results)


def late_lab_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and collection month: lab rows received more than 30 days after collection."""
    return lb.late_arrivals(Tables(spark, source_dir).lab_results)

LAB_RESULT_CORRECTIONS_SQL = f"""
WITH versions AS (
    SELECT lab_id, received_at, first({_VALUE_SQL} ORDER BY {_VALUE_SQL} NULLS LAST) AS v
    FROM lab_results GROUP BY lab_id, received_at
), per AS (
    SELECT lab_id, count(*) AS versions, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           arg_min_null(v, received_at) AS first_value, arg_max_null(v, received_at) AS last_value
    FROM versions GROUP BY lab_id
)
SELECT lab_id, versions, first_received_at, last_received_at, first_value, last_value,
       first_value IS DISTINCT FROM last_value AS value_changed,
       (epoch(last_received_at) - epoch(first_received_at)) / 86400.0 AS correction_delay_days
FROM per WHERE versions > 1
"""

LATE_LAB_ARRIVALS_SQL = f"""
WITH t AS (
    SELECT site, CAST(date_trunc('month', {_COLLECTION_TIME_SQL}) AS DATE) AS collection_month,
           epoch(received_at) - epoch({_COLLECTION_TIME_SQL}) AS lag
    FROM lab_results
)
SELECT site, collection_month, count(*) AS row_count, count(*) FILTER (WHERE lag > 30 * 86400) AS late_rows,
       count(*) FILTER (WHERE lag > 30 * 86400) / count(*) AS late_share
FROM t WHERE collection_month IS NOT NULL GROUP BY site, collection_month
"""

def _known_sql(c: str) -> str:
    return f"CASE WHEN {c} NOT IN ({TOKENS_SQL}) THEN {c} END"


STANDARDIZE_LAB_RESULTS_SQL = f"""WITH latest AS (
    SELECT DISTINCT ON (lab_id) * FROM lab_results ORDER BY lab_id, received_at DESC
), named AS (
    SELECT lab_id, {_known_sql("patient_ref")} AS patient_id, lower({_known_sql("trim(test_name)")}) AS test_name, {_VALUE_SQL} AS test_value,
           {_known_sql("trim(unit)")} AS unit, {_COLLECTION_TIME_SQL} AS collected_at, site, received_at
    FROM latest
)
SELECT lab_id, patient_id, n.test_name, test_value, coalesce(n.unit, r.unit) AS unit, collected_at, site, received_at,
       CASE WHEN r.test_name IS NULL THEN 'unknown' WHEN test_value < critical_low OR test_value > critical_high THEN 'critical'
            WHEN test_value < normal_low OR test_value > normal_high THEN 'abnormal' ELSE 'normal' END AS flag
FROM named n LEFT JOIN lab_ranges r ON r.test_name = n.test_name
WHERE patient_id IS NOT NULL AND n.test_name IS NOT NULL AND collected_at IS NOT NULL AND test_value >= 0"""

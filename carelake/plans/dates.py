"""Date columns of any table rewritten as YYYY-MM-DD."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import job_folder
from carelake.functions.dates import rewritten_date
from carelake.plans.inputs import JobInputs

#: Tables whose dates are rewritten: their row id, and their date columns.
DATE_TABLES = {
    "site_patients": ("line_id", ("date_of_birth", "admission_dt", "discharge_dt")),
    "diagnoses": ("diagnosis_id", ("diagnosis_date",)),
    "medications": ("record_id", ("start_date",)),
}


def rewrite_dates(table: DataFrame, columns=None) -> DataFrame:
    """``table`` with its date columns as 'YYYY-MM-DD' text, read day-first; bad values become null.

    Without ``columns``, these are all whose name contains 'date' in any case.
    """
    names = [c for c in table.columns if "date" in c.lower()] if columns is None else columns
    return table.withColumns({c: rewritten_date(F.col(c)) for c in names})


def write_rewritten(tables: dict[str, DataFrame], root: str, date_tables: dict = DATE_TABLES) -> dict[str, str]:
    """Write each table as it is to the raw zone and with new dates to the refined zone; returns the refined paths."""
    paths = {}
    for name, table in tables.items():
        raw, paths[name] = f"{root}/raw/{name}", f"{root}/refined/dates/{name}"
        table.write.mode("overwrite").parquet(raw)
        rewrite_dates(table.sparkSession.read.schema(table.schema).parquet(raw), date_tables[name][1]).write.mode("overwrite").parquet(paths[name])
    return paths


def rewrite_table_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the date columns of patients, diagnoses and medications, and list every new value."""
    i = JobInputs(spark, source_dir)
    tables = {"site_patients": i.tables.site_patients, "diagnoses": i.tables.diagnoses, "medications": i.medications}
    paths = write_rewritten(tables, job_folder(spark, "rewrite_table_dates", source_dir))
    values = []
    for name, (row_id, columns) in DATE_TABLES.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("new_value")) for c in columns])
        values.append(spark.read.parquet(paths[name]).select(F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), F.inline(cells)))
    return reduce(DataFrame.unionByName, values)


# Reference SQL (DuckDB, tables as views under their names) stating the job's result.


def _new_date_sql(c: str) -> str:
    day = f"substr({c}, 1, 10)"
    return f"""CASE WHEN regexp_full_match(substr({c}, 11), '([ T]([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d)?)?') THEN strftime(coalesce(
        CASE WHEN regexp_full_match({day}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({day}, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match({day}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN try_strptime({day}, '%d-%m-%Y') END,
        CASE WHEN regexp_full_match({day}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({day}, '%d/%m/%Y') END), '%Y-%m-%d') END"""


REWRITE_TABLE_DATES_SQL = f"""
SELECT 'site_patients' AS table_name, line_id AS row_id, 'date_of_birth' AS column_name, {_new_date_sql("date_of_birth")} AS new_value FROM site_patients
UNION ALL SELECT 'site_patients', line_id, 'admission_dt', {_new_date_sql("admission_dt")} FROM site_patients
UNION ALL SELECT 'site_patients', line_id, 'discharge_dt', {_new_date_sql("discharge_dt")} FROM site_patients
UNION ALL SELECT 'diagnoses', diagnosis_id, 'diagnosis_date', {_new_date_sql("diagnosis_date")} FROM diagnoses
UNION ALL SELECT 'medications', record_id, 'start_date', {_new_date_sql("start_date")} FROM (
    SELECT record_id, json_extract_string(payload, '$.start_date') AS start_date
    FROM (SELECT record_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM medication_records) WHERE json_type(payload) = 'OBJECT')"""

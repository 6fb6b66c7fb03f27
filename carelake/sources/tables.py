"""Reading the clinical tables of a source folder.

Every table lives at ``<source_dir>/<name>.parquet``. Reads are lazy, so Catalyst
prunes columns and pushes filters into the parquet scan of whatever job uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PATIENT_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "sex",
    "blood_group",
    "admission_dt",
    "discharge_dt",
    "contact_phone",
    "contact_email",
    "site",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One clinical table of ``source_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessors for the tables of one source folder.

    Each table is opened once per instance, so a job that uses a table in
    several branches lists its files and reads its footers only once.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.source_dir, name)
        return self._opened[name]

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

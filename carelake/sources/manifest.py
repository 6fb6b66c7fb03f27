"""Manifests of written datasets: one row per data file with rows, schema and checksum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import utc_now_text
from carelake.sources.files import read_binary_files, scanned_path

MANIFEST_SCHEMA = (
    "file_name string, path string, rows bigint, columns int, schema map<string,string>, "
    "created_at string, checksum string"
)


def dataset_manifest(spark: SparkSession, dataset_path: str, created_at: str | None = None) -> DataFrame:
    """Describe every parquet data file of the dataset at ``dataset_path``.

    Row counts come from one scan grouped by file; checksums from one binary
    read of the same files. Both are one row per file before they are joined.
    """
    data = spark.read.parquet(dataset_path)
    schema_map = F.create_map(*[x for name, dtype in data.dtypes for x in (F.lit(name), F.lit(dtype))])
    n_cols = len(data.columns)
    rows = data.select(scanned_path().alias("path")).groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    sums = read_binary_files(spark, dataset_path, "*.parquet").select(
        "path", F.md5("content").alias("checksum")
    )
    created = created_at or utc_now_text()
    return sums.join(rows, "path", "left").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "path",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(n_cols).cast("int").alias("columns"),
        schema_map.alias("schema"),
        F.lit(created).alias("created_at"),
        "checksum",
    )


def append_manifest(manifest: DataFrame, history_path: str) -> None:
    """Add manifest rows to the zone's append-only manifest history (JSON Lines)."""
    manifest.write.mode("append").json(history_path)


def read_manifest_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(history_path)

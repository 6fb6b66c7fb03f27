"""Shared pieces of the streaming jobs: sources, epoch sinks, run helpers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH_COL = "epoch"


def table_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the parquet files of table ``name`` in ``source_dir``: ``<name>.parquet``, a file or a folder of files.

    New ones that land beside it as ``<name>-<number>.parquet`` are picked
    up as new micro-batches; ``_`` or ``.`` may stand for the hyphen.
    """
    path = f"{source_dir.rstrip('/')}/{name}{{,[-_.][0-9]*}}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every parquet file of ``folder`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed because the path has no data yet, and not for another reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's output to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/{EPOCH_COL}={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame | None:
    """All epoch folders written so far (optionally only those before ``before``), or None."""
    try:
        reader = spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(f"{path}/{EPOCH_COL}=*")
    except AnalysisException as error:
        if not _nothing_there(error):
            raise
        return None
    if before is not None:
        df = df.filter(F.col(EPOCH_COL) < before)
    return df


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not _nothing_there(error):
            raise
        return None


def row_key(*cols: Column) -> Column:
    """A 256-bit digest of the given values (nulls kept distinct from text) for dedup state."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def run_available(
    stream_writer,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start a streaming query with its checkpoint.

    Without ``trigger`` it processes everything available now and returns once
    done. With a trigger such as ``{"processingTime": "1 minute"}`` it keeps
    running and the started query is returned for the caller to manage.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query

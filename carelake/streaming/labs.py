"""Streaming lab jobs: flags, latest versions, critical alerts, daily volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.clinical import nan_to_null
from carelake.functions.dates import parse_collection_time
from carelake.operators.labs import flag_labs, latest_versions
from carelake.streaming.common import read_parquet_or_none, run_available, write_epoch

# Buckets of the refined lab table; a batch rewrites only the buckets it touches.
# Size it so one bucket holds about a gigabyte of the table (for instance 100,000
# buckets for 100 TB).
LAB_BUCKETS = 64


def run_lab_flags(
    labs_stream: DataFrame,
    ranges: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Append every received lab row, flagged, to ``sink`` exactly once.

    The flag is a stream-static join against the broadcast range table; the
    file sink and checkpoint together make restarts lose and repeat nothing.
    """
    flagged = flag_labs(labs_stream, ranges)
    writer = flagged.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run_available(writer, checkpoint, trigger)


def _keep_bucket_count(spark, staging: str, buckets: int) -> None:
    """Note the table's bucket count beside it on first use, and refuse another later: rows would be looked for in the wrong bucket."""
    noted = read_parquet_or_none(spark, f"{staging}/buckets")
    if noted is None:
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{staging}/buckets")
    elif (used := noted.first()["buckets"]) != buckets:
        raise ValueError(f"the lab table has {used} buckets, not {buckets}; write it anew to change their number")


def merge_latest(spark, batch: DataFrame, target: str, staging: str, epoch_id: int, buckets: int = LAB_BUCKETS) -> None:
    """Upsert a batch into the bucketed lab table: newest ``received_at`` per lab_id wins.

    Only buckets present in the batch are read and rewritten (dynamic partition
    overwrite). The merged buckets are first written to a per-epoch staging
    folder, and then noted as complete with a digest of the batch. If a run stops
    while it replaces buckets of the target, the replayed batch takes the staged
    buckets again and doesn't merge with a target that lacks some.
    """
    _keep_bucket_count(spark, staging, buckets)
    bucket = F.pmod(F.xxhash64("lab_id"), F.lit(buckets)).cast("int")
    incoming = latest_versions(batch).withColumn("bucket", bucket)
    per_bucket = incoming.groupBy("bucket").agg(F.sum(F.xxhash64(*incoming.columns).cast("decimal(38,0)")).alias("digest")).collect()
    if not per_bucket:
        return
    touched = [r["bucket"] for r in per_bucket]
    digest = str(sum(r["digest"] for r in per_bucket))
    # Two folders in turn: the last batch's stage stays until this one is merged, and none pile up.
    stage, complete = f"{staging}/stage={epoch_id % 2}", f"{staging}/complete/stage={epoch_id % 2}"
    noted = read_parquet_or_none(spark, complete)
    if noted is None or tuple(noted.select("epoch", "digest").first()) != (epoch_id, digest):
        existing = read_parquet_or_none(spark, target)
        if existing is None:
            merged = incoming
        else:
            current = existing.filter(F.col("bucket").isin(touched)).drop("bucket")
            merged = latest_versions(current.unionByName(incoming.drop("bucket"))).withColumn("bucket", bucket)
        # One task writes each bucket, so a bucket is one file, not one per task.
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(stage)
        spark.createDataFrame([(epoch_id, digest)], "epoch bigint, digest string").write.mode("overwrite").parquet(complete)
    (
        spark.read.parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(target)
    )


def run_latest_lab_results(
    labs_stream: DataFrame,
    target: str,
    staging: str,
    checkpoint: str,
    buckets: int = LAB_BUCKETS,
    trigger: dict | None = None,
):
    """Keep ``target`` holding one current row per lab accession as batches arrive."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, target, staging, epoch_id, buckets)

    return run_available(labs_stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def run_critical_alerts(
    labs_stream: DataFrame,
    ranges: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """One alert per lab_id: its earliest-received critical version, raised once.

    The stream's state holds each alerted lab_id with the time of the batch that
    raised it. Only those raised by the current batch are written, so no batch reads
    what earlier ones wrote. A batch that is repeated after a failure has the same time.
    """
    critical = flag_labs(labs_stream, ranges).filter(F.col("flag") == "critical").withColumn("batch", F.current_timestamp())
    alerts = critical.groupBy("lab_id").agg(
        F.min_by(F.struct("patient_ref", "test_name", "test_value", "received_at"), F.struct("batch", "received_at")).alias("a"),
        F.min("batch").alias("raised"),
        F.max("batch").alias("batch"),
    )

    def emit(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.where("raised = batch").select("lab_id", "a.*"), sink, epoch_id)

    return run_available(alerts.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)


def run_daily_lab_volume(
    labs_stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Running rows, value count and value sum per (collection day, test).

    No watermark: late rows received months after collection must still update
    their day. State holds one entry per (day, test), which grows with the
    calendar, not with the data. Each batch overwrites the target with the
    complete current aggregate.
    """
    day = F.to_date(parse_collection_time(F.col("collection_date")))
    v = nan_to_null(F.col("test_value"))
    agg = (
        labs_stream.select(day.alias("collection_day"), "test_name", v.alias("v"))
        .filter(F.col("collection_day").isNotNull() & F.col("test_name").isNotNull())
        .groupBy("collection_day", "test_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("v").alias("value_count"),
            F.sum("v").alias("value_sum"),
        )
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return run_available(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)

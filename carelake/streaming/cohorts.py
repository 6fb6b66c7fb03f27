"""Streaming high-risk cohort: patients enter once both conditions have been seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.clinical import nan_to_null
from carelake.operators.genomics import passes_significance
from carelake.streaming.common import run_available, write_epoch


def run_high_risk(
    labs_stream: DataFrame,
    variants_stream: DataFrame,
    known_ids: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Append each known patient once, as soon as a high HbA1c and a pathogenic variant were seen.

    Both streams are reduced to patient ids and united. The stream's state holds, per
    patient, the times of the batches that first met each condition. A patient enters
    in the batch that met the later one, so no batch reads what earlier ones wrote.
    """
    batch_time, never = F.current_timestamp(), F.lit(None).cast("timestamp")
    high_lab = labs_stream.filter(
        (F.lower(F.col("test_name")) == "hba1c")
        & (nan_to_null(F.col("test_value")) > 7.0)
        & F.col("patient_ref").isNotNull()
    ).select(F.col("patient_ref").alias("patient_id"), batch_time.alias("lab"), never.alias("variant"))
    pathogenic = variants_stream.filter(passes_significance() & F.col("patient_ref").isNotNull()).select(
        F.col("patient_ref").alias("patient_id"), never.alias("lab"), batch_time.alias("variant")
    )
    seen = (
        high_lab.unionByName(pathogenic)
        .groupBy("patient_id")
        .agg(F.min("lab").alias("lab"), F.min("variant").alias("variant"), F.greatest(F.max("lab"), F.max("variant")).alias("batch"))
    )

    def emit(batch: DataFrame, epoch_id: int) -> None:
        entering = batch.where("lab is not null and variant is not null and greatest(lab, variant) = batch").select("patient_id")
        write_epoch(entering.join(known_ids, "patient_id", "left_semi"), sink, epoch_id)

    return run_available(seen.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)

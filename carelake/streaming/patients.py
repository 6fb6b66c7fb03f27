"""Streaming site-patient cleaning with per-dataset quality counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import NULL_TOKENS
from carelake.operators.patients import fill_unknown, null_cell_count, site_patient_lines
from carelake.sources.tables import PATIENT_COLUMNS
from carelake.streaming.common import read_epochs, row_key, run_available, write_epoch


def run_site_quality(
    site_stream: DataFrame,
    refined: str,
    counters: str,
    received: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Clean arriving site lines, append them to the refined table and count per dataset.

    A line equal (all eleven columns, nulls equal) to one seen earlier in its
    dataset, in this or any earlier batch, is removed. Dedup state is a digest
    per distinct (dataset, row). A second stateless query counts lines received.
    """
    lines = site_patient_lines(site_stream, NULL_TOKENS)
    keyed = lines.withColumn("_key", row_key(F.col("dataset"), *[F.col(c) for c in PATIENT_COLUMNS]))
    distinct = keyed.dropDuplicates(["_key"]).drop("_key")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(fill_unknown(batch).drop("line_no"), refined, epoch_id)
        write_epoch(
            batch.groupBy("dataset").agg(
                F.count(F.lit(1)).alias("rows_out"), F.sum(null_cell_count()).alias("nulls_handled")
            ),
            counters,
            epoch_id,
        )

    def count_in(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows_in")), received, epoch_id)

    main = run_available(distinct.writeStream.foreachBatch(handle), f"{checkpoint}/clean", trigger)
    counts = run_available(lines.writeStream.foreachBatch(count_in), f"{checkpoint}/received", trigger)
    return main, counts


def counters_so_far(spark, counters: str, received: str) -> DataFrame:
    """Per dataset: rows in and out, repeats removed and null cells handled, over all batches."""
    out = read_epochs(spark, counters).groupBy("dataset").agg(
        F.sum("rows_out").cast("bigint").alias("rows_out"), F.sum("nulls_handled").cast("bigint").alias("nulls_handled")
    )
    inn = read_epochs(spark, received).groupBy("dataset").agg(F.sum("rows_in").cast("bigint").alias("rows_in"))
    return inn.join(out, "dataset", "left").select(
        "dataset",
        "rows_in",
        F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
        (F.col("rows_in") - F.coalesce("rows_out", F.lit(0))).cast("bigint").alias("duplicates_removed"),
        F.coalesce("nulls_handled", F.lit(0)).cast("bigint").alias("nulls_handled"),
    )

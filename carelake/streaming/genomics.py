"""Streaming variant filter with exact-repeat removal across batches and funnel counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.genomics import passes_depth, passes_frequency, passes_significance
from carelake.streaming.common import read_epochs, row_key, run_available, write_epoch

COUNTER_SCHEMA = (
    "distinct_rows bigint, non_pathogenic_removed bigint, low_confidence_removed bigint, "
    "low_depth_removed bigint, rows_out bigint"
)


def run_variant_filter(
    variants_stream: DataFrame,
    sink: str,
    counters: str,
    received: str,
    checkpoint: str,
    watermark: str | None = None,
    trigger: dict | None = None,
):
    """Append distinct confident pathogenic variants and per-batch funnel counters.

    Dedup state holds a 256-bit digest per distinct row, not the row. By
    default it is kept for the life of the stream, so a repeat arriving at any
    later time is still caught. Repeats always share ``called_at``; when the
    source is known to arrive in ``called_at`` order, ``watermark`` (e.g.
    '1 day') lets state expire, at the cost of dropping rows later than that.
    A second, stateless query counts rows received per batch for ``rows_in``.
    """
    cols = variants_stream.columns
    keyed = variants_stream.withColumn("_key", row_key(*[F.col(c) for c in cols]))
    if watermark:
        keyed = keyed.withWatermark("called_at", watermark)
    distinct = keyed.dropDuplicates(["_key", "called_at"]).drop("_key")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sig, af, depth = passes_significance(), passes_frequency(), passes_depth()
        write_epoch(batch.filter(sig & af & depth), sink, epoch_id)
        write_epoch(
            batch.agg(
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(~sig).alias("non_pathogenic_removed"),
                F.count_if(sig & ~af).alias("low_confidence_removed"),
                F.count_if(sig & af & ~depth).alias("low_depth_removed"),
                F.count_if(sig & af & depth).alias("rows_out"),
            ),
            counters,
            epoch_id,
        )

    def count_in(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.agg(F.count(F.lit(1)).alias("rows_in")), received, epoch_id)

    main = run_available(distinct.writeStream.foreachBatch(handle), f"{checkpoint}/filter", trigger)
    counts = run_available(variants_stream.writeStream.foreachBatch(count_in), f"{checkpoint}/received", trigger)
    return main, counts


def funnel_from_counters(spark, counters: str, received: str, dataset: str = "genomics_variants") -> DataFrame:
    """The variant funnel summed over all batches so far."""
    c = read_epochs(spark, counters)
    r = read_epochs(spark, received)
    if c is None or r is None:
        raise ValueError("no variant batches processed yet")
    names = ("distinct_rows", "non_pathogenic_removed", "low_confidence_removed", "low_depth_removed", "rows_out")
    totals = c.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    rows_in = r.agg(F.sum("rows_in").cast("bigint").alias("rows_in"))
    # Two single-row aggregates become one row through a keyed join on a constant.
    both = totals.withColumn("_k", F.lit(1)).join(rows_in.withColumn("_k", F.lit(1)), "_k")
    return both.select(
        F.lit(dataset).alias("dataset"),
        "rows_in",
        F.struct(
            (F.col("rows_in") - F.col("distinct_rows")).alias("duplicates_removed"),
            F.col("low_confidence_removed"),
            F.col("non_pathogenic_removed"),
            F.col("low_depth_removed"),
        ).alias("issues_found"),
        "rows_out",
    )

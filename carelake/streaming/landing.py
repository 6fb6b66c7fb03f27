"""Incremental ingest of landed patient CSV files, each path processed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.landing import parse_patient_csv, with_encoding
from carelake.streaming.common import run_available, write_epoch

SITE_CSV_KIND = "site_patients_csv"


def run_landing_ingest(
    landing_stream: DataFrame,
    rows_sink: str,
    encodings_sink: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Parse newly landed site CSV files and append their rows; record each file's encoding.

    A file is new when its path has not been processed: the path set is kept
    in checkpointed state, so stops and restarts neither skip nor repeat a file.
    """
    new_files = landing_stream.filter(F.col("kind") == SITE_CSV_KIND).dropDuplicates(["path"])

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        files = batch.select("path", "content").persist()
        write_epoch(parse_patient_csv(files), rows_sink, epoch_id)
        write_epoch(with_encoding(files).select("path", "encoding", "encoding_fixed"), encodings_sink, epoch_id)
        files.unpersist()

    return run_available(new_files.writeStream.foreachBatch(ingest), checkpoint, trigger)

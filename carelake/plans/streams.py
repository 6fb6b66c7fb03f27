"""Streaming jobs run over a source folder until everything in it has been processed.

Each job streams its tables from ``source_dir``, keeps checkpoint and output in
its own folder (see ``context.job_folder``), and returns the output table read back.
With a lake root set, a second run goes on where the first one ended.
Running the same streams continuously against a landing folder is the
production shape; these entry points process what is available and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.context import job_folder
from carelake.operators.patients import known_patient_ids
from carelake.plans.patients import refined_rows
from carelake.sources.tables import Tables
from carelake.streaming import cohorts as sc
from carelake.streaming import genomics as sg
from carelake.streaming import labs as sl
from carelake.streaming import landing as sn
from carelake.streaming import patients as sp
from carelake.streaming.common import EPOCH_COL, read_epochs, table_stream


def _epochs(spark: SparkSession, path: str) -> DataFrame:
    df = read_epochs(spark, path)
    if df is None:
        raise ValueError(f"stream wrote nothing to {path}")
    return df.drop(EPOCH_COL)


def stream_lab_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged lab rows appended once each as results are received."""
    root = job_folder(spark, "stream_lab_flags", source_dir)
    sl.run_lab_flags(
        table_stream(spark, source_dir, "lab_results"),
        Tables(spark, source_dir).lab_ranges,
        f"{root}/consumption/lab_flagged_data",
        f"{root}/_checkpoints/lab_flags",
    )
    return spark.read.parquet(f"{root}/consumption/lab_flagged_data")


def stream_latest_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refined lab table kept current by merging batches by accession."""
    root = job_folder(spark, "stream_latest_lab_results", source_dir)
    target = f"{root}/refined/lab_results"
    sl.run_latest_lab_results(
        table_stream(spark, source_dir, "lab_results"), target, f"{root}/_staging/lab_results", f"{root}/_checkpoints/latest"
    )
    return spark.read.parquet(target).drop("bucket")


def stream_critical_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per lab accession with a critical version."""
    root = job_folder(spark, "stream_critical_alerts", source_dir)
    sink = f"{root}/consumption/critical_alerts"
    sl.run_critical_alerts(
        table_stream(spark, source_dir, "lab_results"), Tables(spark, source_dir).lab_ranges, sink, f"{root}/_checkpoints/alerts"
    )
    return _epochs(spark, sink)


def stream_daily_lab_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running lab volume per collection day and test."""
    root = job_folder(spark, "stream_daily_lab_volume", source_dir)
    target = f"{root}/consumption/daily_lab_volume"
    sl.run_daily_lab_volume(table_stream(spark, source_dir, "lab_results"), target, f"{root}/_checkpoints/volume")
    return spark.read.parquet(target)


def stream_high_risk_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The high-risk cohort maintained as lab results and variant calls arrive."""
    root = job_folder(spark, "stream_high_risk_patients", source_dir)
    sink = f"{root}/consumption/high_risk_patients"
    # The refined patients are fixed for the stream: write their ids once, so
    # no micro-batch repeats the patient cleaning.
    known_path = f"{root}/refined/known_patient_ids"
    known_patient_ids(refined_rows(spark, source_dir)).write.mode("overwrite").parquet(known_path)
    known = spark.read.parquet(known_path)
    sc.run_high_risk(
        table_stream(spark, source_dir, "lab_results"),
        table_stream(spark, source_dir, "genomic_variants"),
        known,
        sink,
        f"{root}/_checkpoints/high_risk",
    )
    return _epochs(spark, sink)


def stream_variant_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confident pathogenic variants, repeats across batches removed."""
    root = job_folder(spark, "stream_variant_filter", source_dir)
    sink = f"{root}/refined/genomics_filtered"
    sg.run_variant_filter(
        table_stream(spark, source_dir, "genomic_variants"),
        sink,
        f"{root}/_logs/variant_counters",
        f"{root}/_logs/variant_received",
        f"{root}/_checkpoints/variants",
    )
    return _epochs(spark, sink)


def stream_site_quality_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-dataset quality counters of site patient lines kept current as lines arrive."""
    root = job_folder(spark, "stream_site_quality_counters", source_dir)
    counters, received = f"{root}/_logs/site_counters", f"{root}/_logs/site_received"
    sp.run_site_quality(
        table_stream(spark, source_dir, "site_patients"),
        f"{root}/refined/site_patients",
        counters,
        received,
        f"{root}/_checkpoints/site_quality",
    )
    return sp.counters_so_far(spark, counters, received)


def incremental_landing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of newly landed patient CSV files, each file processed once."""
    root = job_folder(spark, "incremental_landing_ingest", source_dir)
    rows = f"{root}/refined/landed_site_patients"
    sn.run_landing_ingest(
        table_stream(spark, source_dir, "landing_files"), rows, f"{root}/_logs/landing_encodings", f"{root}/_checkpoints/landing"
    )
    return _epochs(spark, rows)

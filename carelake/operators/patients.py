"""Patient rows from every source: flattening, null tokens, per-file dedup, filling.

A *dataset* is one source file, named by its path without the last extension.
Rows of one dataset that are equal in all eleven patient columns keep one copy;
equal rows in different datasets all stay. The dedup is one aggregation keyed
on (dataset, eleven columns), so runs of copies collapse in the map-side
partial aggregate before anything is shuffled, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import NULL_TOKENS, dataset_name, null_if_token
from carelake.sources.nested import NESTED_PATIENT_PATHS
from carelake.sources.tables import PATIENT_COLUMNS

FILL_VALUE = "unknown"


def _cell(c, tokens):
    return null_if_token(c, tokens) if tokens else c


def site_patient_lines(site_patients: DataFrame, tokens=None) -> DataFrame:
    """Site CSV lines as ``(dataset, line_no, <11 columns>)``; ``tokens`` become null if given."""
    return site_patients.select(
        dataset_name(F.col("source_file")).alias("dataset"),
        F.col("line_id").alias("line_no"),
        *[_cell(F.col(c), tokens).alias(c) for c in PATIENT_COLUMNS],
    )


def nested_patient_lines(nested_patients: DataFrame, tokens=None) -> DataFrame:
    """Nested export records as ``(dataset, line_no, <11 columns>)``; ``tokens`` become null if given."""
    paths = dict(NESTED_PATIENT_PATHS)
    return nested_patients.select(
        dataset_name(F.col("source_file")).alias("dataset"),
        F.col("record_no").alias("line_no"),
        *[_cell(F.col(paths[c]).cast("string"), tokens).alias(c) for c in PATIENT_COLUMNS],
    )


def patient_lines(site_patients: DataFrame, nested_patients: DataFrame, tokens=None) -> DataFrame:
    """All patient rows of both sources, aligned by column name, null tokens nulled if given."""
    return site_patient_lines(site_patients, tokens).unionByName(nested_patient_lines(nested_patients, tokens))


def cleaned_lines(site_patients: DataFrame, nested_patients: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """All patient rows with null tokens nulled, in one projection per source."""
    return patient_lines(site_patients, nested_patients, tokens)


def nullify_tokens(df: DataFrame, columns=PATIENT_COLUMNS, tokens=NULL_TOKENS) -> DataFrame:
    """Null tokens in ``columns`` become null; other columns pass through."""
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in columns})


def null_cell_count(columns=PATIENT_COLUMNS):
    """Expression counting the null cells of one row across ``columns``."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def distinct_patient_rows(lines: DataFrame, columns=PATIENT_COLUMNS) -> DataFrame:
    """One row per distinct (dataset, columns) with ``copies`` and the first ``line_no``.

    Nulls compare equal. Input should already have null tokens nulled.
    """
    return lines.groupBy("dataset", *columns).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_no").alias("line_no"),
    )


def fill_unknown(df: DataFrame, columns=PATIENT_COLUMNS, value: str = FILL_VALUE) -> DataFrame:
    """Every null in ``columns`` becomes ``value``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def refined_patient_rows(site_patients: DataFrame, nested_patients: DataFrame) -> DataFrame:
    """Cleaned patient rows with their file position: ``(dataset, line_no, <11 columns>)``.

    Null tokens nulled, exact repeats per dataset removed (first line kept),
    gaps filled with 'unknown'.
    """
    kept = distinct_patient_rows(cleaned_lines(site_patients, nested_patients))
    return kept.select(
        "dataset", "line_no", *[F.coalesce(F.col(c), F.lit(FILL_VALUE)).alias(c) for c in PATIENT_COLUMNS]
    )


def clean_and_merge(site_patients: DataFrame, nested_patients: DataFrame) -> DataFrame:
    """The refined patient table: ``(dataset, <11 columns>)``."""
    return refined_patient_rows(site_patients, nested_patients).drop("line_no")


def quality_counters(lines: DataFrame, columns=PATIENT_COLUMNS, encoding_fixed=None) -> DataFrame:
    """Per dataset: rows in/out, repeats removed and null cells of the kept rows.

    ``lines`` are raw rows with null tokens already nulled. ``encoding_fixed``
    is an optional DataFrame ``(dataset, encoding_fixed)``; datasets read from
    decoded tables get 0.
    """
    kept = distinct_patient_rows(lines, columns).withColumn("nulls", null_cell_count(columns))
    counters = kept.groupBy("dataset").agg(
        F.sum("copies").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).cast("bigint").alias("rows_out"),
        F.sum("nulls").cast("bigint").alias("nulls_handled"),
    )
    if encoding_fixed is not None:
        counters = counters.join(encoding_fixed, "dataset", "left")
    else:
        counters = counters.withColumn("encoding_fixed", F.lit(None).cast("int"))
    return counters.withColumn("encoding_fixed", F.coalesce(F.col("encoding_fixed").cast("int"), F.lit(0)))


def quality_report(counters: DataFrame, processed_at: str) -> DataFrame:
    """Quality report rows with the nested ``issues_found`` record and a UTC run time."""
    return counters.select(
        "dataset",
        "rows_in",
        "rows_out",
        F.struct(
            (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
            F.col("nulls_handled").alias("nulls_handled"),
            F.col("encoding_fixed").cast("int").alias("encoding_fixed"),
        ).alias("issues_found"),
        F.lit(processed_at).alias("processing_timestamp"),
    )


def known_patient_ids(refined: DataFrame) -> DataFrame:
    """Distinct patient ids of the refined patient rows ('unknown' included)."""
    return refined.select("patient_id").distinct()

"""From landed files to refined tables: one load fills all of them, or none.

Each load writes its tables to a folder of its own and is entered in the list of
loads when it is complete. Readers follow the last entry, so they never see a
half-written table, and a load that was stopped leaves the earlier one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import job_folder, utc_now_text
from carelake.functions.text import dataset_name
from carelake.operators.patients import FILL_VALUE
from carelake.plans.files import SITE_CSV_KIND, land_raw, landed_files
from carelake.sources import files as fl
from carelake.sources.landing import TEXT_KINDS, csv_lines, decoded_text, parse_csv, patient_file_rows, with_encoding
from carelake.sources.manifest import append_manifest, dataset_manifest
from carelake.sources.payloads import parse_medication_payloads
from carelake.sources.tables import PATIENT_COLUMNS

LABS_CSV_KIND, MEDICATIONS_KIND = "labs_csv", "medications_json"
LAB_FILE_COLUMNS = ("patient_ref", "test_name", "test_value", "collection_date")
LOADS_SCHEMA = "load string, finished_at string"


def refine_patient_files(distinct_rows: DataFrame) -> DataFrame:
    """Rows of :func:`patient_file_rows` as refined patient rows: gaps filled, but for columns that the file lacks."""
    filled = [F.when(F.array_contains("lacking", c), F.col(c)).otherwise(F.coalesce(c, F.lit(FILL_VALUE))).alias(c) for c in PATIENT_COLUMNS]
    return distinct_rows.select(dataset_name(F.col("path")).alias("dataset"), *filled)


def refine_landed_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined patient rows of all landed site CSV files."""
    return refine_patient_files(patient_file_rows(landed_files(spark, source_dir, [SITE_CSV_KIND])))


def files_in_folder(spark: SparkSession, folder: str, kinds: dict[str, str]) -> DataFrame:
    """Files below ``folder`` in the shape of the landing table; ``kinds`` maps name patterns such as ``labs*.csv`` to kinds."""
    parts = [fl.read_binary_files(spark, folder, glob).select("path", F.lit(kind).alias("kind"), "content") for glob, kind in kinds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_files(files: DataFrame, root: str) -> DataFrame:
    """Load landed files (``path``, ``kind``, ``content``) into refined tables below ``root``, and report on each file.

    Writes untouched copies, the refined patient, lab and medication tables, the
    report, and manifest entries for the patient table. :func:`loaded_table` reads
    the tables of the last complete load. Earlier loads stay until someone removes
    their folders.
    """
    spark = files.sparkSession
    load = utc_now_text().replace(":", "") + "-" + spark.range(1).select(F.uuid()).first()[0][:8]
    target = f"{root}/loads/{load}"
    land_raw(files, f"{target}/raw/landing_files")

    patient_file_rows(files.where(F.col("kind") == SITE_CSV_KIND)).write.parquet(f"{target}/_lines/patients")
    lines = spark.read.parquet(f"{target}/_lines/patients")
    refine_patient_files(lines).write.parquet(f"{target}/refined/patients")

    lab_files = files.where(F.col("kind") == LABS_CSV_KIND)
    parse_csv(lab_files, LAB_FILE_COLUMNS).write.parquet(f"{target}/refined/lab_results")

    texts = files.where(F.col("kind") == MEDICATIONS_KIND).select("path", decoded_text(F.col("content")).alias("text"))
    elements = fl.json_elements(texts)
    parse_medication_payloads(elements.where("payload_kind = 'object'").drop("payload_kind")).write.parquet(f"{target}/refined/medications")

    counts = lines.groupBy("path").agg(F.sum("copies").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"), F.sum("null_cells").alias("nulls_handled"))
    lab_counts = csv_lines(lab_files).groupBy("path").agg(F.count(F.lit(1)).alias("rows_in"))
    record_counts = elements.where("payload_kind != 'invalid'").groupBy("path").agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("payload_kind") == "object").alias("rows_out"))
    counts = counts.unionByName(lab_counts.withColumn("rows_out", F.col("rows_in")), allowMissingColumns=True).unionByName(record_counts, allowMissingColumns=True)

    known = with_encoding(files.where(F.col("kind").isin(SITE_CSV_KIND, LABS_CSV_KIND, MEDICATIONS_KIND)))
    number = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows_in", "rows_out", "nulls_handled")}
    report = known.select("path", "kind", F.when(F.col("kind").isin(*TEXT_KINDS), F.col("encoding_fixed")).otherwise(0).alias("encoding_fixed")).join(counts, "path", "left")
    report = report.withColumns(number).select(
        "path", "kind", "rows_in", "rows_out",
        F.when(F.col("kind") == SITE_CSV_KIND, F.col("rows_in") - F.col("rows_out")).otherwise(0).cast("bigint").alias("duplicates_removed"),
        "nulls_handled", "encoding_fixed",
    )
    fl.write_json_lines(report, f"{target}/load_report")
    append_manifest(dataset_manifest(spark, f"{target}/refined/patients"), f"{root}/refined/_manifests")

    spark.createDataFrame([(load, utc_now_text())], LOADS_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_loads")
    return fl.read_json_lines(spark, f"{target}/load_report", report.schema)


def loaded_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A refined table (``patients``, ``lab_results`` or ``medications``) of the last complete load below ``root``."""
    last = spark.read.schema(LOADS_SCHEMA).json(f"{root}/_loads").agg(F.max_by("load", F.struct("finished_at", "load"))).first()[0]
    return spark.read.parquet(f"{root}/loads/{last}/refined/{name}")


def load_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all landed files and report per file what was read, removed, filled and decoded anew."""
    return load_files(landed_files(spark, source_dir), job_folder(spark, "load_landing_files", source_dir))

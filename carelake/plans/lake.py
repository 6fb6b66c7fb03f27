"""End-to-end lake refresh: source tables to raw, refined and consumption zones.

Zones:

* raw: byte-identical copies of every landed file.
* refined: cleaned patients (one folder per dataset, together the merged
  table), the data-quality report, filtered variants and their funnel log,
  latest lab versions, parsed medications (plus a quarantine of invalid
  payloads and a CSV copy), flattened nested patients as CSV, patients,
  diagnoses and medications with rewritten dates, and a manifest entry per
  refined table.
* consumption: the reports and the tables behind every chart, computed from
  the refined tables once they are written, so each report starts from a
  short lineage instead of re-running the cleaning.

The unified patient record is written only when asked for: one patient with
many child rows multiplies into a very large number of rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.context import job_folder, lake_root, utc_now_text
from carelake.functions.clinical import AS_OF_DEFAULT
from carelake.operators import cohorts as co
from carelake.operators import demographics as demo
from carelake.operators import diagnoses as dx
from carelake.operators import genomics as gx
from carelake.operators import labs as lb
from carelake.operators import patients as pt
from carelake.operators import quality as qa
from carelake.plans.dates import write_rewritten
from carelake.plans.files import land_raw, medications_as_csv_frame
from carelake.sources import files as fl
from carelake.sources.manifest import append_manifest, dataset_manifest
from carelake.sources.nested import flatten_patient_records
from carelake.sources.payloads import parse_medication_payloads, quarantined_payloads
from carelake.sources.tables import Tables


class Lake:
    """Paths of one lake root and its three zones."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def refined(self, name: str) -> str:
        return f"{self.root}/refined/{name}"

    def consumption(self, name: str) -> str:
        return f"{self.root}/consumption/{name}"

    def manifests(self, zone: str) -> str:
        return f"{self.root}/{zone}/_manifests"


def _write(df: DataFrame, path: str, written: list, zone: str, name: str, partition_by=None) -> None:
    if partition_by:
        # Rows of one folder go to few tasks, so that not every task writes a file into every folder.
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    written.append((zone, name, path))


def _run_wave(tasks, workers: int) -> None:
    """Run independent output steps as concurrent Spark jobs; re-raise the first failure.

    Each step is small next to the cluster, so several in flight keep the
    executors busy; steps of one wave never read each other's output.
    """
    if workers <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def refresh(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of=AS_OF_DEFAULT,
    write_unified: bool = False,
    parallel_writes: int = 4,
) -> DataFrame:
    """Rebuild every zone of the lake at ``root`` (default: the session's lake root).

    Outputs are written in three waves: tables read straight from the sources,
    then tables built from the first wave's refined outputs, then charts built
    from the second wave's reports. Within a wave up to ``parallel_writes``
    writes run at once. Returns one row per written parquet table:
    ``(zone, table_name, path, rows)``. Reruns replace earlier outputs;
    manifests are appended.
    """
    lake = Lake(root or lake_root(spark))
    t = Tables(spark, source_dir)
    written: list = []
    labs = t.lab_results

    def write(df_fn, zone, name, path, partition_by=None):
        return lambda: _write(df_fn(), path, written, zone, name, partition_by)

    patient_lines = lake.refined("_lines/patients")

    def refined_patients():
        # The distinct lines are written with how many source lines each stands for, so
        # the patient table and the quality report come from one pass over the sources.
        lines = pt.cleaned_lines(t.site_patients, t.nested_patients)
        pt.distinct_patient_rows(lines).write.mode("overwrite").parquet(patient_lines)
        return pt.fill_unknown(spark.read.parquet(patient_lines).drop("copies", "line_no"))

    def rewritten_dates():
        medications = parse_medication_payloads(t.medication_records)
        tables = {"site_patients": t.site_patients, "diagnoses": t.diagnoses, "medications": medications}
        for name, path in write_rewritten(tables, lake.root).items():
            written.append(("refined", f"{name}_dates", path))

    # Wave 1: everything read straight from the sources.
    _run_wave(
        [
            lambda: (land_raw(t.landing_files, lake.raw("landing_files")),
                     written.append(("raw", "landing_files", lake.raw("landing_files")))),
            write(refined_patients, "refined", "patients", lake.refined("patients"), partition_by="dataset"),
            lambda: fl.write_csv(flatten_patient_records(t.nested_patients, keep=("record_no",)),
                                 lake.refined("nested_patients_csv")),
            rewritten_dates,
            write(lambda: gx.filter_variants(t.genomic_variants), "refined", "genomics_filtered",
                  lake.refined("genomics_filtered")),
            lambda: fl.write_json_lines(gx.filter_funnel(t.genomic_variants), lake.refined("genomics_filter_log")),
            write(lambda: lb.latest_versions(labs), "refined", "lab_results", lake.refined("lab_results")),
            write(lambda: parse_medication_payloads(t.medication_records), "refined", "medications",
                  lake.refined("medications")),
            write(lambda: quarantined_payloads(t.medication_records), "refined", "medications_quarantine",
                  lake.refined("_quarantine/medications")),
            write(lambda: lb.flag_labs(labs, t.lab_ranges), "consumption", "lab_flagged_data",
                  lake.consumption("lab_flagged_data")),
            write(lambda: lb.lab_statistics(labs), "consumption", "lab_statistics", lake.consumption("lab_statistics")),
            write(lambda: lb.lab_trends(labs), "consumption", "lab_trends", lake.consumption("lab_trends")),
            write(lambda: lb.lab_series(labs), "consumption", "chart_lab_series", lake.consumption("chart_lab_series")),
        ],
        parallel_writes,
    )

    patients = spark.read.parquet(lake.refined("patients"))
    # With line numbers, which decide between a patient's conflicting rows.
    numbered = pt.fill_unknown(spark.read.parquet(patient_lines).drop("copies"))
    filtered = spark.read.parquet(lake.refined("genomics_filtered"))
    medications = spark.read.parquet(lake.refined("medications"))
    flagged = spark.read.parquet(lake.consumption("lab_flagged_data"))
    known = pt.known_patient_ids(patients)

    def quality_report():
        counters = spark.read.parquet(patient_lines).groupBy("dataset").agg(
            F.sum("copies").cast("bigint").alias("rows_in"),
            F.count(F.lit(1)).cast("bigint").alias("rows_out"),
            F.sum(pt.null_cell_count()).cast("bigint").alias("nulls_handled"),
        ).withColumn("encoding_fixed", F.lit(0))
        report = pt.quality_report(counters, utc_now_text())
        fl.write_json_lines(report.coalesce(1), f"{lake.root}/data_quality_report")

    def top_chapters():
        return dx.top_chapters(dx.patients_per_chapter(dx.patient_chapters(t.diagnoses, t.icd_chapters, known)))

    # Wave 2: built from the refined tables of wave 1.
    _run_wave(
        [
            quality_report,
            # One append per history folder: concurrent writes to one folder would share its commit area.
            lambda: append_manifest(
                dataset_manifest(spark, lake.refined("patients")).unionByName(
                    dataset_manifest(spark, lake.refined("genomics_filtered"))
                ),
                lake.manifests("refined"),
            ),
            lambda: fl.write_csv(medications_as_csv_frame(medications), lake.refined("medications_csv"),
                                 fail_on_empty=False),
            write(lambda: co.high_risk(known, lb.high_hba1c_patients(labs), gx.pathogenic_patients(t.genomic_variants)),
                  "consumption", "high_risk_patients", lake.consumption("high_risk_patients")),
            write(lambda: demo.patient_summary(numbered, as_of), "consumption", "patient_summary",
                  lake.consumption("patient_summary")),
            write(top_chapters, "consumption", "diagnosis_frequency", lake.consumption("diagnosis_frequency")),
            write(lambda: gx.hotspots(filtered), "consumption", "variant_hotspots", lake.consumption("variant_hotspots")),
            write(lambda: gx.scatter_points(filtered), "consumption", "chart_variant_scatter",
                  lake.consumption("chart_variant_scatter")),
            write(lambda: co.unified_rows_per_patient(patients, t.diagnoses, medications, t.genomic_variants, labs),
                  "consumption", "unified_rows_per_patient", lake.consumption("unified_rows_per_patient")),
            write(lambda: lb.flag_rates_by_site(flagged), "consumption", "lab_flag_rates_by_site",
                  lake.consumption("lab_flag_rates_by_site")),
        ],
        parallel_writes,
    )

    summary = spark.read.parquet(lake.consumption("patient_summary"))
    cohort = spark.read.parquet(lake.consumption("high_risk_patients"))
    per_patient = spark.read.parquet(lake.consumption("unified_rows_per_patient"))
    top = spark.read.parquet(lake.consumption("diagnosis_frequency"))

    # Wave 3: charts from the reports of wave 2.
    wave3 = [
        write(lambda: summary.filter((F.col("type") == "age_group") & F.col("category").isNotNull())
              .select("category", "count"), "consumption", "chart_age_distribution",
              lake.consumption("chart_age_distribution")),
        write(lambda: summary.filter(F.col("type") == "gender").select(
            F.coalesce("category", F.lit(demo.UNKNOWN)).alias("category"), "count"),
            "consumption", "chart_gender_distribution", lake.consumption("chart_gender_distribution")),
        write(lambda: dx.chart_order(top), "consumption", "chart_diagnosis_frequency",
              lake.consumption("chart_diagnosis_frequency")),
        write(lambda: co.cohort_summary(cohort, patients, per_patient.join(cohort, "patient_id", "left_semi")),
              "consumption", "chart_high_risk_summary", lake.consumption("chart_high_risk_summary")),
        write(lambda: qa.quality_chart_rows(spark.read.json(f"{lake.root}/data_quality_report")),
              "consumption", "chart_data_quality", lake.consumption("chart_data_quality")),
        lambda: fl.write_json_lines(summary, lake.consumption("patient_summary_json")),
    ]
    if write_unified:
        wave3.append(write(
            lambda: co.unify_records(patients, t.diagnoses, medications, t.genomic_variants, labs),
            "refined", "unified_patient_records", lake.refined("unified_patient_records")))
    _run_wave(wave3, parallel_writes)

    counts = None
    for zone, name, path in sorted(written):
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def refresh_data_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole lake refresh into the job's folder and list the tables it wrote."""
    return refresh(spark, source_dir, job_folder(spark, "refresh_data_lake", source_dir))

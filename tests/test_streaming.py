"""Streaming jobs over several micro-batches, with a stop and restart in the middle.

Each test splits one real table into ordered parquet files, streams the first
part, stops, lands the rest and resumes from the same checkpoint; the final
output must equal the batch job's result.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import genomics as gx
from carelake.operators import labs as lb
from carelake.operators import patients as pt
from carelake.plans import streams
from carelake.sources.tables import PATIENT_COLUMNS
from carelake.streaming import cohorts as sc
from carelake.streaming import genomics as sg
from carelake.streaming import labs as sl
from carelake.streaming import patients as sp
from carelake.streaming.common import EPOCH_COL, read_epochs, table_stream
from tests.helpers import LAB_SCHEMA, VARIANT_SCHEMA, hba1c_range, no_nested, site_rows


def split_table(src_dir, name, order_by, out_dir, parts=3):
    """Write ``name`` sorted by ``order_by`` as ``parts`` files; return their paths in order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(out_dir, f"staged-{name}-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def land(paths, src_dir, upto, start=0):
    for p in paths[start:upto]:
        os.link(p, os.path.join(src_dir, os.path.basename(p).replace("staged-", "")))


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


def rows_set(df, cols):
    """Sorted rows with NaN replaced by a marker, so equal tables compare equal."""
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_lab_flags_exactly_once_across_restart(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    parts = split_table(sf0001, "lab_results", "received_at", scratch_dir)
    ranges = spark.read.parquet(os.path.join(sf0001, "lab_ranges.parquet"))
    sink, ckpt = f"{scratch_dir}/flags", f"{scratch_dir}/ckpt"
    land(parts, src, 2)
    sl.run_lab_flags(table_stream(spark, src, "lab_results", 1), ranges, sink, ckpt)
    land(parts, src, 3, start=2)
    sl.run_lab_flags(table_stream(spark, src, "lab_results", 1), ranges, sink, ckpt)
    sl.run_lab_flags(table_stream(spark, src, "lab_results", 1), ranges, sink, ckpt)
    labs = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet"))
    cols = ["lab_id", "received_at", "flag", "collection_date"]
    assert rows_set(spark.read.parquet(sink), cols) == rows_set(lb.flag_labs(labs, ranges), cols)


def test_latest_lab_results_merge(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    parts = split_table(sf0001, "lab_results", "received_at", scratch_dir)
    target, staging, ckpt = f"{scratch_dir}/t", f"{scratch_dir}/s", f"{scratch_dir}/c"
    land(parts, src, 1)
    sl.run_latest_lab_results(table_stream(spark, src, "lab_results", 1), target, staging, ckpt)
    land(parts, src, 3, start=1)
    sl.run_latest_lab_results(table_stream(spark, src, "lab_results", 1), target, staging, ckpt)
    labs = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet"))
    cols = ["lab_id", "received_at", "test_value"]
    got = spark.read.parquet(target)
    assert got.count() == labs.select("lab_id").distinct().count()
    assert rows_set(got, cols) == rows_set(lb.latest_versions(labs), cols)


def test_critical_alerts_once_per_accession(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    parts = split_table(sf0001, "lab_results", "received_at", scratch_dir)
    ranges = spark.read.parquet(os.path.join(sf0001, "lab_ranges.parquet"))
    sink, ckpt = f"{scratch_dir}/alerts", f"{scratch_dir}/c"
    land(parts, src, 3)
    sl.run_critical_alerts(table_stream(spark, src, "lab_results", 1), ranges, sink, ckpt)
    got = read_epochs(spark, sink).drop(EPOCH_COL)
    labs = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet"))
    crit = lb.flag_labs(labs, ranges).filter(F.col("flag") == "critical")
    expected = crit.groupBy("lab_id").agg(F.min("received_at").alias("received_at"))
    assert got.count() == got.select("lab_id").distinct().count()
    assert rows_set(got, ["lab_id", "received_at"]) == rows_set(expected, ["lab_id", "received_at"])


def test_variant_filter_and_funnel(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    parts = split_table(sf0001, "genomic_variants", "called_at", scratch_dir)
    sink, counters, received, ckpt = (f"{scratch_dir}/{x}" for x in ("k", "n", "r", "c"))
    land(parts, src, 2)
    sg.run_variant_filter(table_stream(spark, src, "genomic_variants", 1), sink, counters, received, ckpt)
    land(parts, src, 3, start=2)
    sg.run_variant_filter(table_stream(spark, src, "genomic_variants", 1), sink, counters, received, ckpt)
    variants = spark.read.parquet(os.path.join(sf0001, "genomic_variants.parquet"))
    cols = variants.columns
    assert rows_set(read_epochs(spark, sink).drop(EPOCH_COL), cols) == rows_set(gx.filter_variants(variants), cols)
    assert sg.funnel_from_counters(spark, counters, received).collect() == gx.filter_funnel(variants).collect()


def test_site_quality_counters(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    parts = split_table(sf0001, "site_patients", "line_id", scratch_dir)
    counters, received = f"{scratch_dir}/n", f"{scratch_dir}/r"
    land(parts, src, 3)
    sp.run_site_quality(table_stream(spark, src, "site_patients", 1), f"{scratch_dir}/refined", counters, received,
                        f"{scratch_dir}/c")
    got = {r.dataset: (r.rows_in, r.rows_out, r.nulls_handled) for r in sp.counters_so_far(spark, counters, received).collect()}
    site = spark.read.parquet(os.path.join(sf0001, "site_patients.parquet"))
    lines = pt.nullify_tokens(pt.site_patient_lines(site))
    expected = {r.dataset: (r.rows_in, r.rows_out, r.nulls_handled) for r in pt.quality_counters(lines).collect()}
    assert got == expected


def test_high_risk_stream_matches_batch(spark, sf0001, scratch_dir):
    from carelake.plans.cohorts import high_risk_patients
    from carelake.plans.patients import refined_rows

    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    lab_parts = split_table(sf0001, "lab_results", "received_at", scratch_dir)
    var_parts = split_table(sf0001, "genomic_variants", "called_at", scratch_dir)
    known = pt.known_patient_ids(refined_rows(spark, sf0001))
    sink, ckpt = f"{scratch_dir}/hr", f"{scratch_dir}/c"
    land(lab_parts, src, 3)
    land(var_parts, src, 1)
    args = (known, sink, ckpt)
    sc.run_high_risk(table_stream(spark, src, "lab_results", 1), table_stream(spark, src, "genomic_variants", 1), *args)
    land(var_parts, src, 3, start=1)
    sc.run_high_risk(table_stream(spark, src, "lab_results", 1), table_stream(spark, src, "genomic_variants", 1), *args)
    got = read_epochs(spark, sink).drop(EPOCH_COL)
    assert got.count() == got.distinct().count()
    assert rows_set(got, ["patient_id"]) == rows_set(high_risk_patients(spark, sf0001), ["patient_id"])


def test_lab_flags_run_continuously_with_a_trigger(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    parts = split_table(sf0001, "lab_results", "received_at", scratch_dir, parts=2)
    ranges = spark.read.parquet(os.path.join(sf0001, "lab_ranges.parquet"))
    sink, ckpt = f"{scratch_dir}/flags", f"{scratch_dir}/ckpt"
    land(parts, src, 1)
    query = sl.run_lab_flags(table_stream(spark, src, "lab_results"), ranges, sink, ckpt,
                             trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        land(parts, src, 2, start=1)
        query.processAllAvailable()
    finally:
        query.stop()
    labs = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet"))
    assert spark.read.parquet(sink).count() == labs.count()


def test_streams_leave_neighbouring_tables_alone(spark, scratch_dir):
    for k, name in enumerate(["labs.parquet", "labs-001.parquet", "labs_old.parquet", "labs_2_old.txt"]):
        pq.write_table(pa.table({"k": [k]}), os.path.join(scratch_dir, name))
    query = table_stream(spark, scratch_dir, "labs").writeStream.format("memory").queryName("own_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.k for r in spark.table("own_files").collect()) == [0, 1]


FOLDER_JOBS = [
    "incremental_landing_ingest",
    "stream_critical_alerts",
    "stream_high_risk_patients",
    "stream_daily_lab_volume",
    "stream_lab_flags",
    "stream_latest_lab_results",
    "stream_site_quality_counters",
    "stream_variant_filter",
]


@pytest.fixture(scope="module")
def both_layouts(spark):
    """The same made-up tables twice: each table as one file, and as a folder of several."""
    root = tempfile.mkdtemp(prefix="run-test-")
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    header = ",".join(PATIENT_COLUMNS)
    labs = [(k, f"P{k % 3}", "hba1c", 6.0 + 4 * k, "%", "2024-01-01 08:00:00", "alpha", at, None) for k in range(4)]
    variants = [(f"P{k}", "BRCA1", "Pathogenic", 0.9, 150, "17", k, "A", "G", f"S{k}", at) for k in range(4)]
    lines = [(k, "site_alpha/a.csv", {"patient_id": f"P{k % 3}", "sex": "F"}) for k in range(4)]
    files = [(k, f"raw/{k}.csv", "site_patients_csv", bytearray(f"{header}\nP{k}\n".encode()), at) for k in range(4)]
    tables = {
        "lab_results": spark.createDataFrame(labs, LAB_SCHEMA),
        "lab_ranges": hba1c_range(spark),
        "genomic_variants": spark.createDataFrame(variants, VARIANT_SCHEMA),
        "site_patients": site_rows(spark, lines),
        "nested_patients": no_nested(spark),
        "landing_files": spark.createDataFrame(files, "file_id bigint, path string, kind string, content binary, modified_at timestamp"),
    }
    os.makedirs(f"{root}/files")
    for name, table in tables.items():
        table.repartition(2).write.parquet(f"{root}/folders/{name}.parquet")
        table.coalesce(1).write.parquet(f"{root}/staged/{name}")
        os.link(glob.glob(f"{root}/staged/{name}/part-*")[0], f"{root}/files/{name}.parquet")
    return f"{root}/files", f"{root}/folders"


@pytest.mark.parametrize("job", FOLDER_JOBS)
def test_streams_read_tables_that_are_folders(spark, both_layouts, job):
    one_file, folder = (getattr(streams, job)(spark, source) for source in both_layouts)
    rows = rows_set(folder, one_file.columns)
    assert rows and rows == rows_set(one_file, one_file.columns)


def test_alerts_and_cohort_remember_what_they_emitted(spark, scratch_dir):
    """Resumed into an empty folder, the streams still don't repeat anything. Results and variants are made up."""
    src = os.path.join(scratch_dir, "src")
    day = [dt.datetime(2024, 1, k) for k in range(1, 5)]

    def lab(number, patient, value, received):
        return (number, patient, "hba1c", value, "%", None, "L", received, None)

    def variant(patient):
        return (patient, "G", "Pathogenic", 0.1, 5, "chr1", 1, "A", "T", "S", day[0])

    def land_rows(number, labs, variants):
        spark.createDataFrame(labs, LAB_SCHEMA).coalesce(1).write.parquet(f"{src}/labs/{number}")
        spark.createDataFrame(variants, VARIANT_SCHEMA).coalesce(1).write.parquet(f"{src}/variants/{number}")

    def run(number):
        labs, variants = (spark.readStream.schema(s).option("recursiveFileLookup", "true").parquet(f"{src}/{t}") for t, s in (("labs", LAB_SCHEMA), ("variants", VARIANT_SCHEMA)))
        known = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "patient_id string")
        sl.run_critical_alerts(labs, hba1c_range(spark), f"{scratch_dir}/alerts{number}", f"{scratch_dir}/c1")
        sc.run_high_risk(labs, variants, known, f"{scratch_dir}/risk{number}", f"{scratch_dir}/c2")
        alerts = {(r.lab_id, r.received_at) for r in read_epochs(spark, f"{scratch_dir}/alerts{number}").collect()}
        return alerts, {r.patient_id for r in read_epochs(spark, f"{scratch_dir}/risk{number}").collect()}

    land_rows(1, [lab(1, "P1", 20.0, day[1]), lab(1, "P1", 21.0, day[0]), lab(2, "P2", 8.0, day[0])], [variant("P1"), variant("P9")])
    assert run(1) == ({(1, day[0])}, {"P1"})
    # More critical versions of a result, a result that became critical, and the missing half of a condition.
    land_rows(2, [lab(1, "P1", 22.0, day[2]), lab(2, "P2", 25.0, day[2]), lab(3, "P9", 9.0, day[2])], [variant("P1"), variant("P2")])
    assert run(2) == ({(2, day[2])}, {"P2"})

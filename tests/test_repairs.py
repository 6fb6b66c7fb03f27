"""Edge cases of file parsing, manifests and the lab table that once lost or changed data."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.sources.files import read_csv_files
from carelake.sources.manifest import dataset_manifest
from carelake.sources.payloads import parse_medication_payloads
from carelake.streaming.labs import merge_latest


def test_manifest_counts_rows_below_a_plus_sign(spark, scratch_dir):
    path = f"{scratch_dir}/a+b c"
    spark.range(7).coalesce(1).write.parquet(path)
    assert [r.rows for r in dataset_manifest(spark, path).collect()] == [7]


def test_numbers_are_their_shortest_text(spark):
    payload = '{"dose": 500.0, "route": "500.0", "refills": 5e2, "notes": 0.25, "drug": true, "other": 7}'
    found = parse_medication_payloads(spark.createDataFrame([(payload,)], "payload string"), keys=("dose", "route", "refills", "notes", "drug")).first()
    assert (found.dose, found.route, found.refills, found.notes, found.drug) == ("500", "500.0", "500", "0.25", "true")
    assert json.dumps(found.extra_keys) == '{"other": "7"}'


LABS = (
    "lab_id bigint, patient_ref string, test_name string, test_value double, unit string, "
    "collection_date string, site string, received_at timestamp, comment string"
)


def labs(spark, ids, value=1.0):
    return spark.createDataFrame([(k, "P", "t", value, "u", "d", "s", dt.datetime(2024, 1, 1), None) for k in ids], LABS)


def test_replayed_batch_after_a_half_finished_commit(spark, scratch_dir):
    target, staging = f"{scratch_dir}/labs", f"{scratch_dir}/staging"
    merge_latest(spark, labs(spark, range(20)), target, staging, 0, buckets=3)
    merge_latest(spark, labs(spark, [0, 1, 2, 30]), target, staging, 1, buckets=3)
    # As if the run had stopped before it put back one of the buckets it replaces.
    lost = spark.read.parquet(target).where("lab_id = 30").first()["bucket"]
    hole = spark.read.parquet(target).where(F.col("bucket") == lost).limit(1)
    spark.createDataFrame(hole.collect(), hole.schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target)
    assert spark.read.parquet(target).count() < 21
    merge_latest(spark, labs(spark, [0, 1, 2, 30]), target, staging, 1, buckets=3)
    assert sorted(r.lab_id for r in spark.read.parquet(target).collect()) == [*range(20), 30]


def test_another_bucket_count_is_refused(spark, scratch_dir):
    target, staging = f"{scratch_dir}/labs", f"{scratch_dir}/staging"
    merge_latest(spark, labs(spark, range(20)), target, staging, 0, buckets=2)
    with pytest.raises(ValueError, match="2 buckets"):
        merge_latest(spark, labs(spark, range(20)), target, staging, 1, buckets=3)
    assert spark.read.parquet(target).count() == 20


def test_numbers_are_plain_decimal_text(spark):
    numbers = ["500.0", "5e2", "1e20", "1e-7", "-1.25e-9", "-3.5e3", "1.2345e2", "0.1", "2.50", "7", "1.5e300", "-0.0", "12345678.9"]
    payloads = [(n, f'{{"dose_mg": {n}, "drug": "{n}"}}') for n in numbers]
    found = {r.n: r for r in parse_medication_payloads(spark.createDataFrame(payloads, "n string, payload string")).collect()}
    for n in numbers:
        text = found[n].dose_mg
        assert Decimal(text) == Decimal(n) and "E" not in text and not (("." in text) and text.endswith("0")), (n, text)
        assert found[n].drug == n  # text stays as it is


def test_large_csv_file_is_read_by_several_tasks(spark, scratch_dir):
    """Parts of a file keep its header, its line numbers, and its encoding, which one byte near the end decides."""
    rows = [f"{k},name {k}" for k in range(20_000)]
    rows[1000], rows[19_000] = "", "19000,Zoë"
    with open(f"{scratch_dir}/large+one.csv", "wb") as out:
        out.write(("id,name\r\n" + "\r\n".join(rows) + "\r\n").encode("latin-1"))
    with open(f"{scratch_dir}/small.csv", "w") as out:
        out.write("name,id\nNA,1\nÉva,2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        table = read_csv_files(spark, scratch_dir)
        assert table.select(F.spark_partition_id()).distinct().count() > 1
        found = {(r.path.rsplit("/", 1)[1], r.line_number): (r.id, r.name, r.encoding_fixed) for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("large+one.csv", k + 1): (*row.split(","), 1) for k, row in enumerate(rows) if row}
    assert found == expected | {("small.csv", 1): ("1", None, 0), ("small.csv", 2): ("2", "Éva", 0)}

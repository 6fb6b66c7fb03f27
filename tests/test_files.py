"""Landed files: encoding, CSV parsing, strict merge, JSON payloads, exports, manifests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from carelake.sources import files as fl
from carelake.sources.manifest import dataset_manifest
from carelake.sources.payloads import parse_medication_payloads, quarantined_payloads

HEADER = "patient_id,first_name,last_name,date_of_birth,sex,blood_group,admission_dt,discharge_dt,contact_phone,contact_email,site"
FILES_SCHEMA = "file_id bigint, path string, kind string, content binary"


def landed(spark, files):
    return spark.createDataFrame(
        [(i, p, "site_patients_csv", bytearray(c)) for i, (p, c) in enumerate(files)], FILES_SCHEMA
    )


def test_medication_payloads(spark):
    # Made-up medication log elements, including non-objects and one truncated element.
    payloads = ['{"b": 1, "patient_id": 12}', "3", '{"a": 2, "dose_mg": "5 mg", "prescriber": {"id": 7}}',
                '"x"', "null", '{"patient_id": "P1", "dose_mg": ', "[1, 2]"]
    rec = spark.createDataFrame([(i, "log.json", p) for i, p in enumerate(payloads)],
                                "record_id bigint, batch_file string, payload string")
    got = {r.record_id: r for r in parse_medication_payloads(rec).collect()}
    assert set(got) == {0, 2}
    assert got[0].patient_id == "12" and got[0].extra_keys == {"b": "1"}
    assert got[2].dose_mg == "5 mg" and got[2].extra_keys == {"a": "2"} and got[2].prescriber == '{"id":7}'
    assert [r.record_id for r in quarantined_payloads(rec).collect()] == [5]


def test_checksums_match_md5(spark):
    files = landed(spark, [("a.csv", b"abc"), ("copy/a.csv", b"abc")])
    got = {r.path: (r.length, r.checksum) for r in fl.file_checksums(files).collect()}
    assert got == {"a.csv": (3, hashlib.md5(b"abc").hexdigest()), "copy/a.csv": (3, hashlib.md5(b"abc").hexdigest())}


def test_csv_export_round_trip(spark, scratch_dir):
    # Made-up values with commas, quotes, line breaks, spaces, NaN and nulls.
    df = spark.createDataFrame(
        [(1, " a, b ", 1.5, dt.datetime(2024, 1, 2, 3, 4, 5)), (2, 'say "hi"\nbye', float("nan"), None),
         (3, None, None, dt.datetime(2024, 1, 2, 3, 4, 5))],
        "id bigint, s string, v double, t timestamp",
    )
    path = f"{scratch_dir}/out"
    fl.write_csv(df, path)
    back = {r.id: r for r in fl.read_csv_as_text(spark, path, df.columns).collect()}
    assert back["1"].s == " a, b " and back["1"].v == "1.5" and back["1"].t == "2024-01-02T03:04:05.000000Z"
    assert back["2"].s == 'say "hi"\nbye' and back["2"].v == "NaN" and back["2"].t is None
    assert back["3"].s is None and back["3"].v is None
    with pytest.raises(fl.EmptyInputError):
        fl.write_csv(df.limit(0), f"{scratch_dir}/empty")


def test_json_round_trip_keeps_nulls(spark, scratch_dir):
    df = spark.createDataFrame([(None, 3, "age_group"), ("Zoë", 2, "site"), ("Zoë", 2, "site")],
                               "category string, count bigint, type string")
    path = f"{scratch_dir}/json"
    fl.write_json_lines(df, path)
    assert '"category":null' in spark.read.text(path).collect()[0].value or any(
        '"category":null' in r.value for r in spark.read.text(path).collect())
    back = fl.read_json_lines(spark, path, "category string, count bigint, type string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_manifest_rows_add_up(spark, scratch_dir):
    df = spark.range(100).select(F.col("id").cast("string").alias("a"), F.lit("x").alias("b")).repartition(3)
    path = f"{scratch_dir}/table"
    df.write.parquet(path)
    m = dataset_manifest(spark, path).collect()
    assert sum(r.rows for r in m) == 100 and all(r.columns == 2 for r in m)
    assert all(r.schema == {"a": "string", "b": "string"} and len(r.checksum) == 32 for r in m)


def test_csv_files_on_disk_align_by_header(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    # Made-up rows: one UTF-8 file, one Latin-1 file with reordered columns and an extra one.
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write("id,name,phone\n1,Ana,007\n2,NULL,\n".encode())
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write("phone,id,name,notes\r\n0123,3,Jos\xe9,x\r\n".encode("latin-1"))
    df = fl.read_csv_files(spark, folder, types={"id": "bigint"})
    assert sorted(df.columns) == sorted(["path", "line_number", "id", "name", "notes", "phone", "encoding_fixed"])
    got = {r.id: (r.name, r.phone, r.encoding_fixed) for r in df.collect()}
    assert got == {1: ("Ana", "007", 0), 2: (None, None, 0), 3: ("José", "0123", 1)}
    with pytest.raises(Exception):
        fl.read_csv_files(spark, os.path.join(folder, "missing")).collect()


def test_json_array_files_and_conversion(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "json")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"b": 1}, 3, {"a": 2, "n": {"x": 1}}, "s", null]')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"a": 5}')
    with open(os.path.join(folder, "c.json"), "w") as f:
        f.write('[{"a": ')
    elements = fl.read_json_array_files(spark, folder)
    kinds = sorted((os.path.basename(r.path), r.element, r.payload_kind) for r in elements.collect())
    assert kinds == [("a.json", 0, "object"), ("a.json", 1, "other"), ("a.json", 2, "object"), ("a.json", 3, "other"),
                     ("a.json", 4, "other"), ("b.json", 0, "object"), ("c.json", None, "invalid")]
    table = fl.convert_json_to_csv(spark, folder, os.path.join(scratch_dir, "out"))
    assert table.columns == ["a", "b", "n"]
    back = fl.read_csv_as_text(spark, os.path.join(scratch_dir, "out"), table.columns).collect()
    want = [(None, "1", None), ("2", None, '{"x":1}'), ("5", None, None)]
    assert sorted((tuple(r) for r in back), key=str) == sorted(want, key=str)


def test_keyed_json_lookup(spark, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "ranges.json")
    with open(path, "w") as f:
        f.write('{\n "hba1c": {"unit": "%", "normal_low": 4.0},\n "ldl": {"unit": "mg/dL", "normal_low": 0}\n}\n')
    got = {r.test_name: (r.unit, r.normal_low) for r in
           fl.read_keyed_json(spark, path, "struct<unit:string, normal_low:double>", key="test_name").collect()}
    assert got == {"hba1c": ("%", 4.0), "ldl": ("mg/dL", 0.0)}


def test_suffix_join(spark):
    from carelake.operators.joins import join_with_suffixes

    left = spark.createDataFrame([("P1", "a", "x")], "patient_id string, note string, status string")
    right = spark.createDataFrame([("P1", "b", "y")], "patient_id string, note string, status string")
    out = join_with_suffixes(left, right, "patient_id", right_suffix="_y", left_suffix="_x")
    assert out.columns == ["patient_id", "note_x", "status_x", "note_y", "status_y"]

"""Landed files to refined tables, against Python's own CSV and JSON readers. All file contents are made up."""

from __future__ import annotations

import csv
import io
import json
import os

import pytest

from carelake.functions.text import NULL_TOKENS
from carelake.plans import landing
from carelake.sources.tables import PATIENT_COLUMNS

LANDING = "file_id bigint, path string, kind string, content binary"


def decode(content):
    try:
        return content.decode(), 0
    except UnicodeDecodeError:
        return content.decode("latin-1"), 1


def plain(files):
    """Refined patient rows and load report of (path, kind, content)."""
    rows, report = [], {}
    for path, kind, content in files:
        text, fixed = decode(content)
        if kind == "medications_json":
            items = json.loads(text)
            items = items if isinstance(items, list) else [items]
            report[path] = (kind, len(items), sum(isinstance(i, dict) for i in items), 0, 0, 0)
            continue
        header, *lines = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if kind == "labs_csv":
            report[path] = (kind, len(lines), len(lines), 0, 0, fixed)
            continue
        kept = {tuple(None if c in NULL_TOKENS else c for c in line) for line in lines}
        report[path] = (kind, len(lines), len(kept), len(lines) - len(kept), sum(c is None for line in kept for c in line), fixed)
        for line in kept:
            cells = {name: c if c is not None else "unknown" for name, c in zip(header, line, strict=True)}
            rows.append((os.path.splitext(path)[0], *[cells.get(c) for c in PATIENT_COLUMNS]))
    return sorted(rows, key=repr), report


FILES = [
    ("a/one.csv", "site_patients_csv", "patient_id,site,notes\r\nP1,North,x\r\nP1,North,y\r\nP1,North,y\r\n\r\nP2,NA,\r\n".encode()),
    ("a/two.csv", "site_patients_csv", 'site,patient_id,sex,first_name\n"North, ""B""",P1,m,José\nnone,P3,NULL,Zoë\n'.encode("latin-1")),
    ("b/one.csv", "site_patients_csv", "patient_id,site,notes\nP1,North,x\n".encode()),
    ("b/none.csv", "site_patients_csv", b"patient_id,site\n"),
    ("c/labs.csv", "labs_csv", b"patient_ref,test_name,test_value,collection_date\nP1,hba1c,,2024-01-01\nP1,hba1c,,2024-01-01\n"),
    ("c/log.json", "medications_json", b'[{"patient_id": "P1", "drug": "A", "dose_mg": 5.0}, 3, null, {"drug": "B", "new": [1]}]'),
    ("c/one.json", "medications_json", b'{"drug": "C"}'),
]


def landed(spark, files):
    return spark.createDataFrame([(k, p, kind, content) for k, (p, kind, content) in enumerate(files)], LANDING)


def reported(report):
    return {r.path: (r.kind, r.rows_in, r.rows_out, r.duplicates_removed, r.nulls_handled, r.encoding_fixed) for r in report.collect()}


def test_load_and_rerun(spark, scratch_dir):
    rows, expected = plain(FILES)
    assert reported(landing.load_files(landed(spark, FILES), scratch_dir)) == expected
    assert sorted(map(tuple, landing.loaded_table(spark, scratch_dir, "patients").collect()), key=repr) == rows
    drugs = {r.drug: r for r in landing.loaded_table(spark, scratch_dir, "medications").collect()}
    assert set(drugs) == {"A", "B", "C"} and drugs["A"].dose_mg == "5" and drugs["B"].extra_keys == {"new": "[1]"}
    assert landing.loaded_table(spark, scratch_dir, "lab_results").count() == 2

    # A load that stops half-way changes nothing for readers; the next complete one replaces all tables.
    broken = landed(spark, FILES[:1]).selectExpr("path", "kind", "if(kind = 'site_patients_csv', raise_error('stopped'), content) AS content")
    with pytest.raises(Exception, match="stopped"):
        landing.load_files(broken, scratch_dir)
    assert landing.loaded_table(spark, scratch_dir, "patients").count() == len(rows)
    landing.load_files(landed(spark, FILES[2:3]), scratch_dir)
    assert landing.loaded_table(spark, scratch_dir, "patients").count() == 1
    assert landing.loaded_table(spark, scratch_dir, "lab_results").count() == 0
    assert spark.read.json(f"{scratch_dir}/refined/_manifests").select("path").distinct().count() >= 2


def test_folder_of_files(spark, scratch_dir):
    for path, _, content in FILES:
        os.makedirs(os.path.join(scratch_dir, "in", os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(scratch_dir, "in", path), "wb") as out:
            out.write(content)
    files = landing.files_in_folder(spark, f"{scratch_dir}/in", {"[!l]*.csv": "site_patients_csv", "labs*.csv": "labs_csv", "*.json": "medications_json"})
    found = {path.split("/in/")[1]: counts for path, counts in reported(landing.load_files(files, f"{scratch_dir}/lake")).items()}
    assert found == plain(FILES)[1]


def test_landed_table(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landing_files.parquet").select("path", "kind", "content").collect()
    rows, expected = plain([(r.path, r.kind, bytes(r.content)) for r in files])
    assert sorted(map(tuple, landing.refine_landed_patients(spark, sf001).collect()), key=repr) == rows
    assert reported(landing.load_landing_files(spark, sf001)) == expected

"""Lab corrections, late arrivals and medication exposure on small built tables."""

from __future__ import annotations

import datetime as dt

from carelake.operators import labs as lb
from carelake.operators.medications import exposure
from carelake.sources.payloads import parse_medication_payloads
from tests.helpers import LAB_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def test_corrections(spark):
    rows = [
        (1, "P", "hba1c", 5.0, "%", "2024-01-01", "L", T0, None),
        (1, "P", "hba1c", 5.0, "%", "2024-01-01", "L", T0, None),
        (1, "P", "hba1c", 6.0, "%", "2024-01-01", "L", T0 + dt.timedelta(days=2), None),
        (2, "P", "hba1c", 5.0, "%", "2024-01-01", "L", T0, None),
        (2, "P", "hba1c", 5.0, "%", "2024-01-01", "L", T0, None),
        (3, "P", "ldl", None, "%", "2024-01-01", "L", T0, None),
        (3, "P", "ldl", None, "%", "2024-01-01", "L", T0 + dt.timedelta(days=1), None),
    ]
    got = {r.lab_id: r for r in lb.result_corrections(spark.createDataFrame(rows, LAB_SCHEMA)).collect()}
    assert set(got) == {1, 3}
    assert (got[1].versions, got[1].value_changed, got[1].correction_delay_days) == (2, True, 2.0)
    assert (got[3].versions, got[3].value_changed) == (2, False)


def test_late_arrivals(spark):
    rows = [
        (1, "P", "x", 1.0, "u", "2024-01-05", "A", T0 + dt.timedelta(days=3), None),
        (2, "P", "x", 1.0, "u", "2024-01-05", "A", T0 + dt.timedelta(days=60), None),
        (3, "P", "x", 1.0, "u", "pending", "A", T0, None),
        (4, "P", "x", 1.0, "u", "01/20/2024", "B", T0 + dt.timedelta(days=19, hours=1), None),
    ]
    got = {(r.site, r.collection_month): (r.row_count, r.late_rows) for r in
           lb.late_arrivals(spark.createDataFrame(rows, LAB_SCHEMA)).collect()}
    assert got == {("A", dt.date(2024, 1, 1)): (2, 1), ("B", dt.date(2024, 1, 1)): (1, 0)}


def test_exposure(spark):
    # Made-up medication log elements, including a text dose and an invalid element.
    payloads = [
        '{"patient_id": "P1", "drug": "D", "dose_mg": 500, "start_date": "2024-02-01"}',
        '{"patient_id": "P1", "drug": "D", "dose_mg": "5 mg", "start_date": "2023-12-31"}',
        '{"patient_id": "P1", "drug": "D", "dose_mg": 2.5, "start_date": "not a date"}',
        '{"patient_id": 7, "drug": "E"}',
        "3",
    ]
    rec = spark.createDataFrame([(i, "b.json", p) for i, p in enumerate(payloads)],
                                "record_id bigint, batch_file string, payload string")
    got = {(r.patient_id, r.drug): r for r in exposure(parse_medication_payloads(rec)).collect()}
    d = got[("P1", "D")]
    assert (d.entries, d.first_start_date, d.numeric_dose_entries, d.max_dose_mg) == (3, dt.date(2023, 12, 31), 2, 500.0)
    assert got[("7", "E")].entries == 1 and got[("7", "E")].numeric_dose_entries == 0


def test_late_arrivals_do_not_depend_on_session_zone(spark, sf0001):
    from carelake.plans.labs import late_lab_arrivals

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in late_lab_arrivals(spark, sf0001).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = sorted(tuple(r) for r in late_lab_arrivals(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other

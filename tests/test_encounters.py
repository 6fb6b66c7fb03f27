"""Readmissions against a brute-force pairwise check."""

from __future__ import annotations

import datetime as dt
from carelake.operators.patients import refined_patient_rows


def parse(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M", "%Y-%m-%d"):
        try:
            if len(text) == len(dt.datetime(2000, 1, 1).strftime(fmt)):
                return dt.datetime.strptime(text, fmt)
        except (TypeError, ValueError):
            pass
    return None


def brute_force(rows, window_days=30):
    """rows: (patient_id, admission text, discharge text) -> {patient: (admissions, readmissions)}."""
    stays = [(p, parse(a), parse(d)) for p, a, d in rows if p not in (None, "unknown")]
    out = {}
    for i, (p, a, _) in enumerate(stays):
        if a is None:
            continue
        earlier = any(
            j != i and q == p and b is not None and e is not None and e >= b
            and a - dt.timedelta(days=window_days) <= e < a
            for j, (q, b, e) in enumerate(stays)
        )
        n, r = out.get(p, (0, 0))
        out[p] = (n + 1, r + int(earlier))
    return out


def test_readmissions_on_tables(spark, sf001):
    from carelake.plans.patients import clean_and_merge_patients, readmissions as job

    refined = clean_and_merge_patients(spark, sf001).toPandas()
    rows = list(zip(refined.patient_id, refined.admission_dt, refined.discharge_dt))
    assert {r.patient_id: (r.admissions, r.readmissions) for r in job(spark, sf001).collect()} == brute_force(rows)

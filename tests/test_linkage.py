"""Record linkage against direct comparison of all pairs of rows. All people are made up."""

from __future__ import annotations

import itertools
import random

from carelake.operators.linkage import link_records
from tests.helpers import site_rows

COLUMNS = ("patient_id", "first_name", "last_name", "date_of_birth", "contact_phone", "contact_email")


def plain(rows):
    """person_id and person_rows by row number."""

    def text(v):
        return (v or "").strip().lower() or None

    def marks(v):
        name = (text(v.get("first_name")), text(v.get("last_name")))
        return text(v.get("contact_email")), text(v.get("contact_phone")), v.get("date_of_birth"), name if all(name) else None

    group = {k: k for k in rows}
    for a, b in itertools.combinations(rows, 2):
        same_id = rows[a].get("patient_id") and rows[a]["patient_id"] == rows[b].get("patient_id")
        agreeing = sum(x is not None and x == y for x, y in zip(marks(rows[a]), marks(rows[b])))
        if same_id or agreeing >= 2:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    members = {g: [k for k in rows if group[k] == g] for g in group.values()}
    return {k: (min((rows[m]["patient_id"] for m in members[g] if rows[m].get("patient_id")), default=None), len(members[g])) for k, g in group.items()}


def linked(spark, rows):
    table = site_rows(spark, [(k, "s/f.csv", v) for k, v in rows.items()]).repartition(6)
    return {r.line_id: (r.person_id, r.person_rows) for r in link_records(table).collect()}


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(2)
    pools = {
        "patient_id": [None, None, *(f"P{k:03}" for k in range(60))],
        "first_name": [None, "Ada", " ada", "ADA ", "Bo", "Cy", "Dee", "Eli"],
        "last_name": [None, "Moss", "moss", "Lund", "Ohm", "Reed", "Vale"],
        "date_of_birth": [None, *(f"19{y}-03-0{d}" for y in range(50, 90) for d in (1, 2))],
        "contact_phone": [None, "0100", *(f"0{k}" for k in range(200, 260))],
        "contact_email": [None, "desk@example.com", *(f"{k}@example.com" for k in range(60))],
    }
    rows = {k: {c: rng.choice(pools[c]) for c in COLUMNS} for k in range(220)}
    expected = plain(rows)
    assert 5 < len(set(expected.values())) and max(n for _, n in expected.values()) > 3
    assert linked(spark, rows) == expected


def test_many_rows_with_shared_marks(spark):
    """A clinic's own phone and e-mail in thousands of rows link them all, by one link for each row."""
    rows = {k: {"patient_id": f"P{k:05}", "contact_phone": "0100", "contact_email": "desk@example.com"} for k in range(3000)}
    rows |= {5000 + k: {"contact_phone": "0100"} for k in range(3000)}  # one shared mark is not enough
    found = linked(spark, rows)
    assert all(found[k] == ("P00000", 3000) for k in range(3000)) and all(found[5000 + k] == (None, 1) for k in range(3000))


def test_no_rows(spark):
    assert linked(spark, {}) == {}

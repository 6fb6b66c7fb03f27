"""Property tests: random small tables against brute-force Python, and stable under repartitioning."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.functions.text import NULL_TOKENS
from carelake.operators import genomics as gx
from carelake.operators import patients as pt
from tests.helpers import VARIANT_SCHEMA, no_nested, site_rows

T0 = dt.datetime(2024, 1, 1)
LABELS = st.sampled_from(["Pathogenic", " likely pathogenic ", "likely_pathogenic", "Benign", None, "PATHOGENIC\t"])
FREQS = st.sampled_from([0.1, 0.7, 0.70001, 0.9, float("nan"), None])
DEPTHS = st.sampled_from([None, 50, 100, 101, 300])
variant_rows = st.lists(
    st.tuples(st.sampled_from(["P1", "P2", None]), st.sampled_from(["G1", "G2", None]), LABELS, FREQS, DEPTHS,
              st.integers(0, 3)),
    max_size=25,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def passes(sig, af, depth):
    ok_sig = sig is not None and sig.strip().lower() in ("pathogenic", "likely pathogenic")
    ok_af = af is not None and not math.isnan(af) and af > 0.70
    ok_depth = depth is not None and depth > 100
    return ok_sig, ok_af, ok_depth


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@SETTINGS
@given(rows=variant_rows, parts=st.integers(1, 4))
def test_variant_filter_and_funnel(spark, rows, parts):
    data = [(p, g, s, a, d, "chr1", pos, "A", "T", "S", T0) for p, g, s, a, d, pos in rows]
    df = spark.createDataFrame(data, VARIANT_SCHEMA).repartition(parts)
    distinct = {key(r): r for r in data}
    want = sorted((k for k, r in distinct.items() if all(passes(r[2], r[3], r[4]))), key=repr)
    got = sorted((key(tuple(r)) for r in gx.filter_variants(df).collect()), key=repr)
    assert got == want
    f = gx.filter_funnel(df).collect()[0]
    labels = [passes(r[2], r[3], r[4]) for r in distinct.values()]
    assert f.rows_in == len(data) and f.issues_found.duplicates_removed == len(data) - len(distinct)
    assert f.issues_found.non_pathogenic_removed == sum(not s for s, _, _ in labels)
    assert f.issues_found.low_confidence_removed == sum(s and not a for s, a, _ in labels)
    assert f.issues_found.low_depth_removed == sum(s and a and not d for s, a, d in labels)
    assert f.rows_out == len(want)


CELLS = st.sampled_from(["a", "b", "", "NULL", "none", "NONE", None])


@SETTINGS
@given(
    lines=st.lists(st.tuples(st.sampled_from(["s/a.csv", "s/b.csv"]), CELLS, CELLS, CELLS), max_size=25),
    parts=st.integers(1, 4),
)
def test_patient_dedup_counters(spark, lines, parts):
    built = [(i, src, {"patient_id": p, "sex": s, "site": c}) for i, (src, p, s, c) in enumerate(lines)]
    site = site_rows(spark, built).repartition(parts)
    counters = {r.dataset: (r.rows_in, r.rows_out, r.nulls_handled)
                for r in pt.quality_counters(pt.cleaned_lines(site, no_nested(spark))).collect()}

    def clean(v):
        return None if v is None or v in NULL_TOKENS else v

    want = {}
    for src in {src for src, *_ in lines}:
        rows = [tuple(clean(v) for v in (p, s, c)) for s_, p, s, c in lines if s_ == src]
        kept = set(rows)
        # 8 of the 11 patient columns are always null in these rows.
        want[src[:-4]] = (len(rows), len(kept), sum(sum(v is None for v in r) + 8 for r in kept))
    assert counters == want
    refined = pt.clean_and_merge(site, no_nested(spark))
    assert refined.count() == sum(v[1] for v in want.values())
    assert refined.filter("patient_id IS NULL OR sex IS NULL OR site IS NULL").count() == 0

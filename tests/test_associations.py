"""Associations of genes and diagnosis chapters against exact arithmetic. All patients are made up."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest

from carelake.operators.associations import fisher_p, gene_chapter_associations


def plain_p(both, gene_only, chapter_only, neither):
    n, carriers, ill = both + gene_only + chapter_only + neither, both + gene_only, both + chapter_only
    tables = {x: Fraction(comb(ill, x) * comb(n - ill, carriers - x), comb(n, carriers)) for x in range(carriers + 1) if 0 <= carriers - x <= n - ill}
    return float(sum(p for p in tables.values() if p <= tables[both]))


def test_p_values():
    rng = random.Random(1)
    for _ in range(300):
        table = [rng.randint(0, rng.choice([1, 9, 60])) for _ in range(4)]
        assert fisher_p(*table) == pytest.approx(plain_p(*table), rel=1e-9)
    assert fisher_p(0, 0, 0, 0) == 1


def test_counts_and_adjusted_values(spark):
    rng = random.Random(2)
    people = [f"P{k}" for k in range(90)]
    carriers = {(p, g) for p in people for g in "AB" if rng.random() < 0.3} | {("P1", "C"), ("elsewhere", "D")}
    chapters = {(p, c) for p in people for c in ("x", "y", "z") if rng.random() < (0.8 if (p, "A") in carriers and c == "x" else 0.2)}
    out = gene_chapter_associations(
        spark.createDataFrame([(p,) for p in people], "patient_id string"),
        spark.createDataFrame(sorted(carriers), "patient_id string, gene_symbol string"),
        spark.createDataFrame(sorted(chapters), "patient_id string, chapter_name string"),
    )
    found = {(r.gene_symbol, r.chapter_name): r for r in out.collect()}
    assert set(found) == {(g, c) for g in "ABC" for c in "xyz"}
    for (gene, chapter), r in found.items():
        with_gene, ill = {p for p, g in carriers if g == gene}, {p for p, c in chapters if c == chapter}
        table = (len(with_gene & ill), len(with_gene - ill), len(ill - with_gene), len(set(people) - ill - with_gene))
        assert (r.both, r.gene_only, r.chapter_only, r.neither) == table
        assert r.p_value == pytest.approx(plain_p(*table))
        assert r.odds_ratio == (pytest.approx(table[0] * table[3] / (table[1] * table[2])) if table[1] * table[2] else None)
    ranked = sorted(r.p_value for r in found.values())
    for r in found.values():
        assert r.q_value == pytest.approx(min(p * len(ranked) / (k + 1) for k, p in enumerate(ranked) if p >= r.p_value))

"""Chapter lookup and the variant filter, funnel and gene statistics."""

from __future__ import annotations

import datetime as dt
import math

from carelake.operators import diagnoses as dx
from carelake.operators import genomics as gx
from tests.helpers import VARIANT_SCHEMA

CHAPTERS = [("A00-B99", "Infections"), ("C00-D49", "Tumours, benign"), ("E00-E89", "Endocrine"),
            ("I00-I99", "Circulatory")]
T0 = dt.datetime(2024, 1, 1)


def chapters(spark):
    return spark.createDataFrame(CHAPTERS, "code_range string, chapter_name string")


def test_whole_code_range_lookup(spark):
    codes = ["E11.9", "E89", "E89.0", "U07.1", "e11", " I10 ", None, "D49", "D49.5", "A00"]
    dx_rows = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "diagnosis_id bigint, icd10_code string")
    got = [r.chapter_name for r in dx.map_chapters(dx_rows, chapters(spark)).orderBy("diagnosis_id").collect()]
    assert got == ["Endocrine", "Endocrine", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown",
                   "Tumours, benign", "Unknown", "Infections"]


def test_top_chapters_break_ties_by_name(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "chapter_name string, patient_count bigint")
    assert [r.chapter_name for r in dx.top_chapters(counts, 3).collect()] == ["c", "a", "b"]
    chart = dx.chart_order(dx.top_chapters(counts, 3)).collect()
    assert [(r.position, r.chapter_name) for r in chart] == [(1, "b"), (2, "a"), (3, "c")]


def variant(patient, gene, sig, af, depth, pos=1):
    return (patient, gene, sig, af, depth, "chr1", pos, "A", "T", "S1", T0)


def test_filter_boundaries(spark):
    rows = [
        variant("P1", "G", " Likely Pathogenic ", 0.71, 101, 1),
        variant("P1", "G", "likely_pathogenic", 0.9, 200, 2),
        variant("P1", "G", None, 0.9, 200, 3),
        variant("P1", "G", "Pathogenic", 0.70, 200, 4),
        variant("P1", "G", "Pathogenic", float("nan"), 200, 5),
        variant("P1", "G", "Pathogenic", 0.9, 100, 6),
        variant("P1", "G", "Pathogenic", 0.9, None, 7),
        variant("P1", "G", "PATHOGENIC", 0.8, 150, 8),
        variant("P1", "G", "PATHOGENIC", 0.8, 150, 8),
    ]
    df = spark.createDataFrame(rows, VARIANT_SCHEMA)
    kept = gx.filter_variants(df)
    assert sorted(r.position for r in kept.collect()) == [1, 8]
    assert gx.filter_variants(kept).count() == kept.count()
    f = gx.filter_funnel(df).collect()[0]
    i = f.issues_found
    assert (f.rows_in, i.duplicates_removed, i.non_pathogenic_removed, i.low_confidence_removed, i.low_depth_removed,
            f.rows_out) == (9, 1, 2, 2, 2, 2)


def test_interpolated_quartiles(spark):
    rows = [variant("P1", "G", "Pathogenic", af, 200, i) for i, af in enumerate([0.1, 0.2, 0.3, 1.0, None, float("nan")])]
    r = gx.frequency_stats(spark.createDataFrame(rows, VARIANT_SCHEMA)).collect()[0]
    assert r.variant_count == 4 and math.isclose(r.mean_allele_frequency, 0.4)
    assert math.isclose(r.p25, 0.175) and math.isclose(r.p75, 0.475)


def test_approx_quartiles_are_data_values_near_rank(spark):
    values = [i / 1000 for i in range(1, 1001)]
    rows = [variant("P1", "G", "Pathogenic", af, 200, i) for i, af in enumerate(values)]
    r = gx.frequency_stats(spark.createDataFrame(rows, VARIANT_SCHEMA), approx_accuracy=10_000).collect()[0]
    assert r.p25 in values and abs(values.index(r.p25) / 1000 - 0.25) <= 0.01
    assert r.p75 in values and abs(values.index(r.p75) / 1000 - 0.75) <= 0.01


def test_top_genes_rank_and_ties(spark):
    rows = [variant("P", g, "Pathogenic", 0.9, 200, i) for i, g in enumerate(["b", "a", "a", "b", "c", None, None, None])]
    got = [(r.gene, r.row_count, r.rank) for r in gx.top_genes(spark.createDataFrame(rows, VARIANT_SCHEMA), 2).collect()]
    assert got == [("a", 2, 1), ("b", 2, 2)]


def test_burden_and_scatter(spark):
    rows = [variant("P1", "B", "Pathogenic", 0.9, 200, 1), variant("P1", "A", "likely pathogenic", 0.8, 150, 2),
            variant("P1", "A", "Pathogenic", 0.8, 150, 3), variant("P2", None, "Pathogenic", 0.8, 150, 4)]
    df = spark.createDataFrame(rows, VARIANT_SCHEMA)
    got = {r.patient_ref: (r.variant_rows, r.gene_count, r.genes) for r in gx.variant_burden(df).collect()}
    assert got == {"P1": (3, 2, ["A", "B"]), "P2": (1, 0, [])}
    labels = sorted(r.significance for r in gx.scatter_points(df).collect())
    assert labels == ["Likely Pathogenic", "Pathogenic", "Pathogenic", "Pathogenic"]


def test_funnel_law_on_tables(spark, sf0001):
    from carelake.plans.genomics import filter_genomics_variants, variant_filter_funnel

    f = variant_filter_funnel(spark, sf0001).collect()[0]
    i = f.issues_found
    assert f.rows_in - i.duplicates_removed - i.non_pathogenic_removed - i.low_confidence_removed - i.low_depth_removed == f.rows_out
    assert filter_genomics_variants(spark, sf0001).count() == f.rows_out


def test_exact_quantiles_spread_a_hot_group(spark):
    import random

    import numpy as np

    from carelake.operators.quantiles import exact_quantiles

    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 3000) / 100) for _ in range(5000)] + [("one", 5.0), ("none", None)]
    rows += [("same", 2.0)] * 5 + [("pair", 1.0), ("pair", 4.0)]
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v",
                                            [0.1, 0.5, 0.75], ["a", "b", "c"], partitions=6).collect()}
    assert set(got) == {"hot", "one", "same", "pair"}
    for g in got:
        values = [v for k, v in rows if k == g and v is not None]
        expected = np.quantile(values, [0.1, 0.5, 0.75])
        assert got[g].n == len(values)
        assert np.allclose([got[g].a, got[g].b, got[g].c], expected)


def test_hotspot_gene_without_frequencies_is_kept(spark):
    rows = [variant("P", "A", "Pathogenic", float("nan"), 200, i) for i in range(3)]
    rows += [variant("P", "B", "Pathogenic", 0.8, 200, 10 + i) for i in range(2)]
    got = {r.gene: r for r in gx.hotspots(spark.createDataFrame(rows, VARIANT_SCHEMA), 5).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].variant_count == 0 and got["A"].mean_allele_frequency is None and got["A"].p25 is None
    assert got["B"].variant_count == 2


def test_ranges_are_tried_in_order_and_may_be_many(spark):
    codes = ["E11.9", "E89", "E89.0", "U07.1", None, "D49", "A00", "E11.9"]
    rows = spark.createDataFrame(list(enumerate(codes)), "diagnosis_id bigint, icd10_code string")
    ranges = [("E00-E20", "first"), ("D00-E89", "second")] + [(f"A{k:04}-A{k:04}", "other") for k in range(2000)]
    table = spark.createDataFrame(ranges, "code_range string, chapter_name string").coalesce(1)
    found = [r.chapter_name for r in dx.map_chapters(rows, table).orderBy("diagnosis_id").collect()]
    assert found == ["first", "second", "Unknown", "Unknown", "Unknown", "second", "Unknown", "first"]


def test_range_join_has_an_equality_key(spark):
    import contextlib
    import io

    dx_rows = spark.createDataFrame([(1, "E11")], "diagnosis_id bigint, icd10_code string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        dx.map_chapters(dx_rows, chapters(spark)).explain()
    assert "NestedLoop" not in out.getvalue() and "CartesianProduct" not in out.getvalue()

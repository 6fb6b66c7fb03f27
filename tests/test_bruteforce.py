"""Jobs without reference SQL, checked against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import csv
import io
import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelake.functions.text import NULL_TOKENS
from carelake.plans import cohorts, diagnoses, genomics, labs, patients, quality
from carelake.sources.tables import PATIENT_COLUMNS


@pytest.fixture(scope="module")
def landing(sf001):
    return pd.read_parquet(os.path.join(sf001, "landing_files.parquet"))


def decode(content: bytes):
    try:
        return content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def test_quality_report_matches_pandas(spark, sf001):
    site = pd.read_parquet(os.path.join(sf001, "site_patients.parquet"))
    nested = pd.read_parquet(os.path.join(sf001, "nested_patients.parquet"))
    flat = pd.DataFrame({
        "source_file": nested.source_file,
        "patient_id": nested.patientID,
        "first_name": nested.name.map(lambda s: None if s is None else s["given"]),
        "last_name": nested.name.map(lambda s: None if s is None else s["family"]),
        "date_of_birth": nested.birthDate,
        "sex": nested.gender,
        "blood_group": nested.bloodType,
        "admission_dt": nested.encounter.map(lambda s: None if s is None else s["admissionDate"]),
        "discharge_dt": nested.encounter.map(lambda s: None if s is None else s["dischargeDate"]),
        "contact_phone": nested.contact.map(lambda s: None if s is None else s["phone"]),
        "contact_email": nested.contact.map(lambda s: None if s is None else s["email"]),
        "site": nested.encounter.map(lambda s: None if s is None else s["facility"]),
    })
    rows = pd.concat([site[["source_file", *PATIENT_COLUMNS]], flat], ignore_index=True)
    rows["dataset"] = rows.source_file.str.replace(r"\.[^./]*$", "", regex=True)
    for c in PATIENT_COLUMNS:
        rows[c] = rows[c].map(lambda v: None if v is None or v in NULL_TOKENS else v)
    want = {}
    for name, g in rows.groupby("dataset"):
        kept = g[list(PATIENT_COLUMNS)].fillna("\0null").drop_duplicates().replace("\0null", None)
        want[name] = (len(g), len(kept), int(kept.isna().sum().sum()))
    got = {r.dataset: (r.rows_in, r.rows_out, r.issues_found.nulls_handled) for r in
           patients.site_quality_report(spark, sf001).collect()}
    assert got == want
    assert patients.clean_and_merge_patients(spark, sf001).count() == sum(v[1] for v in want.values())


def test_funnel_matches_pandas(spark, sf001):
    v = pd.read_parquet(os.path.join(sf001, "genomic_variants.parquet"))
    d = v.drop_duplicates()
    sig = d.clinical_significance.str.strip().str.lower().isin(["pathogenic", "likely pathogenic"])
    af = d.allele_frequency > 0.70
    depth = d.read_depth > 100
    r = genomics.variant_filter_funnel(spark, sf001).collect()[0]
    i = r.issues_found
    assert (r.rows_in, i.duplicates_removed, i.non_pathogenic_removed, i.low_confidence_removed, i.low_depth_removed,
            r.rows_out) == (len(v), len(v) - len(d), int((~sig).sum()), int((sig & ~af).sum()),
                            int((sig & af & ~depth).sum()), int((sig & af & depth).sum()))


def test_null_cells_match_arrow(spark, sf001):
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    got = {(r.table_name, r.column_name): (r.null_cells, r.token_cells, r.nan_cells, r.rows)
           for r in quality.null_cells_per_column(spark, sf001).collect()}
    for table in quality.RAW_CLINICAL_TABLES:
        t = pq.read_table(os.path.join(sf001, f"{table}.parquet"))
        for name in t.column_names:
            col = t.column(name)
            nulls = col.null_count
            tokens = 0
            if pa.types.is_string(col.type):
                tokens = int(pc.sum(pc.is_in(col, value_set=pa.array(list(NULL_TOKENS)))).as_py() or 0)
            nans = 0
            if pa.types.is_floating(col.type):
                nans = int(pc.sum(pc.is_nan(col)).as_py() or 0)
            assert got[(table, name)] == (nulls, tokens, nans, t.num_rows), (table, name)


def test_approx_medians_are_close_in_rank(spark, sf001):
    lab = pd.read_parquet(os.path.join(sf001, "lab_results.parquet"))
    for r in labs.approx_lab_medians(spark, sf001).collect():
        vals = lab.loc[lab.test_name == r.test_name, "test_value"].dropna().sort_values().tolist()
        assert r.value_count == len(vals)
        if not vals:
            assert r.approx_median is None
            continue
        assert r.approx_median in vals
        lo = vals.index(r.approx_median) / len(vals)
        hi = (len(vals) - vals[::-1].index(r.approx_median)) / len(vals)
        assert lo - 0.01 <= 0.5 <= hi + 0.01


def test_approx_hotspots_match_exact_genes(spark, sf001):
    exact = {r.gene: r for r in genomics.variant_hotspots(spark, sf001).collect()}
    approx = {r.gene: r for r in genomics.approx_variant_hotspots(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for g, r in approx.items():
        assert r.variant_count == exact[g].variant_count
        assert math.isclose(r.mean_allele_frequency, exact[g].mean_allele_frequency)


def test_approx_chapter_counts_within_bounds(spark, sf001):
    exact = {r.chapter_name: r.patient_count for r in
             diagnoses.patients_per_chapter_exact(spark, sf001).collect()}
    approx = {r.chapter_name: r.approx_patient_count for r in diagnoses.approx_patients_per_chapter(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_orphans_add_up(spark, sf001):
    for r in cohorts.orphan_child_rows(spark, sf001).collect():
        assert r.null_key_rows + r.orphan_rows <= r.rows and r.orphan_patients <= r.orphan_rows


def test_trend_summary_law(spark, sf001):
    lab = pd.read_parquet(os.path.join(sf001, "lab_results.parquet"))
    lab = lab[lab.test_name.notna()]
    want = lab.dropna(subset=["patient_ref"]).groupby("test_name").patient_ref.nunique().to_dict()
    got = labs.lab_trend_summary(spark, sf001).groupBy("test_name").agg(F.sum("series_count").alias("s")).collect()
    assert {r.test_name: r.s for r in got} == want

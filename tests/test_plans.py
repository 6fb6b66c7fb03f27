"""Physical plans: no Python evaluation, no Cartesian products, lookups broadcast, filters pushed."""

from __future__ import annotations

import contextlib
import io

import pytest

from carelake.plans import cohorts, diagnoses, genomics, labs, patients, quality

BATCH_JOBS = [
    patients.clean_and_merge_patients, patients.site_quality_report, patients.patient_summary, patients.patient_sex,
    patients.sex_conflicts, patients.cross_site_patients, patients.normalize_dates, patients.patient_age_bands,
    diagnoses.map_icd_chapter, diagnoses.diagnosis_frequency, diagnoses.chapters_by_age_group,
    diagnoses.approx_patients_per_chapter, cohorts.high_risk_patients, cohorts.unified_rows_per_patient,
    cohorts.chart_high_risk_summary, cohorts.high_risk_by_site, cohorts.orphan_child_rows,
    cohorts.medication_exposure, genomics.filter_genomics_variants, genomics.variant_filter_funnel,
    genomics.variant_hotspots, genomics.patient_variant_burden, genomics.pathogenic_carriers_per_gene,
    labs.lab_flagged_data, labs.lab_statistics, labs.lab_trends, labs.chart_lab_series, labs.latest_lab_results,
    labs.lab_flag_rates_by_site, labs.critical_results_per_patient, labs.lab_result_corrections,
    labs.late_lab_arrivals, quality.null_cells_per_column, quality.detect_anomalies, patients.readmissions,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_has_no_slow_nodes(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, node


def test_lab_ranges_are_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_text(labs.lab_flagged_data(spark, sf0001))


def test_variant_filters_reach_the_scan(spark, sf0001):
    text = plan_text(genomics.filter_genomics_variants(spark, sf0001))
    assert "GreaterThan(allele_frequency,0.7)" in text and "GreaterThan(read_depth,100)" in text
    assert "GreaterThan(test_value,7.0)" in plan_text(cohorts.high_risk_patients(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(labs.lab_statistics(spark, sf0001))
    assert "ReadSchema: struct<test_name:string,test_value:double>" in text

"""Inputs shared by the branches of one job, each built once per job.

A job that needs the refined patient rows in three places (say, a cohort, its
per-patient counts and its site breakdown) builds them once here, so the
driver analyses one plan fragment instead of three copies of it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.context import checkpoint_dir
from carelake.operators import cohorts as co
from carelake.operators import patients as pt
from carelake.operators.genomics import pathogenic_patients
from carelake.operators.labs import high_hba1c_patients
from carelake.sources.payloads import parse_medication_payloads
from carelake.sources.tables import Tables


class JobInputs:
    """Shared inputs of one job.

    With ``share=True`` the refined patient rows are checkpointed once to the
    session's ``spark.checkpoint.dir`` when first used. Jobs that read them in
    several branches then dedup the patient sources once: each branch prunes
    different columns, so Spark could not reuse one shuffle for all of them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, share: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.tables = Tables(spark, source_dir)
        self.share = share

    @cached_property
    def refined_rows(self) -> DataFrame:
        """Refined patient rows with their file position ``line_no``."""
        rows = pt.refined_patient_rows(self.tables.site_patients, self.tables.nested_patients)
        if self.share:
            checkpoint_dir(self.spark)
            rows = rows.checkpoint(eager=True)
        return rows

    @cached_property
    def refined(self) -> DataFrame:
        """The refined patient table: ``(dataset, <11 columns>)``."""
        return self.refined_rows.drop("line_no")

    @cached_property
    def known_ids(self) -> DataFrame:
        return pt.known_patient_ids(self.refined_rows)

    @cached_property
    def medications(self) -> DataFrame:
        return parse_medication_payloads(self.tables.medication_records)

    @cached_property
    def high_risk(self) -> DataFrame:
        t = self.tables
        return co.high_risk(self.known_ids, high_hba1c_patients(t.lab_results), pathogenic_patients(t.genomic_variants))

    @cached_property
    def unified_counts(self) -> DataFrame:
        t = self.tables
        return co.unified_rows_per_patient(
            self.refined, t.diagnoses, self.medications, t.genomic_variants, t.lab_results
        )

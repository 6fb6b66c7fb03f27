"""Diagnoses: chapter lookup by code range and distinct patients per chapter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.operators.lookups import with_range_label

TOP_CHAPTERS = 15


def map_chapters(diagnoses: DataFrame, chapters: DataFrame) -> DataFrame:
    """Every diagnosis row with ``chapter_name``: first range holding the whole code, else 'Unknown'."""
    return with_range_label(diagnoses, "icd10_code", chapters)


def patient_chapters(diagnoses: DataFrame, chapters: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Distinct (patient_id, chapter_name) of diagnoses of known patients.

    Pairs are made distinct before the semi-join, so a patient with many
    diagnoses sends at most one row per chapter per task into the shuffle.
    """
    pairs = (
        map_chapters(
            diagnoses.filter(F.col("diagnosis_id").isNotNull() & F.col("patient_id").isNotNull()).select(
                "diagnosis_id", "patient_id", "icd10_code"
            ),
            chapters,
        )
        .select("patient_id", "chapter_name")
        .distinct()
    )
    return pairs.join(known_ids, "patient_id", "left_semi")


def patients_per_chapter(pairs: DataFrame) -> DataFrame:
    """Distinct patients per chapter from distinct (patient_id, chapter_name) pairs."""
    return pairs.groupBy("chapter_name").agg(F.count(F.lit(1)).alias("patient_count"))


def top_chapters(counts: DataFrame, k: int = TOP_CHAPTERS) -> DataFrame:
    """The ``k`` chapters with most patients; ties by chapter name ascending."""
    return counts.orderBy(F.col("patient_count").desc(), F.col("chapter_name").asc()).limit(k)


def chart_order(top: DataFrame) -> DataFrame:
    """Top chapters without nulls, ascending by count then name descending, with positions.

    The input is already cut to ``k`` rows, so the single-partition window is bounded.
    """
    clean = top.na.drop(subset=["chapter_name", "patient_count"])
    w = Window.orderBy(F.col("patient_count").asc(), F.col("chapter_name").desc())
    return clean.select(F.row_number().over(w).cast("int").alias("position"), "chapter_name", "patient_count")


def approx_patients_per_chapter(pairs_or_rows: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct patients per chapter in fixed memory per chapter.

    A theta sketch is exact while a chapter has fewer distinct patients than its
    nominal size (2^lg_nom_entries) and has about 1/sqrt(2^lg_nom_entries)
    relative error beyond that.
    """
    return pairs_or_rows.groupBy("chapter_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", lg_nom_entries)).cast("bigint").alias(
            "approx_patient_count"
        )
    )


def comorbidity_pairs(pairs: DataFrame, unmapped: str = "Unknown") -> DataFrame:
    """Chapters that occur in the same patients: distinct ``patients`` with both, and the ``lift`` over chance.

    ``pairs`` holds distinct (patient_id, chapter_name). A patient has at most one
    entry per chapter, so its combinations are few however many diagnoses it has.
    """
    pairs = pairs.where(F.col("chapter_name") != unmapped)
    per_patient = pairs.groupBy("patient_id").agg(F.array_sort(F.collect_set("chapter_name")).alias("chapters"))
    chapters = F.col("chapters")
    both = F.flatten(
        F.transform(chapters, lambda a, k: F.transform(F.slice(chapters, k + 2, F.size(chapters)), lambda b: F.struct(a.alias("chapter_a"), b.alias("chapter_b"))))
    )
    together = per_patient.select(F.inline(both)).groupBy("chapter_a", "chapter_b").agg(F.count(F.lit(1)).alias("patients"))
    alone = patients_per_chapter(pairs)
    everyone = per_patient.agg(F.count(F.lit(1)).alias("n"))
    counts = together.join(alone.toDF("chapter_a", "a"), "chapter_a").join(alone.toDF("chapter_b", "b"), "chapter_b")
    lift = F.col("patients") * everyone.scalar() / (F.col("a") * F.col("b"))
    return counts.select("chapter_a", "chapter_b", "patients", lift.alias("lift"))

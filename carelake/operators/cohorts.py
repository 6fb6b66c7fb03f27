"""Cohorts and the unified patient record.

The unified record left-joins every patient row to all of its diagnoses,
medications, variants and labs, so a patient row yields
max(1,d) * max(1,m) * max(1,v) * max(1,l) rows. Reports that only need to know
*which* patients have a matching row, or *how many* unified rows there are,
are computed from per-patient counts instead of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.demographics import UNKNOWN, patient_sex
from carelake.operators.joins import suffix_renames

COUNT_TYPE = "decimal(38,0)"
# Suffixes for clashing column names, per child join in order (left side, new side):
# diagnoses, medications, variants, labs.
UNIFIED_SUFFIXES = (("_x", "_y"), (None, "_med"), (None, "_genom"), (None, "_diag"))


def high_risk(known_ids: DataFrame, high_lab_ids: DataFrame, pathogenic_ids: DataFrame) -> DataFrame:
    """Known patients in both the high-lab set and the pathogenic-variant set.

    Every input is one row per patient, so the semi-joins shuffle distinct ids only.
    """
    return known_ids.join(high_lab_ids, "patient_id", "left_semi").join(pathogenic_ids, "patient_id", "left_semi")


def child_counts(child: DataFrame, key: str, name: str) -> DataFrame:
    """``(patient_id, <name>)``: rows per non-null key, reduced map-side."""
    return (
        child.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("patient_id"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def unified_rows_per_patient(
    refined: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    variants: DataFrame,
    labs: DataFrame,
) -> DataFrame:
    """Per refined patient id: child row counts and the unified rows they produce.

    All five inputs are reduced to one row per patient before they are joined,
    so the hot quality-control patient costs one row, not a product of rows.
    """
    patients = refined.groupBy("patient_id").agg(F.count(F.lit(1)).alias("patient_rows"))
    parts = [
        child_counts(diagnoses, "patient_id", "diagnosis_rows"),
        child_counts(medications, "patient_id", "medication_rows"),
        child_counts(variants, "patient_ref", "variant_rows"),
        child_counts(labs, "patient_ref", "lab_rows"),
    ]
    out = patients
    for p in parts:
        out = out.join(p, "patient_id", "left")
    names = ["diagnosis_rows", "medication_rows", "variant_rows", "lab_rows"]
    out = out.withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in names})
    product = F.col("patient_rows").cast(COUNT_TYPE)
    for n in names:
        product = (product * F.greatest(F.col(n), F.lit(1)).cast(COUNT_TYPE)).cast(COUNT_TYPE)
    return out.select("patient_id", F.col("patient_rows").cast("bigint").alias("patient_rows"), *names,
                      product.alias("unified_rows"))


def unify_records(
    refined: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    variants: DataFrame,
    labs: DataFrame,
    rows_per_task: int = 20_000_000,
) -> DataFrame:
    """The wide unified record: refined patient rows left-joined to each child table.

    Keys match as exact text and null never matches. Clashing column names
    are kept apart with suffixes: the diagnoses join renames both sides
    (``_x``, ``_y``); the medication, variant and lab joins rename the new side
    (``_med``, ``_genom``, ``_diag``), so the lab ``site`` becomes ``site_diag``.

    A patient's rows are the product of its child rows, so one heavily recorded
    patient can produce far more rows than a task can hold. Its product is then cut
    along the child tables, labs first: each table's rows are dealt into as many
    shares as are still needed, but no more than it has rows. Every combination of
    shares is a key of its own, and rows of the other tables are copied to it, so each
    key gives at most about ``rows_per_task`` rows. Ordinary patients have one share
    of each table and follow the plain left joins.
    """
    counts = unified_rows_per_patient(refined, diagnoses, medications, variants, labs)
    tables = ("lab", "variant", "diagnosis", "medication")
    needed = F.ceil(F.col("unified_rows") / F.lit(rows_per_task)).cast("bigint")
    shares = counts.withColumn("_needed", needed)
    for name in tables:
        share = F.greatest(F.least("_needed", f"{name}_rows"), F.lit(1))
        shares = shares.withColumn(f"_{name}", share.cast("int")).withColumn("_needed", F.ceil(F.col("_needed") / share).cast("bigint"))
    keys = [f"_{name}_share" for name in tables]
    shares = shares.select("patient_id", *[f"_{name}" for name in tables])

    # Clashing names: the first join suffixes both sides, later joins the new side only.
    left = refined
    left_cols = list(refined.columns)
    children = []
    raw_children = (
        diagnoses,
        medications,
        variants.withColumnRenamed("patient_ref", "patient_id"),
        labs.withColumnRenamed("patient_ref", "patient_id"),
    )
    for child, (left_suffix, right_suffix) in zip(raw_children, UNIFIED_SUFFIXES):
        right_renames = suffix_renames(left_cols, child.columns, "patient_id", right_suffix)
        if left_suffix:
            renames = suffix_renames(child.columns, left_cols, "patient_id", left_suffix)
            left = left.withColumnsRenamed(renames)
            left_cols = [renames.get(c, c) for c in left_cols]
        child = child.withColumnsRenamed(right_renames)
        children.append(child.filter(F.col("patient_id").isNotNull()))
        left_cols += [c for c in child.columns if c != "patient_id"]

    def dealt(df: DataFrame, own: str | None = None) -> DataFrame:
        """Rows of ``df`` at every combination of shares, but only in their own share of the table ``own``."""
        out = df.join(shares, "patient_id")
        for name, key in zip(tables, keys):
            if name == own:
                row = F.xxhash64(*[c for c, kind in df.dtypes if not kind.startswith("map")])
                out = out.withColumn(key, F.pmod(row, F.col(f"_{name}")).cast("int"))
            else:
                out = out.withColumn(key, F.explode(F.sequence(F.lit(0), F.col(f"_{name}") - 1)))
        return out if own is None else out.drop(*[f"_{name}" for name in tables]).withColumn(f"_{own}_hit", F.lit(True))

    out = dealt(left)
    for child, name in zip(children, ("diagnosis", "medication", "variant", "lab")):
        out = out.join(dealt(child, name), ["patient_id", *keys], "left")
        # A table that is cut has rows; a share without any would add rows that lack them.
        out = out.where(F.col(f"_{name}_hit") | (F.col(f"_{name}") == 1))
    return out.select(*left_cols)


def cohort_summary(
    cohort: DataFrame,
    refined: DataFrame,
    per_patient: DataFrame,
    top_sites: int = 10,
) -> DataFrame:
    """Unified-row counts of the cohort by stored sex and top sites, plus distinct patients.

    Each cohort patient row stands for max(1,d)*max(1,m)*max(1,v)*max(1,l) unified
    rows; the counts weight patient rows by that product instead of joining.
    """
    weights = per_patient.select(
        "patient_id",
        (
            F.greatest("diagnosis_rows", F.lit(1)).cast(COUNT_TYPE)
            * F.greatest("medication_rows", F.lit(1)).cast(COUNT_TYPE)
            * F.greatest("variant_rows", F.lit(1)).cast(COUNT_TYPE)
            * F.greatest("lab_rows", F.lit(1)).cast(COUNT_TYPE)
        ).cast(COUNT_TYPE).alias("w"),
    )
    rows = refined.join(cohort, "patient_id", "left_semi").join(weights, "patient_id")
    by_sex = rows.groupBy(F.col("sex").alias("category")).agg(F.sum("w").cast(COUNT_TYPE).alias("count"))
    by_site = (
        rows.groupBy(F.col("site").alias("category"))
        .agg(F.sum("w").cast(COUNT_TYPE).alias("count"))
        .orderBy(F.col("count").desc(), F.col("category").asc())
        .limit(top_sites)
    )
    patients = cohort.agg(F.count(F.lit(1)).cast(COUNT_TYPE).alias("count")).select(
        F.lit("all").alias("category"), "count"
    )
    return (
        by_sex.select(F.lit("sex").alias("type"), "category", "count")
        .unionByName(by_site.select(F.lit("site").alias("type"), "category", "count"))
        .unionByName(patients.select(F.lit("patients").alias("type"), "category", "count"))
    )


def cohort_by_site_and_sex(cohort: DataFrame, refined: DataFrame) -> DataFrame:
    """Distinct cohort patients per site value and per consistent sex."""
    members = refined.join(cohort, "patient_id", "left_semi")
    by_site = (
        members.select("patient_id", "site").distinct().groupBy(F.col("site").alias("category"))
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )
    sex = patient_sex(members)
    by_sex = sex.groupBy(F.coalesce(F.col("sex"), F.lit(UNKNOWN)).alias("category")).agg(
        F.count(F.lit(1)).alias("patient_count")
    )
    return by_site.select(F.lit("site").alias("type"), "category", "patient_count").unionByName(
        by_sex.select(F.lit("sex").alias("type"), "category", "patient_count")
    )


def orphan_rows(name: str, child: DataFrame, key: str, known_ids: DataFrame) -> DataFrame:
    """One row for ``child``: all rows, rows with a null key, rows and patients not in ``known_ids``.

    Rows are counted per key first, so the join to the known ids sees one row per key.
    """
    per_key = child.groupBy(F.col(key).alias("patient_id")).agg(F.count(F.lit(1)).alias("n"))
    known = known_ids.select("patient_id", F.lit(True).alias("_known"))
    flagged = per_key.join(known, "patient_id", "left")
    orphan = F.col("patient_id").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.lit(name).alias("child_table"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("patient_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_patients"),
    )

"""Patient demographics: ages, age bands, one consistent sex per patient, summaries.

Counts are aggregations with map-side partial aggregation, so a patient or a
site holding a large share of the rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.clinical import AGE_BANDS, AS_OF_DEFAULT, age_band, age_years
from carelake.functions.dates import REPORT_DATE_FORMATS, parse_date
from carelake.functions.text import normalize_sex

UNKNOWN = "Unknown"


def with_age(df: DataFrame, as_of=AS_OF_DEFAULT, dob_col: str = "date_of_birth") -> DataFrame:
    """Add ``age`` (whole years, may be negative) and ``age_group`` (right-closed band)."""
    dob = parse_date(F.col(dob_col), REPORT_DATE_FORMATS)
    return df.withColumn("age", age_years(dob, as_of)).withColumn("age_group", age_band(F.col("age")))


def _long_counts(single_row: DataFrame, pairs) -> DataFrame:
    """Turn one row of named counts into ``(category, count)`` rows."""
    return single_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).cast("string").alias("category"), F.col(col).cast("bigint").alias("count"))
                    for label, col in pairs
                ]
            )
        )
    )


def age_distribution(refined: DataFrame, as_of=AS_OF_DEFAULT, bands=AGE_BANDS) -> DataFrame:
    """Rows per age band, every band present (0 when empty), plus a null-band row if any.

    One global aggregate of conditional counts: no shuffle and no join to a band table.
    """
    banded = with_age(refined.select("date_of_birth"), as_of)
    aggs = [F.count_if(F.col("age_group") == F.lit(label)).alias(f"b{i}") for i, (_, _, label) in enumerate(bands)]
    aggs.append(F.count_if(F.col("age_group").isNull()).alias("b_none"))
    counts = banded.agg(*aggs)
    pairs = [(label, f"b{i}") for i, (_, _, label) in enumerate(bands)] + [(None, "b_none")]
    long = _long_counts(counts, pairs)
    return long.filter(F.col("category").isNotNull() | (F.col("count") > 0))


def patient_sex_counts(refined: DataFrame) -> DataFrame:
    """Per patient: ``sex`` (first non-null normalised value in file order) and ``rows``.

    File order is (dataset, line_no). ``min_by`` skips rows whose ordering key is
    null, so rows without a usable sex never win.
    """
    norm = normalize_sex(F.col("sex"))
    order = F.when(norm.isNotNull(), F.struct(F.col("dataset"), F.col("line_no")))
    return refined.groupBy("patient_id").agg(
        F.min_by(norm, order).alias("sex"),
        F.count(F.lit(1)).alias("rows"),
    )


def patient_sex(refined: DataFrame) -> DataFrame:
    """One consistent sex per patient id, null when none of its rows has one."""
    return patient_sex_counts(refined).select("patient_id", "sex")


def gender_distribution(refined: DataFrame) -> DataFrame:
    """Rows (not patients) per consistent sex; null counts as 'Unknown'."""
    per_patient = patient_sex_counts(refined)
    return per_patient.groupBy(F.coalesce(F.col("sex"), F.lit(UNKNOWN)).alias("category")).agg(
        F.sum("rows").cast("bigint").alias("count")
    )


def site_distribution(refined: DataFrame) -> DataFrame:
    """Rows per site value (exact text); null would count as 'Unknown'."""
    return refined.groupBy(F.coalesce(F.col("site"), F.lit(UNKNOWN)).alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )


def patient_summary(refined: DataFrame, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Age band, sex and site counts stacked as ``(category, count, type)``."""
    parts = [
        (age_distribution(refined, as_of), "age_group"),
        (gender_distribution(refined), "gender"),
        (site_distribution(refined), "site"),
    ]
    out = None
    for df, kind in parts:
        tagged = df.select("category", "count", F.lit(kind).alias("type"))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def sex_conflicts(raw_lines: DataFrame) -> DataFrame:
    """Patients whose rows disagree on normalised sex.

    ``raw_lines`` has ``patient_id`` (null tokens already null) and raw ``sex``.
    At most two normalised values exist, so the per-patient set is bounded.
    """
    rows = raw_lines.filter(F.col("patient_id").isNotNull()).select(
        "patient_id", normalize_sex(F.col("sex")).alias("nsex")
    )
    per = rows.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("nsex")).alias("sexes"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.filter(F.size("sexes") >= 2)


def cross_site_patients(raw_lines: DataFrame) -> DataFrame:
    """Patients recorded by more than one source system.

    ``raw_lines`` has ``patient_id`` and ``system``. Rows are first counted per
    (patient, system), so the per-patient list holds one entry per system.
    """
    per_system = (
        raw_lines.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "system")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = per_system.groupBy("patient_id").agg(
        F.array_sort(F.collect_list("system")).alias("systems"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per.filter(F.size("systems") >= 2)

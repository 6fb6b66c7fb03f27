"""Genomic-variant jobs: confidence filter, funnel, hotspots, gene and patient summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import genomics as gx
from carelake.sources.tables import Tables

APPROX_ACCURACY = 10_000


def filter_genomics_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct variant calls with a pathogenic label, frequency > 0.70 and depth > 100."""
    return gx.filter_variants(Tables(spark, source_dir).genomic_variants)


def variant_filter_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, rows lost at each filter stage, rows out."""
    return gx.filter_funnel(Tables(spark, source_dir).genomic_variants)


def variant_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact frequency statistics for the five genes with most confident pathogenic variants."""
    return gx.hotspots(filter_genomics_variants(spark, source_dir))


def approx_variant_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variant hotspots with sketch-based quartiles, for very large variant tables."""
    return gx.hotspots(filter_genomics_variants(spark, source_dir), approx_accuracy=APPROX_ACCURACY)


def top_pathogenic_genes(spark: SparkSession, source_dir: str, k: int = gx.TOP_GENES) -> DataFrame:
    """The ``k`` genes with most pathogenic variant rows, before frequency and depth cuts."""
    v = Tables(spark, source_dir).genomic_variants
    return gx.top_genes(v.filter(gx.passes_significance()), k)


def pathogenic_carriers_per_gene(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients with a pathogenic variant, per gene."""
    return gx.pathogenic_carriers(Tables(spark, source_dir).genomic_variants)


def allele_frequency_by_gene(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency count, mean and quartiles for every gene among confident pathogenic variants."""
    return gx.frequency_stats(filter_genomics_variants(spark, source_dir))


def chart_variant_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth and frequency points per significance label, for the scatter chart."""
    return gx.scatter_points(filter_genomics_variants(spark, source_dir))


def patient_variant_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: confident pathogenic variant rows and the distinct genes they fall in."""
    return gx.variant_burden(filter_genomics_variants(spark, source_dir))


def condition_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with a confident pathogenic variant in a gene associated with each catalogued condition."""
    t = Tables(spark, source_dir)
    return gx.condition_carriers(gx.filter_variants(t.genomic_variants), t.gene_catalog)


# Reference SQL (DuckDB, tables as views under their names) stating each job's result.

_PATHOGENIC_SQL = (
    "lower(regexp_replace(clinical_significance, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))"
    " IN ('pathogenic', 'likely pathogenic')"
)
_FILTERED_CTE = f"""filtered AS (
    SELECT DISTINCT * FROM genomic_variants
    WHERE coalesce({_PATHOGENIC_SQL}, false)
      AND allele_frequency > 0.70 AND NOT isnan(allele_frequency)
      AND read_depth > 100
)"""

FILTER_GENOMICS_VARIANTS_SQL = f"WITH {_FILTERED_CTE} SELECT * FROM filtered"

TOP_PATHOGENIC_GENES_SQL = f"""
SELECT gene, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, gene) AS INTEGER) AS rank
FROM (SELECT gene, count(*) AS row_count FROM genomic_variants
      WHERE coalesce({_PATHOGENIC_SQL}, false) AND gene IS NOT NULL GROUP BY gene
      ORDER BY row_count DESC, gene LIMIT 5)
"""

PATHOGENIC_CARRIERS_PER_GENE_SQL = f"""
SELECT gene, count(DISTINCT patient_ref) AS carrier_count, count(*) AS row_count
FROM genomic_variants WHERE coalesce({_PATHOGENIC_SQL}, false) AND gene IS NOT NULL GROUP BY gene
"""

_STATS_SELECT = """
SELECT gene, count(*) AS variant_count, avg(af) AS mean_allele_frequency,
       quantile_cont(af, 0.25) AS p25, quantile_cont(af, 0.75) AS p75
FROM (SELECT gene, allele_frequency AS af FROM {source}
      WHERE gene IS NOT NULL AND allele_frequency IS NOT NULL AND NOT isnan(allele_frequency))
GROUP BY gene
"""

ALLELE_FREQUENCY_BY_GENE_SQL = f"WITH {_FILTERED_CTE} " + _STATS_SELECT.format(source="filtered")

VARIANT_HOTSPOTS_SQL = (
    f"WITH {_FILTERED_CTE}, top AS (SELECT gene FROM filtered WHERE gene IS NOT NULL GROUP BY gene "
    "ORDER BY count(*) DESC, gene LIMIT 5) "
    + _STATS_SELECT.format(source="(SELECT * FROM filtered WHERE gene IN (SELECT gene FROM top))")
)

CHART_VARIANT_SCATTER_SQL = f"""
WITH {_FILTERED_CTE}, labelled AS (
    SELECT read_depth, allele_frequency,
           lower(regexp_replace(clinical_significance, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS label
    FROM filtered)
SELECT read_depth, allele_frequency,
       CASE label WHEN 'pathogenic' THEN 'Pathogenic' WHEN 'likely pathogenic' THEN 'Likely Pathogenic'
                  WHEN 'uncertain significance' THEN 'Uncertain Significance' WHEN 'benign' THEN 'Benign' END
           AS significance
FROM labelled
WHERE read_depth IS NOT NULL AND allele_frequency IS NOT NULL AND NOT isnan(allele_frequency)
  AND label IN ('pathogenic', 'likely pathogenic', 'uncertain significance', 'benign')
"""

PATIENT_VARIANT_BURDEN_SQL = f"""
WITH {_FILTERED_CTE}
SELECT patient_ref, count(*) AS variant_rows, count(DISTINCT gene) AS gene_count,
       coalesce(list_sort(list(DISTINCT gene) FILTER (WHERE gene IS NOT NULL)), []) AS genes
FROM filtered WHERE patient_ref IS NOT NULL GROUP BY patient_ref
"""

VARIANT_FILTER_FUNNEL_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM genomic_variants GROUP BY ALL),
     f AS (SELECT copies, coalesce({_PATHOGENIC_SQL}, false) AS sig,
                  coalesce(allele_frequency > 0.70 AND NOT isnan(allele_frequency), false) AS af,
                  coalesce(read_depth > 100, false) AS depth FROM d)
SELECT 'genomics_variants' AS dataset, CAST(sum(copies) AS BIGINT) AS rows_in,
       struct_pack(duplicates_removed := CAST(sum(copies - 1) AS BIGINT),
                   low_confidence_removed := CAST(count(*) FILTER (WHERE sig AND NOT af) AS BIGINT),
                   non_pathogenic_removed := CAST(count(*) FILTER (WHERE NOT sig) AS BIGINT),
                   low_depth_removed := CAST(count(*) FILTER (WHERE sig AND af AND NOT depth) AS BIGINT)) AS issues_found,
       CAST(count(*) FILTER (WHERE sig AND af AND depth) AS BIGINT) AS rows_out
FROM f
"""

CONDITION_CARRIERS_SQL = f"""WITH {_FILTERED_CTE}, listed AS (
    SELECT gene_symbol, unnest(associated_conditions) AS condition FROM gene_catalog
)
SELECT condition, list_sort(list(DISTINCT gene_symbol)) AS genes, count(DISTINCT patient_ref) AS carriers
FROM listed LEFT JOIN filtered ON upper(trim(gene)) = upper(gene_symbol) GROUP BY condition"""

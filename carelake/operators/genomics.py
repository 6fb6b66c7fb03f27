"""Genomic variants: dedup and confidence filter, funnel log, gene statistics.

Exact-duplicate removal is one aggregation over all columns, so copies collapse
map-side. The numeric filters are plain predicates on grouping columns, which
Catalyst moves below the aggregation and into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.clinical import nan_to_null
from carelake.functions.text import PATHOGENIC_LABELS, is_pathogenic, normalize_significance, strip_ws
from carelake.operators.quantiles import exact_quantiles

MIN_ALLELE_FREQUENCY = 0.70
MIN_READ_DEPTH = 100
TOP_GENES = 5
# Labels drawn in the variant scatter chart, in normalised form.
SCATTER_LABELS = ("pathogenic", "likely pathogenic", "uncertain significance", "benign")


def passes_significance(labels=PATHOGENIC_LABELS):
    return is_pathogenic(F.col("clinical_significance"), labels)


def frequency_predicate(min_af: float = MIN_ALLELE_FREQUENCY):
    """Filter form: ``allele_frequency > min_af`` reaches the parquet scan; NaN is excluded after it.

    NaN is missing and must fail, but Spark orders NaN above every number.
    """
    af = F.col("allele_frequency")
    return (af > F.lit(min_af)) & ~F.isnan(af)


def depth_predicate(min_depth: int = MIN_READ_DEPTH):
    """Filter form of the read-depth rule; pushed down to the parquet scan."""
    return F.col("read_depth") > F.lit(min_depth)


def passes_frequency(min_af: float = MIN_ALLELE_FREQUENCY):
    """Never-null form for counting: null and NaN frequencies fail."""
    return F.coalesce(frequency_predicate(min_af), F.lit(False))


def passes_depth(min_depth: int = MIN_READ_DEPTH):
    return F.coalesce(depth_predicate(min_depth), F.lit(False))


def filter_variants(
    variants: DataFrame,
    labels=PATHOGENIC_LABELS,
    min_af: float = MIN_ALLELE_FREQUENCY,
    min_depth: int = MIN_READ_DEPTH,
) -> DataFrame:
    """Distinct variant rows with a pathogenic label, frequency > min_af and depth > min_depth.

    Rules whose column is absent are skipped. Columns and spelling are unchanged.
    """
    out = variants.dropDuplicates()
    # Null predicate results drop rows in a filter, so the plain comparisons are
    # exact here and Catalyst can push them below the dedup into the scan.
    if "allele_frequency" in variants.columns:
        out = out.filter(frequency_predicate(min_af))
    if "read_depth" in variants.columns:
        out = out.filter(depth_predicate(min_depth))
    if "clinical_significance" in variants.columns:
        out = out.filter(passes_significance(labels))
    return out


def filter_funnel(
    variants: DataFrame,
    labels=PATHOGENIC_LABELS,
    min_af: float = MIN_ALLELE_FREQUENCY,
    min_depth: int = MIN_READ_DEPTH,
    dataset: str = "genomics_variants",
) -> DataFrame:
    """One row: rows in, rows lost at each filter stage in order, rows out.

    Each distinct row is labelled with the first rule it fails, then one global
    aggregate counts the labels: one shuffle for the dedup, none afterwards.
    """
    distinct = variants.groupBy(*variants.columns).agg(F.count(F.lit(1)).alias("_copies"))
    sig = passes_significance(labels)
    af = passes_frequency(min_af)
    depth = passes_depth(min_depth)
    counts = distinct.agg(
        F.sum("_copies").cast("bigint").alias("rows_in"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("duplicates_removed"),
        F.count_if(~sig).alias("non_pathogenic_removed"),
        F.count_if(sig & ~af).alias("low_confidence_removed"),
        F.count_if(sig & af & ~depth).alias("low_depth_removed"),
        F.count_if(sig & af & depth).alias("rows_out"),
    )
    return counts.select(
        F.lit(dataset).alias("dataset"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.struct(
            F.coalesce(F.col("duplicates_removed"), F.lit(0)).cast("bigint").alias("duplicates_removed"),
            F.col("low_confidence_removed").cast("bigint").alias("low_confidence_removed"),
            F.col("non_pathogenic_removed").cast("bigint").alias("non_pathogenic_removed"),
            F.col("low_depth_removed").cast("bigint").alias("low_depth_removed"),
        ).alias("issues_found"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
    )


def top_genes(variants: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """``(gene, row_count, rank)`` for the ``k`` non-null genes with most rows.

    Ties by gene ascending. Counting is a partial aggregation; the cut to ``k``
    is a distributed top-k, so only ``k`` rows reach the ranking window.
    """
    counts = variants.filter(F.col("gene").isNotNull()).groupBy("gene").agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.col("row_count").desc(), F.col("gene").asc()).limit(k)
    w = Window.orderBy(F.col("row_count").desc(), F.col("gene").asc())
    return top.select("gene", "row_count", F.row_number().over(w).cast("int").alias("rank"))


def frequency_stats(variants: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per non-null gene: count, mean and 25th/75th percentiles of non-null, non-NaN frequencies.

    Exact percentiles interpolate linearly between closest ranks and come from a
    distributed rank selection, so a gene with most of the rows is never
    gathered in one task. With ``approx_accuracy`` they come from a fixed-size
    sketch instead and are values of the data.
    """
    af = nan_to_null(F.col("allele_frequency"))
    rows = variants.filter(F.col("gene").isNotNull()).select("gene", af.alias("af")).filter(F.col("af").isNotNull())
    if approx_accuracy is not None:
        q = F.percentile_approx("af", F.array(F.lit(0.25), F.lit(0.75)), approx_accuracy)
        stats = rows.groupBy("gene").agg(
            F.count(F.lit(1)).alias("variant_count"), F.avg("af").alias("mean_allele_frequency"), q.alias("_q")
        )
        return stats.select(
            "gene", "variant_count", "mean_allele_frequency", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p75")
        )
    stats = rows.groupBy("gene").agg(F.count(F.lit(1)).alias("variant_count"), F.avg("af").alias("mean_allele_frequency"))
    quartiles = exact_quantiles(rows, "gene", "af", [0.25, 0.75], ["p25", "p75"]).drop("n")
    # Both sides hold one row per gene.
    return stats.join(quartiles, "gene").select("gene", "variant_count", "mean_allele_frequency", "p25", "p75")


def hotspots(filtered: DataFrame, k: int = TOP_GENES, approx_accuracy: int | None = None) -> DataFrame:
    """Frequency statistics for the ``k`` genes with most filtered variant rows.

    The top-k gene list has at most ``k`` rows, a proven bound, so it is broadcast
    to the semi-join and only those genes' values are aggregated. A top gene
    without any usable frequency still gets a row, with count 0 and null statistics.
    """
    genes = F.broadcast(top_genes(filtered, k).select("gene"))
    stats = frequency_stats(filtered.join(genes, "gene", "left_semi"), approx_accuracy)
    return genes.join(stats, "gene", "left").select(
        "gene",
        F.coalesce(F.col("variant_count"), F.lit(0)).cast("bigint").alias("variant_count"),
        "mean_allele_frequency",
        "p25",
        "p75",
    )


def pathogenic_carriers(variants: DataFrame) -> DataFrame:
    """Per gene: distinct carrier patients and rows of pathogenic variants."""
    return (
        variants.filter(passes_significance() & F.col("gene").isNotNull())
        .groupBy("gene")
        .agg(F.count_distinct("patient_ref").alias("carrier_count"), F.count(F.lit(1)).alias("row_count"))
    )


def scatter_points(filtered: DataFrame, labels=SCATTER_LABELS) -> DataFrame:
    """``(read_depth, allele_frequency, significance)`` points with title-cased labels."""
    label = normalize_significance(F.col("clinical_significance"))
    af = nan_to_null(F.col("allele_frequency"))
    return (
        filtered.select("read_depth", af.alias("allele_frequency"), label.alias("_label"))
        .filter(F.col("read_depth").isNotNull() & F.col("allele_frequency").isNotNull() & F.col("_label").isin(list(labels)))
        .select("read_depth", "allele_frequency", F.initcap(F.col("_label")).alias("significance"))
    )


def variant_burden(filtered: DataFrame) -> DataFrame:
    """Per patient_ref: variant rows, distinct genes and the sorted gene list.

    Rows are first reduced to (patient, gene) counts, so a patient's list holds
    one entry per gene however many variants it has.
    """
    per_gene = (
        filtered.filter(F.col("patient_ref").isNotNull())
        .groupBy("patient_ref", "gene")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_gene.groupBy("patient_ref").agg(
        F.sum("n").cast("bigint").alias("variant_rows"),
        F.count("gene").cast("bigint").alias("gene_count"),
        F.array_sort(F.collect_list("gene")).alias("genes"),
    )


def pathogenic_patients(variants: DataFrame) -> DataFrame:
    """Distinct patient_ref with any pathogenic variant, as ``patient_id``."""
    return (
        variants.filter(passes_significance() & F.col("patient_ref").isNotNull())
        .select(F.col("patient_ref").alias("patient_id"))
        .distinct()
    )


__all__ = [
    "filter_variants",
    "filter_funnel",
    "frequency_stats",
    "hotspots",
    "pathogenic_carriers",
    "pathogenic_patients",
    "scatter_points",
    "top_genes",
    "variant_burden",
]


def _gene_key(c: str):
    """Gene names match ignoring case and white space around them."""
    return F.upper(strip_ws(F.col(c))).alias("gene")


def gene_carriers(confident: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ``patient_id`` and ``gene_symbol`` of variants in catalogued genes."""
    listed = catalog.select("gene_symbol", _gene_key("gene_symbol"))
    carried = confident.select(F.col("patient_ref").alias("patient_id"), _gene_key("gene")).dropna().distinct()
    return carried.join(listed, "gene").select("patient_id", "gene_symbol").distinct()


def condition_carriers(confident: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per condition of the gene catalog: its ``genes`` and the distinct patients with a variant in any of them.

    ``confident`` holds variants that passed :func:`filter_variants`. Conditions without carriers have 0.
    """
    listed = catalog.select("gene_symbol", F.explode("associated_conditions").alias("condition"))
    carriers = gene_carriers(confident, catalog).join(listed, "gene_symbol").select("condition", "patient_id").distinct()
    counts = carriers.groupBy("condition").agg(F.count(F.lit(1)).alias("carriers"))
    genes = listed.groupBy("condition").agg(F.array_sort(F.collect_set("gene_symbol")).alias("genes"))
    return genes.join(counts, "condition", "left").select("condition", "genes", F.coalesce("carriers", F.lit(0)).alias("carriers"))

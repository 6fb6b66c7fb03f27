"""Which diagnosis chapters are more common among carriers of variants in a gene than among other patients."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fisher_p(both: int, gene_only: int, chapter_only: int, neither: int) -> float:
    """Two-sided p-value of Fisher's exact test: all tables with these margins that are at most as likely as this one."""
    carriers, with_chapter, n = both + gene_only, both + chapter_only, both + gene_only + chapter_only + neither
    low, high = max(0, carriers + with_chapter - n), min(carriers, with_chapter)
    x = np.arange(low, high, dtype=float)
    # Each table's likelihood follows from the one before it.
    steps = np.log(carriers - x) + np.log(with_chapter - x) - np.log(x + 1) - np.log(n - carriers - with_chapter + x + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(logs - logs.max())
    return float(min(1.0, weights[weights <= weights[both - low] * (1 + 1e-7)].sum() / weights.sum()))


def gene_chapter_associations(population: DataFrame, carriers: DataFrame, chapters: DataFrame) -> DataFrame:
    """Fourfold counts, odds ratio and significance for each gene with a carrier and each chapter with a patient.

    ``population`` has distinct ``patient_id``, ``carriers`` distinct ``patient_id``
    and ``gene_symbol``, ``chapters`` distinct ``patient_id`` and ``chapter_name``.
    ``q_value`` is adjusted for the number of comparisons (Benjamini and Hochberg).
    Genes and chapters are few, however many patients there are.
    """
    carriers = carriers.join(population, "patient_id", "left_semi")
    chapters = chapters.join(population, "patient_id", "left_semi")
    shared = carriers.join(chapters, "patient_id").groupBy("gene_symbol", "chapter_name").agg(F.count(F.lit(1)).alias("both"))
    genes = carriers.groupBy("gene_symbol").agg(F.count(F.lit(1)).alias("g"))
    names = chapters.groupBy("chapter_name").agg(F.count(F.lit(1)).alias("c"))
    # Every gene with every chapter: the list of chapters goes along with each gene.
    listed = names.agg(F.collect_list(F.struct("chapter_name", "c")).alias("all")).scalar()
    pairs = genes.withColumn("all", listed).select("gene_symbol", "g", F.inline("all")).join(shared, ["gene_symbol", "chapter_name"], "left")
    both = F.coalesce("both", F.lit(0))
    n = population.agg(F.count(F.lit(1))).scalar()
    counts = pairs.select(
        "gene_symbol", "chapter_name", both.alias("both"), (F.col("g") - both).alias("gene_only"), (F.col("c") - both).alias("chapter_only"),
        (n - F.col("g") - F.col("c") + both).alias("neither"),
    )

    @F.pandas_udf("double")
    def p_value(both: pd.Series, gene_only: pd.Series, chapter_only: pd.Series, neither: pd.Series) -> pd.Series:
        return pd.Series([fisher_p(*map(int, row)) for row in zip(both, gene_only, chapter_only, neither)], dtype=float)

    divisor = F.col("gene_only").cast("double") * F.col("chapter_only")
    tested = counts.withColumn("odds_ratio", F.when(divisor > 0, F.col("both").cast("double") * F.col("neither") / divisor))
    tested = tested.withColumn("p_value", p_value("both", "gene_only", "chapter_only", "neither"))
    # A few hundred rows: all comparisons are ranked together.
    up = Window.orderBy("p_value")
    scaled = tested.withColumn("_q", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy()) / F.count(F.lit(1)).over(up))
    smallest = F.least(F.lit(1.0), F.min("_q").over(Window.orderBy(F.desc("p_value"))))
    return scaled.withColumn("q_value", smallest).drop("_q")

"""Exact quantiles with linear interpolation, computed without gathering a group in one task.

``percentile``/``median`` merge each group's value counts in a single task, so
one group holding a third of the rows would hold a third of the distinct
values there. Here the work is a distributed rank selection:

1. count each distinct (group, value) pair (partial aggregation);
2. range-partition those pairs by (group, value), so a large group spans many
   partitions, and checkpoint them so every later step sees the same partitions;
3. per (partition, group): rows and running counts inside the partition;
4. per group: each partition's offset, a running sum over at most one row per
   partition;
5. each distinct value knows its global rank interval; the values at the two
   ranks around (n - 1) * p are kept and interpolated.

No step holds more than one partition's rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.context import checkpoint_dir


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities,
    names,
    partitions: int | None = None,
) -> DataFrame:
    """Per ``group``: ``n`` (non-null values) and one column per probability, interpolated.

    Null values are ignored; groups with no value are absent. ``names`` gives
    the output column of each probability.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    vals = df.select(F.col(group).alias("g"), F.col(value).alias("v")).filter(F.col("v").isNotNull())
    distinct = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        distinct.repartitionByRange(n_parts, "g", "v")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("pid", "g").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumn("local_end", F.sum("c").over(local))
    per_part = ranged.groupBy("pid", "g").agg(F.sum("c").alias("pc"))
    before = Window.partitionBy("g").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("g")
    offsets = per_part.select(
        "pid",
        "g",
        F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("offset"),
        F.sum("pc").over(whole).alias("n"),
    )
    ranked = with_local.join(offsets, ["pid", "g"]).select(
        "g",
        "v",
        "n",
        (F.col("offset") + F.col("local_end") - F.col("c")).alias("first_rank"),
        (F.col("offset") + F.col("local_end") - 1).alias("last_rank"),
    )
    positions = [(F.col("n") - 1) * F.lit(float(p)) for p in probabilities]
    lows = [F.floor(pos) for pos in positions]
    highs = [F.ceil(pos) for pos in positions]

    def covers(rank):
        return (F.col("first_rank") <= rank) & (rank <= F.col("last_rank"))

    wanted = None
    picks = []
    for i, (lo, hi) in enumerate(zip(lows, highs)):
        picks.append(F.max(F.when(covers(lo), F.col("v"))).alias(f"lo{i}"))
        picks.append(F.max(F.when(covers(hi), F.col("v"))).alias(f"hi{i}"))
        cond = covers(lo) | covers(hi)
        wanted = cond if wanted is None else wanted | cond
    # At most two distinct values per probability survive the filter for each group.
    chosen = ranked.filter(wanted).groupBy("g").agg(F.max("n").alias("n"), *picks)
    outs = []
    for i, (pos, name) in enumerate(zip(positions, names)):
        frac = pos - F.floor(pos)
        outs.append((F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * frac).alias(name))
    return chosen.select(F.col("g").alias(group), F.col("n").cast("bigint").alias("n"), *outs)

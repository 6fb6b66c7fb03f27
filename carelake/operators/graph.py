"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.context import run_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's shared folder and read it back, so that later steps don't compute it again."""
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point every node and its neighbours at the smallest of them; ``links`` has each row once, larger node ``a`` first."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(smallest, "a")
    return near.select("a", F.col("least").alias("b")).unionAll(near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connect(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links`` but the smallest of each component.

    ``links`` has two columns of one type; self-links and nulls are ignored.
    Alternates two ways of pointing nodes at smaller ones until nothing changes,
    which takes about as many rounds as the logarithm of the longest path, and
    never more rows than links. Each round is stored, so a lost executor costs
    one round.
    """
    a, b = links.columns
    links = links.dropna().select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    before = None
    while True:
        links = stored(links.distinct(), name)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = _to_smallest(_to_smallest_around(links).distinct())

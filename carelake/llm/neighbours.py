"""Nearest vectors by inner product, with a forest of hash-prefix trees per shard.

A tree is a sorted array of 64-bit strings, one random hyperplane per bit.
Descending for a query finds the entries with the longest common prefix; going
up one bit in all trees at once widens the matches, until enough candidates are
met. Their inner products are then computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEPTH = 64
#: Rows that one task indexes, and queries that it answers, at most about.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 8_192


class HashForest:
    """``trees`` sorted arrays over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        # One more coordinate gives all rows the same length, so that the largest inner product is the smallest angle.
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))])
        self.planes = np.random.default_rng(seed).standard_normal((trees, lifted.shape[1], DEPTH))
        self.trees = []
        for planes in self.planes:
            hashes = self._strings(lifted, planes)
            order = np.argsort(hashes, kind="stable")
            self.trees.append((hashes[order], order))

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def _ranges(self, tree: int, hashes: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries stand that share the first ``depth`` bits with each hash."""
        rest = np.where(depth == 0, np.uint64(2**64 - 1), (np.uint64(1) << (np.uint64(DEPTH) - np.maximum(depth, 1).astype(np.uint64))) - np.uint64(1))
        array = self.trees[tree][0]
        return np.searchsorted(array, hashes & ~rest, "left"), np.searchsorted(array, hashes | rest, "right")

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """Rows met by each query at the greatest depth at which all trees together give ``enough``."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        hashes = [self._strings(lifted, planes) for planes in self.planes]
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), DEPTH)
        while (low < high).any():  # the count only falls with depth
            middle = (low + high + 1) // 2
            met = sum(np.subtract(*self._ranges(t, h, middle)[::-1]) for t, h in enumerate(hashes))
            low, high = np.where(met >= enough, middle, low), np.where(met >= enough, high, middle - 1)
        spans = [self._ranges(t, h, low) for t, h in enumerate(hashes)]
        seen = np.zeros(len(self.vectors), bool)
        out = []
        for q in range(len(queries)):
            for (_, order), (begin, end) in zip(self.trees, spans, strict=True):
                seen[order[begin[q] : end[q]]] = True
            out.append(np.flatnonzero(seen))
            seen[out[-1]] = False
        return out


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _distinct(vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each different vector once, with the ``most`` smallest ids that have it."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    order = np.lexsort([ids, np.unique(rows, return_inverse=True)[1]])
    first = np.concatenate([[True], rows[order][1:] != rows[order][:-1]])
    groups = np.split(ids[order], np.flatnonzero(first)[1:])
    return vectors[order[first]], [g[:most] for g in groups]


def _best(query: np.ndarray, own: int, rows: np.ndarray, vectors: np.ndarray, ids: list[np.ndarray], k: int) -> list[tuple[float, int]]:
    scores = vectors[rows] @ query
    if len(scores) > k + 1:  # the best k + 1 vectors hold k ids besides the query's own
        least = np.partition(scores, -k - 1)[-k - 1]
        rows = rows[scores >= least - 1e-9 * max(1.0, abs(least))]
    exact = (vectors[rows] * query).sum(axis=1)
    return sorted((-float(s), int(i)) for s, r in zip(exact, rows, strict=True) for i in ids[r] if i != own)[:k]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 16, breadth: float = 1.25, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``. The score is the inner product in
    double precision; ties go to the smaller id, and a row isn't its own
    neighbour. Vectors that are null, empty, all zero or hold a null or a
    non-finite number take no part, and only vectors of one length are compared.

    Every vector is indexed, in shards of about ``SHARD_ROWS``, and each block of
    queries meets each shard. ``breadth`` is the number of matches that the trees
    of a shard give before candidates are compared, as a multiple of its rows:
    higher finds more. Copies of one vector count once per shard.
    """

    def usable(table: DataFrame) -> DataFrame:
        number = F.col("vector")
        bad = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (
            table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & ~bad & F.exists(number, lambda x: x != 0))
            .withColumn("size", F.size("vector"))
        )

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            size = right["size"][0].as_py()
            asked, numbers = _matrix(left["vector"], size), left["id"].to_numpy()
            rows, ids = _distinct(_matrix(right["vector"], size), right["id"].to_numpy(), k + 1)
            forest = HashForest(rows, trees)
            enough = max(4 * k * trees, int(breadth * len(rows)))
            for query, own, near in zip(asked, numbers, forest.candidates(asked, enough), strict=True):
                found += [(own, i, -s) for s, i in _best(query, own, near, rows, ids, k)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    spread = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    keys = ["size", "block", "shard"]
    near = spread.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

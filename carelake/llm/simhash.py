"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are cut into parts and joined by the general pigeonhole principle:
with m parts and thresholds that add up to ``distance - m + 1``, two fingerprints
within ``distance`` bits are within the threshold in at least one part. Bits that
go together share a part, and dynamic programming gives each part the threshold
that keeps probes and expected candidates fewest. Every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import texts
from carelake.llm.components import connect, stored

BITS = 64


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of each text's shingles, and the shingle index at which each text begins."""
    starts, ends, borders = texts.find_words(data, offsets, texts.NOT_SPACE)
    inside = texts.NOT_SPACE[data]
    spaced = np.where(inside, data, np.uint8(0x20))
    kept = np.append(inside, True)
    kept[ends] = True  # one space after each word
    kept = kept[:-1]
    place = np.concatenate([[0], np.cumsum(kept)])
    joined = spaced[kept].tobytes()
    words = np.diff(borders)
    shingles = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    begins = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(begins[-1]) + np.repeat(borders[:-1] - begins[:-1], shingles)
    last = first + np.repeat(np.minimum(words, size), shingles) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(place[starts[first]].tolist(), place[ends[last]].tolist(), strict=True)
    return np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(first)), begins


def _majorities(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per text, the bits that are set in over half of its hashes."""
    sizes = np.diff(begins)
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        # A byte counts to 255: add up runs of so many hashes bytewise, eight counters to a word, and then the runs.
        runs = -(-sizes[full] // 255)
        run_begin = np.cumsum(runs) - runs
        at = np.repeat(begins[:-1][full] - 255 * run_begin, runs) + 255 * np.arange(runs.sum())
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        counts = np.add.reduceat(bits, at, axis=0).view(np.uint8).reshape(-1, BITS)
        counts = np.add.reduceat(counts, run_begin, axis=0, dtype=np.int64)
        out[full] = np.packbits(counts * 2 > sizes[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(documents: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Add each text's 64-bit SimHash as the long ``fingerprint``.

    Its features are the XXH64 hashes of all runs of ``shingle`` words, repeats
    included; a shorter text is one run. A-Z are lower-cased, words end at white
    space. A text without words, or a null one, has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [_majorities(*_shingle_hashes(texts.LOWER[data], offsets, shingle)) for data, offsets in texts.slices(batch)]
            yield pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))

    return documents.withColumn("fingerprint", simhash(text))


def _bit_groups(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each begun with a free bit and filled with those that correlate most with it."""
    share = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = (BITS * (k + 1)) // parts - (BITS * k) // parts
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))))
        groups.append(group)
    return groups


def _plan(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, chosen for the fewest probes and expected candidates.

    ``together`` counts how many of the ``n`` fingerprints have both of two bits.
    A threshold of -1 leaves a part out.
    """
    share = together.diagonal() / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}  # by the sum of thresholds + 1
        for group in _bit_groups(together, n, parts):
            within, probes, costs = np.ones(1), 0, [0.0]
            for bit in group:
                within = np.convolve(within, [1 - differ[bit], differ[bit]])
            for t in range(distance + 1):
                probes += sum(1 for _ in combinations(group, t)) if t < 4 else np.inf
                costs.append(n * probes + float(n) ** 2 * within[: t + 1].sum() / 8)  # a candidate costs less than a probe
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for done, (cost, chosen) in plans.items():
                for t, more in enumerate(costs[: distance + 2 - done]):
                    if cost + more < step.get(done + t, (np.inf,))[0]:
                        step[done + t] = cost + more, [*chosen, (group, t - 1)]
            plans = step
        best = min(best, plans.get(distance + 1, best), key=lambda plan: plan[0])
    return [(group, t) for group, t in best[1] if t >= 0]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _near(value: Column, part: int, flips: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(flip).alias("value")))


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs of rows of ``prints`` (``fingerprint``, distinct, and ``id``) at ``distance`` bits or fewer: ``id``, ``other``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            together += (bits.T @ bits).astype(np.int64)
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1)), pa.array([*together.ravel().tolist(), n])], ["cell", "n"])

    cells = dict(prints.select("fingerprint").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect())
    n = cells.pop(BITS * BITS, 0)
    together = np.array([cells.get(k, 0) for k in range(BITS * BITS)]).reshape(BITS, BITS)

    own, probes = [], []
    for k, (group, threshold) in enumerate(_plan(together, n, distance)):
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
        flips = [_signed(sum(1 << b for b in some)) for t in range(threshold + 1) for some in combinations(group, t)]
        own.append(F.struct(F.lit(k).alias("part"), value.alias("value")))
        probes.append(_near(value, k, flips))
    index = prints.select(F.col("fingerprint").alias("print"), F.col("id").alias("other"), F.inline(F.array(*own)))
    probe = prints.select("fingerprint", "id", F.inline(F.concat(*probes)))
    close = (F.col("id") < F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("print"))) <= distance)
    return probe.join(index, ["part", "value"]).where(close).select("id", "other")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Per document, its ``fingerprint`` and ``component_id``: the smallest id it is linked to, its own included.

    Two documents are linked if their fingerprints differ in ``distance`` bits or
    fewer; groups are the connected components. Copies of one fingerprint count
    once until the end, however many there are. Texts without words share the
    fingerprint 0. Rows without an id are left out, and ids that repeat keep
    their rows.
    """
    prints = stored(fingerprints(documents.where(F.col(id).isNotNull()), shingle, text).select(F.col(id).alias("id"), "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_fingerprints")
    groups = connect(close_fingerprints(distinct, distance), "near_duplicates")
    of_print = distinct.join(groups, distinct.id == groups.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_print, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")

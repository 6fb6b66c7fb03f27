"""Find passages of a benchmark in documents with an FM-index per slice of text.

The benchmark is cut into windows of consecutive words. A document word that no
window holds can't be part of a match, so each slice of documents is reduced to
its runs of benchmark words. An FM-index over these runs finds every window by
backward search, all windows at once, and sampled suffix positions tell where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import texts

#: Benchmark words searched for at once; a larger benchmark is searched in several blocks.
BLOCK_WORDS = 1_000_000
#: Every so many text positions, the index stores the position itself.
SAMPLE_EVERY = 8
FOUND = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>"


class WaveletMatrix:
    """Counts of any symbol before any position, one bit vector per bit of a symbol."""

    def __init__(self, codes: np.ndarray):
        self.bits = max(1, int(codes.max(initial=0)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (codes >> bit) & 1 == 1
            before = np.zeros(len(codes) + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code stands before its position."""
        begin = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (codes >> bit) & 1 == 1
            at = np.where(one, zeros + before[at], at - before[at])
            begin = np.where(one, zeros + before[begin], begin - before[begin])
        return at - begin

    def symbol(self, at: np.ndarray) -> np.ndarray:
        codes = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = before[at + 1] > before[at]
            codes |= one.astype(np.int64) << bit
            at = np.where(one, zeros + before[at], at - before[at])
        return codes


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length compared. The last code must be the only 0."""
    rank, width = codes.astype(np.int64), 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-width] = rank[width:]
        key = rank * (int(rank.max()) + 1) + follow
        order = np.argsort(key, kind="stable")
        step = np.diff(key[order]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(step)])
        width *= 2
        if step.all() or width >= len(codes):
            return order


class FMIndex:
    """Backward search over a sequence of symbols from 1 up."""

    def __init__(self, codes: np.ndarray):
        codes = np.append(codes, 0)
        order = suffix_order(codes)
        self.last = WaveletMatrix(codes[order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.sampled = order % SAMPLE_EVERY == 0
        self.samples = order[self.sampled]
        self.nth_sample = np.cumsum(self.sampled) - 1

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.sampled), np.int64)
        for codes in patterns.T[::-1]:
            known = codes < len(self.first) - 1
            codes = np.where(known, codes, 0)
            low = self.first[codes] + self.last.rank(codes, low)
            high = np.where(known, self.first[codes] + self.last.rank(codes, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix: step back through the text to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(todo := np.flatnonzero(~self.sampled[rows])):
            codes = self.last.symbol(rows[todo])
            rows[todo] = self.first[codes] + self.last.rank(codes, rows[todo])
            steps[todo] += 1
        return self.samples[self.nth_sample[rows]] + steps


class Phrases:
    """The distinct windows of a block of benchmark items, and the items of each."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        by_words: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            data = texts.LOWER[np.frombuffer(text.encode(), np.uint8)]
            starts, ends, _ = texts.find_words(data, np.array([0, len(data)]), texts.LETTERS)
            words = texts.word_hashes(data, starts, ends)
            for k in range(max(1, len(words) - window + 1) if len(words) else 0):
                by_words[words[k : k + window].tobytes()].add(item)
        self.items = [sorted(x - {None}) for x in by_words.values()]
        rows = [np.frombuffer(x, np.uint64) for x in by_words]
        self.words = np.unique(np.concatenate(rows)) if rows else np.empty(0, np.uint64)
        #: By length in words: the numbers of the phrases, and their words as codes from 2 up (1 divides runs).
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in sorted({len(r) for r in rows}):
            those = [k for k, r in enumerate(rows) if len(r) == n]
            self.by_length[n] = np.array(those), np.searchsorted(self.words, np.stack([rows[k] for k in those])) + 2
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.words & np.uint64(0xFFFF)] = True

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Each word's code, 0 for words that no phrase has."""
        out = np.zeros(len(words), np.int64)
        likely = np.flatnonzero(self.maybe[words & np.uint64(0xFFFF)])
        if len(likely):
            at = np.minimum(np.searchsorted(self.words, words[likely]), len(self.words) - 1)
            out[likely] = np.where(self.words[at] == words[likely], at + 2, 0)
        return out

    def find(self, words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence within a text: first word, word after the last, and number of the phrase."""
        nothing = np.empty(0, np.int64)
        if not self.by_length:
            return nothing, nothing, nothing
        codes = self.codes(words)
        starts, ends = texts.find_runs(codes > 0, borders)
        long = ends - starts >= min(self.by_length)
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return nothing, nothing, nothing
        sizes = ends - starts + 1  # and a divider after each run
        begins = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(starts - begins, sizes)
        text = np.append(codes, 1)[places]
        text[begins + sizes - 1] = 1
        index = FMIndex(text)
        found = []
        for length, (numbers, patterns) in self.by_length.items():
            low, high = index.search(patterns)
            counts = high - low
            rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
            first = places[index.locate(rows)]
            found.append((first, first + length, np.repeat(numbers, counts)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(text: pa.Array, before: pa.Array | None, phrases: Phrases) -> pa.Array:
    rows, row = [], 0
    earlier = before.to_pylist() if before is not None else None
    for raw, offsets in texts.slices(text):
        data = texts.LOWER[raw]
        starts, ends, borders = texts.find_words(data, offsets, texts.LETTERS)
        first, after, phrase = phrases.find(texts.word_hashes(data, starts, ends), borders)
        items = defaultdict(set)
        for doc, k in np.unique(np.stack([np.searchsorted(borders, first, side="right") - 1, phrase]), axis=1).T.tolist():
            items[doc].update(phrases.items[k])
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, after, -1)
        hit = np.cumsum(change)[:-1] > 0
        if earlier is not None:
            for doc in range(len(offsets) - 1):
                for span in earlier[row + doc]["spans"]:
                    a, b = np.searchsorted(starts, [span["start"] + offsets[doc], span["end"] + offsets[doc]])
                    hit[a:b] = True
                items[doc].update(earlier[row + doc]["items"])
        total = np.concatenate([[0], np.cumsum(hit)])
        run_start, run_end = texts.find_runs(hit, borders)
        of_doc = np.searchsorted(run_start, borders)
        for doc in range(len(offsets) - 1):
            a, b = of_doc[doc], of_doc[doc + 1]
            spans = [{"start": int(starts[s] - offsets[doc]), "end": int(ends[e - 1] - offsets[doc])} for s, e in zip(run_start[a:b], run_end[a:b], strict=True)]
            n_hit = int(total[borders[doc + 1]] - total[borders[doc]])
            rows.append({"n_words": int(borders[doc + 1] - borders[doc]), "n_hit": n_hit, "items": sorted(items.get(doc, ())), "spans": spans})
        row += len(offsets) - 1
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if not row[1]:
            continue
        block.append((row[0], row[1]))
        size += len(row[1]) // 4
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _searcher(spark: SparkSession, block: list[tuple[str | None, str]], window: int) -> Callable[..., Column]:
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrases = Phrases(shared.value, window)
        for batch in batches:
            yield _search(batch, None, phrases)

    return search


def _further_searcher(spark: SparkSession, block: list[tuple[str | None, str]], window: int) -> Callable[..., Column]:
    """Adds the hits of another block to those found before."""
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        phrases = Phrases(shared.value, window)
        for batch, before in batches:
            yield _search(batch, before, phrases)

    return search


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id") -> DataFrame:
    """Add to each document which of its words lie in a passage of the benchmark.

    A passage is ``window`` consecutive words of an item, or a shorter item as a
    whole. Words are runs of letters and digits, A-Z lower-cased. Adds the struct
    ``found``: ``n_words``, ``n_hit``, ``items`` (ids as text, sorted) and
    ``spans``, the merged byte ranges from the first to the last word of each
    run of hit words. Null and empty texts have no words. Passages of items without
    an id are found, but not listed in ``items``; items that share an id count as one.

    The benchmark is read block by block, so its size is bounded by neither the
    Spark driver's memory nor one search; each block is one more pass over a
    batch of documents, without a shuffle.
    """
    out = documents.drop("found")
    for k, block in enumerate(_blocks(benchmark, item, text)):
        if not k:
            out = out.withColumn("found", _searcher(documents.sparkSession, block, window)(text))
        elif block:
            out = out.withColumn("found", _further_searcher(documents.sparkSession, block, window)(text, "found"))
    return out


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """``text`` without the byte ranges in ``spans``, which are in order and don't overlap."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    data, n = text.cast("binary"), F.size(spans)

    def kept(after: Column) -> Column:
        """What stands between one range and the next, or the end of the text."""
        begin = F.when(after > 0, F.get(spans, after - 1)["end"]).otherwise(0)
        end = F.when(after < n, F.get(spans, after)["start"]).otherwise(F.octet_length(text))
        return F.substring(data, (begin + 1).cast("int"), (end - begin).cast("int")).cast("string")

    return F.when(n > 0, F.array_join(F.transform(F.sequence(F.lit(0), n), kept), "")).otherwise(text)


def items_digest(items: Column) -> Column:
    """SHA-256 of the comma-joined ids."""
    return F.sha2(F.concat_ws(",", items), 256)

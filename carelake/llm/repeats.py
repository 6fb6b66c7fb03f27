"""Find every stretch of text that stands in a corpus more than once.

A window is a fixed number of neighbouring units, bytes or words. Comparing all
windows of a corpus would shuffle several times its size, so windows are first
gathered into runs: each takes the smallest hash of the short grams in it as its
key, and neighbours with one key form a run. Equal windows have equal keys. Runs
that are equal as a whole repeat throughout; only where runs share a key but
differ, at the edges of a repeat, is more compared. Long runs are first cut into
parts by their distance from the key's gram. A part whose middle, which all its
windows share, stands nowhere else has no repeats, and equal parts repeat
throughout. That leaves few single windows to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm import texts
from carelake.llm.components import put_aside, put_back, stored

RUNS = "array<struct<key:bigint,whole:bigint,start:int,n:int,inner:boolean>>"


def _byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return texts.byte_sums(data), offsets


def _word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, borders = texts.find_words(data, offsets, texts.NOT_SPACE)
    return texts.prefix_sums(texts.word_hashes(data, starts, ends)), borders


#: How to cut texts into units, the units of a gram, and the windows of a part (none: runs are too short for parts).
UNITS: dict[str, tuple[Callable, int, int | None]] = {"byte": (_byte_units, 32, 24), "word": (_word_units, 4, None)}


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values."""
    wide = 1
    while wide * 2 <= size:
        values, wide = np.minimum(values[:-wide], values[wide:]), wide * 2
    rest = size - wide
    return np.minimum(values[: len(values) - rest], values[rest:])


def _runs(sums: np.ndarray, borders: np.ndarray, window: int, gram: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Key, hash of the whole, start, number of windows and ``inner`` of each run, and the run at which each text begins.

    ``inner`` says that a window may repeat within the run.
    """
    n, wide = len(sums) - 1, window - gram + 1
    if n < window:
        return [np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool)], np.zeros(len(borders), np.int64)
    grams = texts.gram_hashes(sums, gram)
    least = _sliding_least(grams, wide)
    valid = np.zeros(len(least) + 1, np.int64)
    np.add.at(valid, np.minimum(borders[:-1], len(least)), 1)
    ends = np.maximum(borders[1:] - window + 1, borders[:-1])
    np.add.at(valid, np.minimum(ends, len(least)), -1)
    valid = np.cumsum(valid)[:-1] > 0
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    inside = borders[(borders > 0) & (borders < len(least))]
    change[inside] = True
    begin = np.flatnonzero(change)
    size = np.diff(np.append(begin, len(least)))
    run = np.cumsum(change) - 1
    # The key's first gram that starts a window of the run, and its last that ends one: two places if the run repeats itself.
    first, last = np.full(len(begin), n), np.full(len(begin), -1)
    starts_one = np.flatnonzero(grams[: len(least)] == least)
    np.minimum.at(first, run[starts_one], starts_one)
    ends_one = np.flatnonzero(grams[wide - 1 :] == least)
    np.maximum.at(last, run[ends_one], ends_one + wide - 1)
    inner = (size > wide) | ((first < n) & (last >= 0) & (first != last))
    kept = valid[begin]
    begin, size, inner = begin[kept], size[kept], inner[kept]
    return [least[begin], texts.span_hashes(sums, begin, begin + size - 1 + window), begin, size, inner], np.searchsorted(begin, borders)


def _find_runs(window: int, unit: str) -> Callable[[Column], Column]:
    cut, gram = UNITS[unit][0], min(UNITS[unit][1], window)

    @F.arrow_udf(RUNS)
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for data, offsets in texts.slices(batch):
                sums, borders = cut(data, offsets)
                (key, whole, start, n, inner), of_text = _runs(sums, borders, window, gram)
                start = start - np.repeat(borders[:-1], np.diff(of_text))
                columns = [key.view(np.int64), whole.view(np.int64), start.astype(np.int32), n.astype(np.int32), inner]
                found = pa.StructArray.from_arrays(list(map(pa.array, columns)), ["key", "whole", "start", "n", "inner"])
                parts.append(pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), found))
            yield pa.concat_arrays(parts)

    return runs


def _each_run(unit: str, names: list[str], find: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[list[np.ndarray], np.ndarray]]) -> Callable[[Column, Column], Column]:
    """A function of a text and its runs: what ``find`` gives for the windows of these runs, and ``start``.

    ``find`` takes the sums of the units, the place of each window and the number
    of its run. It returns the columns ``names``, and the window that each row begins at.
    """
    cut = UNITS[unit][0]

    @F.arrow_udf(f"array<struct<{','.join(f'{name}:bigint' for name in names)},start:int>>")
    def rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, runs in batches:
            parts, row = [], 0
            for data, offsets in texts.slices(batch):
                sums, borders = cut(data, offsets)
                own = runs.slice(row, len(offsets) - 1)
                row += len(offsets) - 1
                counts = np.diff(own.offsets.to_numpy())
                flat = own.flatten()
                begin, n = (flat.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
                total = np.concatenate([[0], np.cumsum(n)])
                text_of_run = np.repeat(borders[:-1], counts)
                at = np.arange(total[-1]) + np.repeat(begin - total[:-1] + text_of_run, n)
                columns, first = find(sums, at, np.repeat(np.arange(len(n)), n))
                start = at[first] - np.repeat(text_of_run, n)[first]
                found = pa.StructArray.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(start.astype(np.int32))], [*names, "start"])
                of_text = np.searchsorted(first, total[np.concatenate([[0], np.cumsum(counts)])])
                parts.append(pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), found))
            yield pa.concat_arrays(parts)

    return rows


def _find_windows(window: int, unit: str) -> Callable[[Column, Column], Column]:
    """Hash and start of every window of the given runs of a text."""

    def find(sums: np.ndarray, at: np.ndarray, _: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        return [texts.span_hashes(sums, at, at + window)], np.arange(len(at))

    return _each_run(unit, ["hash"], find)


def _find_parts(window: int, unit: str) -> Callable[[Column, Column], Column]:
    """The given runs of a text in parts: ``key``, the hash of what all windows at such a place share, ``whole``, ``n`` and ``start``.

    A window's place is its distance from the first of the least grams in it, so
    equal windows have equal places, and parts with the same key.
    """
    gram = min(UNITS[unit][1], window)
    wide = window - gram + 1
    step = min(UNITS[unit][2], wide)
    low = np.uint64(2**32 - 1)

    def find(sums: np.ndarray, at: np.ndarray, run: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        if not len(at):
            return [at, at, at], at
        places = np.arange(len(sums) - gram, dtype=np.uint64)
        # The upper half of each hash with its place below it: the least of them is the first of equal ones.
        order = texts.gram_hashes(sums, gram) & ~low | places
        anchor = (_sliding_least(order, wide)[at] & low).astype(np.int64)
        last = anchor - (anchor - at) // step * step  # where the last window of such a part starts
        change = np.ones(len(at), bool)
        change[1:] = (last[1:] != last[:-1]) | (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])
        first = np.flatnonzero(change)
        n = np.diff(np.append(first, len(at)))
        begin, last = at[first], last[first]
        key = texts.span_hashes(sums, last, last - step + 1 + window)
        whole = texts.span_hashes(sums, begin, begin + n - 1 + window)
        return [key, whole, n], first

    return _each_run(unit, ["key", "whole", "n"], find)


def _compared(runs: DataFrame, keep_first: bool, inner: Column) -> DataFrame:
    """Runs (or parts) with repeats: ``full`` if all their windows repeat, ``look`` if single ones have to be compared.

    One of each set of equal runs stands for all when single windows are compared.
    """
    same, shared = Window.partitionBy("key", "whole"), Window.partitionBy("key")
    place = F.struct("doc", "start")
    runs = runs.repartition("key").withColumns({"copies": F.count("*").over(same), "first": F.min(place).over(same) == place})
    runs = runs.withColumn("differ", F.min("whole").over(shared) != F.max("whole").over(shared))
    full = ~F.col("first") if keep_first else F.col("copies") > 1
    return runs.where((F.col("copies") > 1) | F.col("differ") | inner).select("doc", "start", "n", full.alias("full"), ((F.col("differ") | inner) & F.col("first")).alias("look"))


def _by_text(runs: DataFrame, name: str) -> DataFrame:
    return runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias(name))


def with_repeats(documents: DataFrame, window: int, unit: str, keep_first: bool, text: str, id: str) -> DataFrame:
    """Add ``doc`` and ``repeats``: where windows start that stand elsewhere too, as runs of ``start`` and ``n``, or null.

    With ``keep_first``, a window that stands nowhere earlier (in a smaller id, or
    further up in the same text) isn't one of them.
    """
    # The hash may be null, as in stored tables: a cast between the two kinds would keep joins from sharing a shuffle of the texts.
    source = documents.withColumn("doc", F.struct(F.col(id).alias("id"), F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("text")))
    runs = source.select("doc", F.inline(_find_runs(window, unit)(F.col(text))))
    runs = stored(_compared(runs, keep_first, F.col("inner")), "repeat_runs")
    found = runs.where("full").select("doc", "start", "n")

    look = stored(_by_text(runs.where("look"), "runs"), "repeat_edges")
    if UNITS[unit][2]:
        # In one query with the windows below, so that the texts are shuffled once for both.
        near = source.select("doc", text).join(look, "doc")
        parts = near.select("doc", F.inline(_find_parts(window, unit)(F.col(text), F.col("runs")))).withColumn("n", F.col("n").cast("int"))
        parts = _compared(parts, keep_first, F.lit(False))
        found = found.unionAll(parts.where("full").select("doc", "start", "n"))
        look = _by_text(parts.where("look"), "runs")
    near = source.select("doc", text).join(look, "doc")
    windows = near.select("doc", F.inline(_find_windows(window, unit)(F.col(text), F.col("runs"))))
    alike, place = Window.partitionBy("hash"), F.struct("doc", "start")
    repeated = F.min(place).over(alike) != place if keep_first else F.count("*").over(alike) > 1
    single = windows.withColumn("repeated", repeated).where("repeated").select("doc", "start", F.lit(1).alias("n"))
    found = stored(_by_text(found.unionAll(single), "repeats"), "repeats")
    return source.drop("repeats").join(found, "doc", "left")


def _covered(runs: pa.Array, borders: np.ndarray, window: int) -> np.ndarray:
    """Whether each unit lies in one of the repeated windows of its text."""
    change = np.zeros(borders[-1] + 1, np.int64)
    flat = runs.flatten()
    start = flat.field("start").to_numpy() + np.repeat(borders[:-1], np.diff(runs.offsets.to_numpy()))
    np.add.at(change, start, 1)
    np.add.at(change, start + flat.field("n").to_numpy() - 1 + window, -1)
    return np.cumsum(change)[:-1] > 0


def _cut(found: DataFrame, column: str, schema: str, text: str, one: Callable[[np.ndarray, np.ndarray, pa.Array], list[dict]]) -> DataFrame:
    @F.arrow_udf(schema)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, runs in batches:
            rows: list[dict] = []
            for data, offsets in texts.slices(batch):
                rows += one(data, offsets, runs.slice(len(rows), len(offsets) - 1))
            yield pa.array(rows, pa.struct([(f, pa.binary() if f == "kept" else pa.int64()) for f in fields]))

    fields = [f.split()[0] for f in schema.split(", ")]
    none = F.array().cast("array<struct<start:int,n:int>>")
    return found.withColumn(column, cut(F.col(text), F.coalesce("repeats", none))).drop("repeats", "doc")


def cut_repeated_bytes(documents: DataFrame, window: int = 400, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Cut out each byte that lies in a string of ``window`` bytes which also starts anywhere else.

    Adds the struct ``cut``: ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the remaining bytes, which may begin or end
    within a character. Strings are judged on the input and never cross texts. A
    null text counts as empty. Exact copies of a row, its id included, count as
    one text each.
    """

    def one(data: np.ndarray, offsets: np.ndarray, runs: pa.Array) -> list[dict]:
        gone = _covered(runs, offsets, window)
        spans = np.searchsorted(texts.find_runs(gone, offsets)[0], offsets)
        rows = []
        for a, b, n in zip(offsets[:-1], offsets[1:], np.diff(spans), strict=True):
            kept = data[a:b][~gone[a:b]]
            rows.append({"n_bytes": int(b - a), "n_removed": int(b - a) - len(kept), "n_spans": int(n), "kept": kept.tobytes()})
        return rows

    found = with_repeats(put_aside(documents, "doc", "repeats"), window, "byte", False, text, id)
    return put_back(_cut(found, "cut", "n_bytes long, n_removed long, n_spans long, kept binary", text, one), "doc", "repeats")


def cut_repeated_words(documents: DataFrame, window: int = 20, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Cut out each word that lies in a sequence of ``window`` words which also starts earlier.

    Earlier is in a smaller id, or further up in the same text. Adds the struct
    ``cut``: ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by
    single spaces, in UTF-8. Words end at white space. Sequences are judged on the
    input and never cross texts. A null text has no words. Exact copies of a row,
    its id included, are all first.
    """

    def one(data: np.ndarray, offsets: np.ndarray, runs: pa.Array) -> list[dict]:
        starts, ends, borders = texts.find_words(data, offsets, texts.NOT_SPACE)
        gone = _covered(runs, borders, window)
        whole, rows = data.tobytes(), []
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            left = np.flatnonzero(~gone[a:b]) + a
            kept = b" ".join([whole[s:e] for s, e in zip(starts[left].tolist(), ends[left].tolist(), strict=True)])
            rows.append({"n_words": int(b - a), "n_removed": int(b - a) - len(left), "kept": kept})
        return rows

    found = with_repeats(put_aside(documents, "doc", "repeats"), window, "word", True, text, id)
    return put_back(_cut(found, "cut", "n_words long, n_removed long, kept binary", text, one), "doc", "repeats")


def kept_digest(column: str = "cut") -> Column:
    """SHA-256 of what is left."""
    return F.sha2(F.col(f"{column}.kept"), 256)

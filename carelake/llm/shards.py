"""Deal a corpus into shards of near equal bytes: a histogram sort in built-in Spark SQL functions.

Each row has a 60-bit key, and a shard holds the rows between two splitter keys.
The splitters are found by counting bytes between candidate keys over the whole
corpus, first 4,096 of them and then 4,096 more inside each stretch that a splitter
lies in, until every splitter is close enough. Only then do the rows move, once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.components import stored

#: A key starts with bits of its text, so that copies of a text stand side by side, and ends with bits of the whole row.
TEXT_BITS, ROW_BITS = 24, 36
#: Each count looks at so many more bits of the keys.
STEP_BITS = 12
#: Rows of a shard are numbered in parts of about this size, each by one task.
PART_BYTES = 32 << 20


def text_size(text: str) -> Column:
    """Bytes of a text in UTF-8 and one for its end; a null text has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _key(text: str, id: str) -> Column:
    whole = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    row = F.shiftrightunsigned(F.xxhash64(id, text), 64 - ROW_BITS)
    return F.shiftleft(whole, ROW_BITS).bitwiseOR(row)


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys that cut ``keys`` (``key``, ``size``) into runs of near equal size.

    A splitter is done when the bytes below it are within ``tolerance`` of a shard
    of what they should be, or when a single row lies across its place. Each count
    returns at most 4,096 numbers per splitter, however large the corpus is.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    searched = dict.fromkeys(range(1, shards), (0, 0)) if total else {}
    shift = TEXT_BITS + ROW_BITS
    while searched:
        inside = F.shiftright("key", shift).isin(sorted({stretch for stretch, _ in searched.values()}))
        shift -= STEP_BITS
        counted = keys.where(inside).groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        cells: dict[int, list] = {}
        for cell in sorted(counted.collect()):
            cells.setdefault(cell.cell >> STEP_BITS, []).append(cell)
        for splitter, (stretch, below) in list(searched.items()):
            aim = total * splitter / shards
            for cell in cells[stretch]:
                if below + cell.size > aim:
                    break
                below += cell.size
            off, edge = min((aim - below, cell.cell), (below + cell.size - aim, cell.cell + 1))
            if off <= tolerance * total / shards or cell.rows == 1 or shift == 0:
                found[splitter] = edge << shift
                del searched[splitter]
            else:
                searched[splitter] = (cell.cell, below)
    return sorted(found.values())


def shard_documents(documents: DataFrame, shards: int, tolerance: float = 0.005, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Add ``size`` (:func:`text_size`), ``shard`` (from 0) and ``slot``, the row's gapless number in its shard, or replace them.

    The same rows always get the same shards. Copies of a text share a shard unless
    that would put a shard more than ``tolerance`` off; then they are cut by their
    ids, so one text may make up any part of the corpus. Rows that are equal in
    both id and text can't be told apart and stay together. Null ids and texts are
    values like any other. An empty table gives an empty result. ``write.partitionBy("shard")``
    writes one folder per shard.
    """
    keys = stored(documents.select(_key(text, id).alias("key"), text_size(text).alias("size")), "shard_keys")
    splitters = find_splitters(keys, shards, tolerance)
    parts = max(1, (keys.agg(F.sum("size")).first()[0] or 0) // (shards * PART_BYTES))
    shard = reduce(lambda a, b: a + b, [(F.col("__key") >= splitter).cast("int") for splitter in splitters], F.lit(0))
    # The last bits of a key are spread evenly, also within one text's copies.
    place = {"__shard": shard, "__part": F.col("__key") % parts}

    counts = keys.withColumnRenamed("key", "__key").withColumns(place).groupBy("__shard", "__part").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__shard", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))

    rows = documents.withColumn("__key", _key(text, id)).withColumns(place)
    numbered = rows.withColumn("__at", F.row_number().over(Window.partitionBy("__shard", "__part").orderBy("__key", id)))
    made = {"size": text_size(text), "shard": F.col("__shard"), "slot": F.col("__start") + F.col("__at") - 1}
    out = numbered.join(starts, ["__shard", "__part"])
    return out.select(*[c for c in documents.columns if c not in made], *[c.alias(name) for name, c in made.items()])

"""Encode and decode text with the pieces of a SentencePiece model, without its encoder.

Words are looked up in a lattice: all substrings of bounded length are joined to
the piece table, the matches of a word are gathered, and a fold over them gives
the word's pieces. For a BPE model each step of the fold merges the two
neighbouring symbols that make up the match with the best score.
(The path of the highest total score, as for unigram models, would give other
pieces than such a model was made for.)

The lattice runs once for the corpus's most frequent words. Tasks hold these and
fold the rare rest themselves, so that no word of the running text is shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise, repeat
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import stored

SPACE = "▁"
#: A word with the spaces before it. No piece has a space after another character, and none a line break.
WORDS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Words that every task holds, and the characters of the longest of them.
FREQUENT_WORDS, LONGEST_WORD = 200_000, 40
#: Other words whose ids a task keeps, before it forgets them and starts anew. Few of them come up again.
RARE_WORDS = 50_000
#: Ids of about so many bytes leave a task at once, however many texts Spark hands it together.
RESULT_BYTES = 1 << 22


def parts_between(word: str, cuts: list[int]) -> list[str]:
    return [word[a:b] for a, b in pairwise(cuts)]


class Pieces(NamedTuple):
    """Pieces by text with their scores, and the bytes of every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[bytes]
    first_byte: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, scores, data, first_byte = {}, {}, [], 0
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[1:-1], 16)
                first_byte = k - value
                data.append(bytes([value]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                data.append(b"")
            else:
                ids[piece], scores[piece] = k, model.get_score(k)
                data.append(piece.replace(SPACE, " ").encode())
        crossing = [p for p in ids if re.search(f"[^{SPACE}]{SPACE}|\n", p)]
        if crossing or not first_byte:
            raise ValueError("the model needs byte pieces, and pieces that keep to one word")
        return cls(ids, scores, data, first_byte)

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))

    def symbols(self, parts: list[str]) -> list[int]:
        """Ids of the parts of a word; a character that is no piece becomes its bytes."""
        try:
            return list(map(self.ids.__getitem__, parts))
        except KeyError:
            return [k for part in parts for k in ([self.ids[part]] if part in self.ids else [self.first_byte + b for b in part.encode()])]

    def encode_word(self, word: str) -> list[int]:
        """The same merges as in :func:`encode_words`, for one word."""
        return self.symbols(self._long_parts(word) if len(word) > LONGEST_WORD else self._short_parts(word))

    def _short_parts(self, word: str) -> list[str]:
        """Look through all pairs before each merge, which is fastest for a few."""
        score, none = self.scores.get, float("-inf")
        parts = list(word)
        pairs = list(map(score, map(add, parts, parts[1:]), repeat(none)))
        while pairs and (best := max(pairs)) > none:
            k = pairs.index(best)
            del pairs[k]
            made = parts[k] = parts[k] + parts.pop(k + 1)
            if k:
                pairs[k - 1] = score(parts[k - 1] + made, none)
            if k < len(pairs):
                pairs[k] = score(made + parts[k + 1], none)
        return parts

    def _long_parts(self, word: str) -> list[str]:
        """Keep the pairs in a heap, so that the time hardly grows faster than the word."""
        n, score = len(word), self.scores.get
        before, after = list(range(-1, n)), list(range(1, n + 2))  # of each cut, the neighbouring ones; ``after`` is 0 where there is no cut any more
        pairs = [(-s, a, a + 2) for a in range(n - 1) if (s := score(word[a : a + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, a, b = heappop(pairs)
            middle = after[a]
            if not middle or middle >= b or after[middle] != b:
                continue
            after[a], after[middle], before[b] = b, 0, a
            if a and (s := score(word[before[a] : b])) is not None:
                heappush(pairs, (-s, before[a], b))
            if b < n and (s := score(word[a : after[b]])) is not None:
                heappush(pairs, (-s, a, after[b]))
        cuts = [0]
        while cuts[-1] < n:
            cuts.append(after[cuts[-1]])
        return parts_between(word, cuts)


class WordIds(dict[str, bytes]):
    """Piece ids of words, as 32-bit numbers. A word that isn't there yet is encoded when it is asked for."""

    def __init__(self, known: dict[str, bytes], pieces: Pieces) -> None:
        super().__init__(known)
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        found = self[word] = array("i", self.pieces.encode_word(word)).tobytes()
        return found


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and ``cuts``, the places between its pieces, for distinct words of bounded length."""
    table = words.sparkSession.createDataFrame([(p, -s) for p, s in pieces.scores.items() if len(p) > 1], "part string, cost double")
    starts = words.where("length(word) > 1").select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 2)).alias("a"))
    ends = F.sequence(F.col("a") + 2, F.least(F.length("word"), F.col("a") + pieces.longest))
    spans = starts.select("word", "a", F.explode(ends).alias("b"))
    spans = spans.withColumn("part", F.substring("word", F.col("a") + 1, F.col("b") - F.col("a")))
    edges = spans.join(F.broadcast(table), "part").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("cost", "a", "b"))).alias("edges"))

    def merge(cuts: Column, _: Column) -> Column:
        # The best match that two neighbouring symbols make up now; a merge may bring up a better one than itself.
        fits = F.filter("edges", lambda e: (F.array_position(cuts, e["a"]) > 0) & (F.get(cuts, F.array_position(cuts, e["a"]) + 1) == e["b"]))
        middle = F.get(cuts, F.array_position(cuts, F.get(fits, F.lit(0))["a"]))
        return F.coalesce(F.array_remove(cuts, middle), cuts)

    none = F.array().cast("array<struct<cost:double,a:int,b:int>>")
    lattice = words.join(edges, "word", "left").select("word", F.coalesce("edges", none).alias("edges"))
    every = F.sequence(F.lit(0), F.length("word"))
    return lattice.select("word", F.aggregate(F.sequence(F.lit(1), F.length("word")), every, merge).alias("cuts"))


def _marked(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def frequent_words(documents: DataFrame, text: str, most: int) -> DataFrame:
    """The most frequent words of all texts, with ties in the order of the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for t in batch.column(0).to_pylist():
                if t:
                    counts.update(WORDS.findall(_marked(t)))
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
        yield rows()

    counted = documents.select(text).mapInArrow(count, "word string, n bigint").where(F.length("word") <= LONGEST_WORD)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).select("word")


def _lists(ids: list[bytes | None]) -> pa.Array:
    """Lists of 32-bit numbers, from the bytes of each."""
    ends = np.cumsum([0] + [len(x or b"") // 4 for x in ids]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([x is None for x in ids], pa.bool_()))


def encode(documents: DataFrame, model_file: str, text: str = "text", frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Add ``tokens``, the piece ids of each text, as the model's own encoder gives them.

    The text is taken as it is: one space is put before it, and characters
    without a piece become their bytes. An empty text has no tokens, a null one
    null. ``model_file`` is read where the job is started.
    """
    pieces = Pieces.load(model_file)
    rows = encode_words(stored(frequent_words(documents, text, frequent), "frequent_words"), pieces).toLocalIterator()
    known = {r.word: np.array(pieces.symbols(parts_between(r.word, r.cuts)), np.int32).tobytes() for r in rows}
    shared = documents.sparkSession.sparkContext.broadcast((known, tuple(pieces)))

    @F.arrow_udf("array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, own = shared.value[0], Pieces(*shared.value[1])
        words = WordIds(known, own)
        ids: list[bytes | None] = []
        size = 0
        for batch in batches:
            for value in batch:  # one text at a time, as a batch of them would stand in memory twice
                if len(words) > len(known) + RARE_WORDS:
                    words = WordIds(known, own)
                t = value.as_py()
                ids.append(None if t is None else b"".join(map(words.__getitem__, WORDS.findall(_marked(t)))))
                size += len(ids[-1] or b"")
                if size > RESULT_BYTES:
                    yield _lists(ids)
                    ids, size = [], 0
            yield _lists(ids)
            ids, size = [], 0

    return documents.withColumn("tokens", tokens(text))


def decode(encoded: DataFrame, model_file: str, into: str = "decoded") -> DataFrame:
    """Add the text that ``tokens`` stand for; bytes that are no UTF-8 become replacement characters."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces.load(model_file).bytes)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data = shared.value
        for batch in batches:
            # Text by text: the ids of a whole batch would fill the memory as Python numbers.
            ends, ids = batch.offsets.to_numpy(), batch.values.to_numpy(zero_copy_only=False)
            parts = zip(ends[:-1], ends[1:], batch.is_valid().to_pylist(), strict=True)
            yield pa.array([b"".join(map(data.__getitem__, ids[a:b].tolist())).decode(errors="replace")[1:] if there else None for a, b, there in parts], pa.string())

    return encoded.withColumn(into, texts("tokens"))

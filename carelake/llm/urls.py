"""Judge URLs by allow and block rules with a bit-parallel wildcard automaton.

Each rule becomes two globs over the canonical URL (host and path): one for its
host and one for all subdomains. The positions of all globs are packed into
64-bit words, one bit per position. One shift, one AND and one OR per URL
character advance every glob at once, for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Wildcards of a glob: any run of host characters, any run at all.
IN_HOST, ANYTHING = 256, 257


class Rule(NamedTuple):
    """``host`` and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[list[int]]:
        fixed = [*self.name.encode(), ANYTHING]
        return [fixed, [IN_HOST, ord("."), *fixed]]


class Automaton:
    """Shift-And over any number of globs at once.

    A glob of m letters has m + 1 states. A letter moves a state on, a wildcard
    lets the state before it stay. A glob fits if its last state is set at the end.
    """

    def __init__(self, globs: Sequence[Sequence[int]]):
        states = sum(1 + sum(t < 256 for t in g) for g in globs)
        self.words = max(1, -(-states // 64))
        self.start = np.zeros(self.words, np.uint64)
        self.move = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.last: list[tuple[int, np.uint64]] = []
        at = 0
        for glob in globs:
            word, bit = at // 64, np.uint64(1 << at % 64)
            self.start[word] |= bit
            for token in glob:
                if token < 256:
                    at += 1
                    word, bit = at // 64, np.uint64(1 << at % 64)
                    self.move[token, word] |= bit
                else:
                    self.stay[:, word] |= bit
                    if token == IN_HOST:
                        self.stay[ord("/"), word] &= ~bit
            self.last.append((word, bit))
            at += 1

    def fits(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text, a column per glob. Longer texts stay in play while shorter ones are done."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.repeat(self.start[None, :], len(texts), axis=0)
        for position, n in enumerate(active):
            byte = data[begin[:n] + position]
            now = state[:n]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (shifted & self.move[byte]) | (now & self.stay[byte])
        out = np.empty((len(texts), len(self.last)), bool)
        for column, (word, bit) in enumerate(self.last):
            out[order, column] = (state[:, word] & bit) != 0
        return out


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, A_TO_Z, A_TO_Z.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    The longest fitting rule decides, and of equally long ones the first given.
    Where none fits, ``rule`` is null and ``verdict`` is ``default``: a filter
    list names what it keeps out. A null url, or one without ``://``, has an
    empty host and path and fits no rule. Columns that already have one of the
    four names are replaced.
    """
    ranked = sorted(range(len(rules)), key=lambda k: (-len(rules[k].name), k))
    globs = [glob for k in ranked for glob in rules[k].globs()]

    @F.pandas_udf("int")
    def first_fit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Automaton(globs)
        for texts in batches:
            fits = automaton.fits([t.encode() for t in texts]).reshape(len(texts), -1, 2).any(axis=2)
            found = np.where(fits.any(axis=1), fits.argmax(axis=1), -1) if fits.size else np.full(len(texts), -1)
            yield pd.Series(found.astype(np.int32))

    def pick(values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast("array<string>"), F.nullif(F.col("__fit"), F.lit(-1)))

    judged = (
        pages.withColumns({"__url_host": url_host(F.col(url)), "__url_path": url_path(F.col(url))})
        .withColumn("__fit", first_fit(F.concat("__url_host", "__url_path")))
        .withColumns({"__rule": pick([rules[k].name for k in ranked]), "__verdict": pick([rules[k].verdict for k in ranked])})
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(
        *kept,
        F.col("__url_host").alias("host"),
        F.col("__url_path").alias("path"),
        F.col("__rule").alias("rule"),
        F.coalesce("__verdict", F.lit(default)).alias("verdict"),
    )

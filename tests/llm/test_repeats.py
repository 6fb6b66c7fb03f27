"""Repeated bytes and words against a comparison of every window with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from carelake.llm.repeats import cut_repeated_bytes, cut_repeated_words


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(50)] + ["é", "ß"]

    def make(n):
        return " ".join(rng.choices(words, k=n))

    shared = [make(30), make(9), make(120)]
    docs = [None, "", " ", "x", "ab" * 60, "one two three " * 20, make(300), "z " * 70]
    for _ in range(25):
        docs.append(rng.choice(["", " "]).join([make(rng.choice([0, 3, 40])), rng.choice(shared), make(rng.choice([0, 3, 40])), rng.choice(shared)]))
    return docs + docs[8:14]


def covered(n, starts, window):
    gone = [False] * n
    for s in starts:
        gone[s : s + window] = [True] * window
    return gone


@pytest.mark.parametrize(("seed", "window"), [(1, 40), (2, 33), (3, 7), (4, 100), (5, 180)])
def test_bytes(spark, seed, window):
    docs = corpus(seed)
    data = [(t or "").encode() for t in docs]
    seen = Counter(d[k : k + window] for d in data for k in range(len(d) - window + 1))
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(docs)], "doc_id long, text string, cut string").repartition(3)
    found = {r.doc_id: r.cut for r in cut_repeated_bytes(table, window).collect()}
    assert len(found) == len(docs)
    for k, d in enumerate(data):
        gone = covered(len(d), [s for s in range(len(d) - window + 1) if seen[d[s : s + window]] > 1], window)
        spans = sum(g and not b for g, b in zip(gone, [False, *gone], strict=False))
        assert tuple(found[k]) == (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)), k


@pytest.mark.parametrize(("seed", "window"), [(1, 20), (2, 8), (3, 3)])
def test_words(spark, seed, window):
    docs = corpus(seed)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in docs]
    seen, starts = set(), []
    for w in words:
        starts.append([])
        for s in range(len(w) - window + 1):
            run = tuple(w[s : s + window])
            if run in seen:
                starts[-1].append(s)
            seen.add(run)
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    for r in cut_repeated_words(table, window).collect():
        w = words[r.doc_id]
        gone = covered(len(w), starts[r.doc_id], window)
        assert tuple(r.cut) == (len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g).encode()), r.doc_id


def test_passages_of_many_words_go_from_400_bytes_on(spark):
    rng = random.Random(7)
    short, long = (" ".join("".join(rng.choices("abcdefgh", k=n)) for _ in range(55)) for n in (5, 8))
    assert len(short) < 400 < len(long)
    docs = [(0, f"One {short} 1"), (1, f"Two {short} 2"), (2, f"Three {long} 3"), (3, f"Four {long} 4")]
    found = {r.doc_id: r.cut.n_removed for r in cut_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {0: 0, 1: 0, 2: len(long) + 2, 3: len(long) + 2}  # with the spaces around it


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert cut_repeated_bytes(none).count() == cut_repeated_words(none).count() == 0

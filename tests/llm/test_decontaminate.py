"""Benchmark passages in documents against a search of every window in every text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from carelake.llm import decontaminate
from carelake.llm.decontaminate import FMIndex, find_benchmark, without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(doc, items, window):
    own, hit, found = words(doc), set(), set()
    for item, text in items:
        w = words(text)
        for phrase in [w[k : k + window] for k in range(max(1, len(w) - window + 1))] if w else []:
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1_000_000, 1])
def test_equals_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    vocabulary = ["Ähre", "b", "B", "C3", "naïve", "e", "f"]
    items = [(k, " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([1, 2, 4, 5, 6, 9, 30])]
    items += [(7, None), (8, ""), (9, "--"), (None, "b b b"), (3, "e, e; e. e"), (11, items[5][1])]
    docs = [None, "", "...", "b", "Ähre", "e" * 50_000]
    docs += [rng.choice(["-", " ", "\n\n"]).join(rng.choices([*vocabulary, "other"], k=rng.choice([3, 20, 200]))) for _ in range(40)]
    docs += ["x " + items[6][1] + " y", items[6][1] + "!" + items[6][1]] * 2
    table = spark.createDataFrame([(k, d, "extra") for k, d in enumerate(docs)], "doc_id long, text string, found string").repartition(3)
    rows = find_benchmark(table, spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == plain(docs[r.doc_id], items, 5)


def test_removed_spans_leave_the_rest(spark):
    docs = spark.createDataFrame([(1, "Keep é this. A b, c! And that."), (2, None), (3, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    found = find_benchmark(docs, items).select("doc_id", without_spans("text", "found.spans"))
    assert dict(found.collect()) == {1: "Keep é this. ! And that.", 2: None, 3: ""}


def test_search_and_removal_hold_texts_in_one_python_worker(spark, capsys):
    docs = spark.createDataFrame([(1, "A b, c")], "doc_id long, text string")
    found = find_benchmark(docs, spark.createDataFrame([(1, "a b c")], "item_id long, text string"))
    cut = found.select("doc_id", without_spans("text", "found.spans").alias("text"))
    # Each such step keeps a batch of texts in a worker of its own, beside those of the other steps.
    cut.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_benchmark_and_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmark(docs, none).first().found.n_hit == 0
    assert find_benchmark(docs.limit(0), none).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 500)
    index = FMIndex(text)
    patterns = rng.integers(1, 5, (50, 3))
    for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
        at = [k for k in range(498) if (text[k : k + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(low, high))) == at

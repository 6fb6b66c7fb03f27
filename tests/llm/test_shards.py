"""Shards against their definition: bytes, numbering, copies and repeatability."""

from __future__ import annotations

import random
from collections import defaultdict

from carelake.llm.shards import shard_documents


def deal(spark, rows, shards, **options):
    out = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5), shards, **options).collect()
    assert len(out) == len(rows)
    held = defaultdict(list)
    for r in out:
        assert r.size == len((r.text or "").encode()) + 1
        held[r.shard].append(r)
    assert set(held) <= set(range(shards))
    for members in held.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    return held


def test_bytes_are_near_equal_with_one_text_in_a_third_of_the_rows(spark):
    rng = random.Random(3)
    texts = ["é" * rng.randint(0, 300) + str(i) for i in range(4000)] + ["the same words " * 20] * 2000
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    held = deal(spark, rows, 7)
    sizes = [sum(r.size for r in held[s]) for s in range(7)]
    mean = sum(sizes) / 7
    # Each end of a shard may be off by the tolerance or by half of the largest row.
    assert max(abs(s - mean) for s in sizes) <= 2 * max(0.005 * mean, 310)
    again = deal(spark, rows[::-1], 7)
    assert {r.doc_id: (r.shard, r.slot) for s in held.values() for r in s} == {r.doc_id: (r.shard, r.slot) for s in again.values() for r in s}


def test_copies_share_a_shard_when_that_keeps_the_balance(spark):
    rows = [(i, f"text number {i // 3} and more", "x") for i in range(9000)]
    places = defaultdict(set)
    for shard, members in deal(spark, rows, 4, tolerance=0.01).items():
        for r in members:
            places[r.text].add(shard)
    assert all(len(s) == 1 for s in places.values())


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "a", "x"), (None, None, "x"), (2, "", "x"), (3, "word " * 50_000, "x"), (3, "b", "x")]
    deal(spark, rows, 3)
    deal(spark, rows, 1)
    assert deal(spark, [], 16) == {}

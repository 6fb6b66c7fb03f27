"""The quality model must learn labels it is given and predict those it isn't."""

from __future__ import annotations

import random

import numpy as np

from carelake.llm import quality


def made_up_document(rng, good):
    """Plain invented words; a bad document has junk in one stretch of it."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.choice([5, 100, 900]))]
    if not good:
        at = rng.randrange(len(words))
        words[at : at + 100] = rng.choice([[w + "###" for w in words[:100]], ["same"] * 100, ["|", "cell"] * 50])
    return " ".join(words)


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = [(k, made_up_document(rng, k % 4 != 0), int(k % 4 != 0)) for k in range(900)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t, _ in rows], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 600] + [(5, None), (None, 1), (6, 7)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.score(docs, quality.learn(docs, labels)).collect()}
    right = [(found[k] >= 0.5) == bool(y) for k, _, y in rows if k >= 600]
    assert sum(right) / len(right) > 0.95


def test_odd_texts_get_scores(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "é" * 100_000), (5, "a " * 50_000), (6, "ok")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, quality int")
    found = quality.score(docs, quality.learn(docs, labels)).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    assert quality.learn(docs, labels.limit(0)) is None
    assert quality.score(docs.limit(0), None).count() == 0


def test_features_belong_to_their_text():
    rng = random.Random(1)
    rows = [made_up_document(rng, k % 2) for k in range(6)] + ["", "x"]
    data = [t.encode() for t in rows]
    whole, begins = quality.passage_features(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for k, one in enumerate(data):
        alone, _ = quality.passage_features(np.frombuffer(one, np.uint8), np.array([0, len(one)]))
        np.testing.assert_array_equal(whole[begins[k] : begins[k + 1]], alone)


def test_gradients():
    rng = np.random.default_rng(0)
    features, begins, labels = rng.random((9, 5)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    shapes = [(6, 4), (4, 4), (4, 4), (4,), (5,)]
    weights = [rng.standard_normal(s) for s in shapes]
    fixed = np.zeros(5), np.ones(5)

    def loss(w):
        p = quality.Model(*fixed, *w).forward(features, begins)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for k, slope in enumerate(quality.Model(*fixed, *weights).gradients(features, begins, labels)):
        sides = []
        for step in (1e-5, -1e-5):
            moved = [w.copy() for w in weights]
            moved[k].flat[0] += step
            sides.append(loss(moved))
        assert abs((sides[0] - sides[1]) / 2e-5 - slope.flat[0]) < 1e-6

"""Line removal against a direct grouping of all lines by edit distance."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from carelake.llm import lines as module
from carelake.llm.lines import _letter_edits, _word_edits, alike, dedup_lines, within


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(docs):
    """Texts left when one line of each group stays, by (id, place)."""
    norm = {(d, k): " ".join(line.lower().split()) for d, t in docs.items() for k, line in enumerate(t.split("\n"))}
    group = {p: p for p in norm if norm[p]}
    for a in sorted(group):
        for b in sorted(group):
            if a < b and group[a] != group[b]:
                longest = max(len(norm[a]), len(norm[b]))
                if distance(norm[a], norm[b]) <= longest * 0.2:
                    low, high = sorted((group[a], group[b]))
                    group = {p: low if g == high else g for p, g in group.items()}
    return {d: "\n".join(x for k, x in enumerate(t.split("\n")) if group.get((d, k), (d, k)) == (d, k)) for d, t in docs.items()}


def test_exact_and_near_lines(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(300)]
    base = [rng.sample(words, 60) for _ in range(4)]
    docs = {}
    for d in range(12):
        out = [" ".join(rng.sample(words, 30)), "", rng.choice(["Share this page", "share  THIS page ", "Subscribe"])]
        changed = list(base[d % 4])
        if d >= 4:
            changed[rng.randrange(60)] = "" if d % 2 else "Ω"
        docs[d] = "\n".join([*out, " ".join(changed), "Share this page"])
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)).collect()}
    expected = plain(docs)
    assert found == expected
    assert sum(t.lower().count("page") for t in found.values()) == 1


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "\n \n", "x"), (4, "one", "x"), (4, "one", "x"), (4, "two\none", "x"), (None, "one", "x"), (5, "word " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    found = sorted((r.doc_id or 0, r.text or "", r.n_lines, r.n_removed) for r in dedup_lines(docs).collect())
    assert found == [(0, "one", 1, 0), (1, "", 0, 0), (2, "", 1, 0), (3, "\n \n", 3, 0), (4, "", 1, 1), (4, "", 1, 1), (4, "two", 2, 1), (5, "word " * 3000, 1, 0)]
    assert dedup_lines(docs.limit(0)).count() == 0


def test_finds_every_line_with_few_edits(spark):
    rng = random.Random(4)
    # Words of few letters, no spaces, and few different shingles.
    lines = [(a, a[:-3] + "é" + a[-2:]) for a in ("of the", "a b c d e f", "x" * 40, "na " * 50)]
    for n in range(5, 31):
        for edits, space in itertools.product((1, 2, 3), (" ", "")):
            words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 10))) for _ in range(n)]
            changed = list(words)
            for at in rng.sample(range(n), edits):
                k = rng.randrange(len(words[at]))
                changed[at] = words[at][:k] + rng.choice(["", "é", words[at][k] + "é"]) + words[at][k + 1 :]
            lines.append((space.join(words), space.join(changed)))
    docs = dict(enumerate(line for pair in lines for line in pair))
    found = dedup_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)).where("n_removed = 1")
    expected = plain({k: docs[k] for k in range(8)}) | {k: "" if k % 2 else docs[k] for k in range(8, len(docs))}
    assert sorted(r.doc_id for r in found.collect()) == [k for k in docs if not expected[k]]


def test_edit_distance_bound():
    rng = random.Random(5)
    for _ in range(3000):
        a = "".join(rng.choices("abé", k=rng.randint(0, 30)))
        b = "".join(rng.choices("abé", k=rng.randint(0, 30))) if rng.random() < 0.5 else a[: rng.randint(0, 30)] + rng.choice(["", "b", "éa"]) + a[rng.randint(0, 30) :]
        exact = distance(a, b)
        assert [within(a, b, most) for most in (exact - 1, exact, exact + 1)] == [False, True, True], (a, b)


def test_edit_distance_bound_of_long_lines():
    rng = random.Random(6)
    for n in [*range(60, 260, 4), 1100, 1300]:
        a = "".join(rng.choices("abcdé ", k=n))
        b = list(a)
        for _ in range(rng.randint(0, n // 2)):
            b[rng.randrange(n)] = rng.choice(["", "x", "ab", " "])
        b = "".join(b)
        exact = distance(a, b)
        assert [within(a, b, most) for most in (exact - 1, exact, exact + 1)] == [False, True, True], (a, b)


def test_finds_long_lines_with_a_tenth_of_their_words_replaced(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 10))) for _ in range(2000)]
    lines = []
    for _ in range(100):
        line = rng.sample(words, rng.randint(40, 80))
        changed = list(line)
        for at in rng.sample(range(len(line)), len(line) // 10):
            changed[at] = rng.choice(words)
        lines += [" ".join(line), " ".join(changed)]
    found = dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)).where("n_removed = 1")
    assert {r.doc_id for r in found.collect()} == set(range(1, 200, 2))


def test_comparison_of_pairs_is_exact_and_settles_moved_words_by_words(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(60)]
    pairs = []
    for n in [*range(1, 60), 90, 120]:
        left = rng.choices(words, k=n)
        right = list(left)
        for _ in range(rng.randint(1, 1 + n // 5)):
            at = rng.randrange(len(right) + 1)
            right[at : at + rng.randint(0, 2)] = rng.choices(words, k=rng.randint(0, 2))
        if right and left != right:
            pairs.append((len(pairs), " ".join(left), " ".join(right)))
    pairs.append((-1, " ".join(words[:40]), " ".join([*words[:5], "new", *words[5:30], *words[31:40]])))
    table = spark.createDataFrame(pairs, "a int, left string, right string")
    bounds = {r.a: r.n for r in table.select("a", _word_edits(F.split("left", " "), F.split("right", " ")).alias("n")).collect()}
    exact = {k: distance(a, b) for k, a, b in pairs}
    assert all(bounds[k] >= exact[k] for k in exact)
    assert bounds[-1] <= 4 + len(words[30]) + 1
    assert {r.a for r in alike(table, 0.8).collect()} == {k for k, a, b in pairs if exact[k] <= max(len(a), len(b)) * 0.2}


def test_lines_that_share_a_phrase_elsewhere_are_not_compared(spark, monkeypatch):
    rng = random.Random(12)
    phrase = "extraordinarily comprehensive internationalisation responsibilities notwithstanding"
    lines = []
    for k in range(30):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(60)]
        words.insert(k * 2, phrase)
        lines.append(" ".join(words))
    lines.append(lines[7].replace(" ", " a ", 3))
    pairs, keep = [], module.stored

    def stored(table, name):
        out = keep(table, name)
        if name == "line_pairs":
            pairs.append(out.count())
        return out

    monkeypatch.setattr(module, "stored", stored)
    found = dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert [r.doc_id for r in found.where("n_removed = 1").collect()] == [30]
    assert sum(pairs) < 31 * 30 / 2 * 0.6


def test_counts_of_letters_never_exceed_the_edit_distance(spark):
    rng = random.Random(13)
    texts = ["".join(rng.choices("etaé zn", k=rng.randint(0, 25))) for _ in range(200)]
    table = spark.createDataFrame(list(zip(texts[::2], texts[1::2], strict=True)), "a string, b string")
    rows = table.select("a", "b", _letter_edits(F.col("a"), F.col("b")).alias("n")).collect()
    assert all(r.n <= distance(r.a, r.b) for r in rows) and max(r.n for r in rows) > 5

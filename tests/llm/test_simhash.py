"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from carelake.llm.components import connect
from carelake.llm.simhash import close_fingerprints, fingerprints, near_duplicates


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, distance):
    group = {d: d for d in prints}
    for a in sorted(prints):
        for b in prints:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def texts():
    rng = random.Random(5)
    vocabulary = ["Straße", "the", "The", "of", *(f"w{k}" for k in range(200))]
    rows = [None, "", "  \n", "one", "ONE", "one two three", "one\ttwo three", "a " * 700]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([5, 60, 600]))
        for edits in (0, 0, 1, 2, 5, 20):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            rows.append(" ".join(changed))
    return rows


def test_groups_equal_brute_force(spark):
    rows = texts()
    # Clashing column names: the operator's own names may stand in the input.
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(rows)], "doc_id long, text string, fingerprint string, id int")
    expected = {k: plain_fingerprint(t) for k, t in enumerate(rows)}
    found = near_duplicates(docs, distance=4).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == expected
    assert {r.doc_id: r.component_id for r in found} == plain_groups(expected, 4)


def test_every_pair_within_the_distance_is_found(spark):
    rng = random.Random(8)
    prints = {0, 2**64 - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(7)}
    prints = sorted(prints)
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p, k) for k, p in enumerate(prints)], "fingerprint long, id long")
    for distance in (0, 1, 3, 4):
        pairs = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if (prints[a] ^ prints[b]).bit_count() <= distance}
        assert {tuple(r) for r in close_fingerprints(table, distance).collect()} == pairs


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert fingerprints(spark.createDataFrame([], "doc_id long, text string")).columns == ["doc_id", "text", "fingerprint"]


def test_components_of_chains_stars_and_repeats(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 7), (40, 10), (40, 10), (3, 130)]
    found = dict(connect(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {k: 10 for k in range(11, 41)} | {k: 100 for k in range(101, 130)} | {130: 3}

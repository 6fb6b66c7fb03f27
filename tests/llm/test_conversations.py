"""Conversation repair against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from carelake.llm import conversations
from carelake.llm.conversations import _solve, CLOSING, repair, turn_digests


def plain(rows):
    """Least cost and audit of ``rows`` (role initial, fault), and the turns left, by a search that tries every edit everywhere."""
    heap, seen = [(0, "", "", 0, ())], set()
    while heap:
        cost, audit, said, at, kept = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit, kept
        if (said[-1:], at) in seen:
            continue
        # The least audit comes first, so later ones of the same place and state can't win, unless they are as cheap and shorter so far.
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", said, at + 1, kept))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                for letter, price, new in (("K", 0, role), ("R", 1, "u"), ("R", 1, "a")):
                    if re.fullmatch("s?(ua)*u?", said + new):
                        heapq.heappush(heap, (cost + price + more, audit + letter, said + new, at + 1, (*kept, (at, new))))
        for new in "ua":
            if len(said) < 2 * len(rows) + 2 and re.fullmatch("s?(ua)*u?", said + new):
                heapq.heappush(heap, (cost + 5, audit + "I", said + new, at, (*kept, (None, new))))


def test_edits_of_short_conversations():
    """Every conversation of up to four turns, also when it is cut into halves down to single turns."""
    short, conversations.SHORT = conversations.SHORT, 1
    try:
        kinds = "suaoSUAO0"
        for marks in itertools.chain.from_iterable(itertools.product(kinds, repeat=n) for n in range(1, 5)):
            rows = [(m.lower() if m != "0" else "s", {True: "truncated", False: None}[m.isupper()] if m != "0" else "blank") for m in marks]
            edits, end = _solve("".join(marks), 0, CLOSING)
            edits += "a" if end == conversations.USER else ""
            assert conversations._audit(edits) == plain(rows)[1], marks
    finally:
        conversations.SHORT = short


def expected(rows):
    """Report and digest of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marks, before = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in before else "truncated" if said[-1] not in ".!?" else None
        before.add((role, text))
        marks.append((role[:1] or "o", fault))
    cost, audit, kept = plain(marks)
    turns = [t for t, _, _ in rows if t is not None]
    names = {"u": "user", "a": "assistant"}
    out = [f"{names[new]}:" if at is None else f"{names[new] if new != rows[at][1][:1] else rows[at][1]}:{rows[at][2]}" for at, new in kept]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *[sum(f == name for _, f in marks) for name in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(marks)),
        cost,
        audit,
        hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def found(spark, rows):
    repaired, report = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7))
    digests = {r.conv_id: r.sha256 for r in turn_digests(repaired).collect()}
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return {r.conv_id: (*[r[c] for c in columns], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}


def test_whole_conversations(spark):
    rng = random.Random(11)
    texts = ["Hello there.", "Why?", "It broke off", "", " \t", "Fine!\n", "é.", None]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 8)):
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts)))
    by_conv = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert found(spark, [*rows, (None, 0, "user", "Hello.")]) == by_conv


def test_long_conversation_over_many_tasks(spark, monkeypatch):
    rng = random.Random(12)
    roles = [rng.choice(["user", "assistant"]) for _ in range(6000)]
    rows = [(1, k, role, f"Turn {k}{rng.choice('.?x')}") for k, role in enumerate(roles)] + [(2, 0, "user", "Hi."), (2, 1, "assistant", "Hi.")]
    whole = found(spark, rows)
    monkeypatch.setattr(conversations, "STRETCH_BITS", 5)
    assert found(spark, rows) == whole
    assert whole[2][5:7] == (0, "KK")


def test_no_rows(spark):
    assert found(spark, []) == {}

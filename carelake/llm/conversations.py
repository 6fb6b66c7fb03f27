"""Repair the turn order of conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns
in alternation. After any turn it is in one of four states: nothing yet, or the last
kept turn was the system's, the user's or the assistant's. Costs of a stretch of
turns are thus a small table from state to state, and stretches can be worked on by
different tasks: cost vectors from the front and from the back meet between them.
Inside a stretch the same is done at its middle, and again in each half (Hirschberg's
method), so memory doesn't grow with the square of a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import stored

#: What edits cost. A truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: nothing kept yet, then the role of the last kept turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A turn's role as a letter, ``o`` for all others; in capitals if it is truncated, as a digit if it has to go.
ROLES, CUT, GONE = "suao", "SUAO", "0123"
#: Edits as letters: delete, keep, change to user or assistant (capitals), insert a user or assistant turn before.
#: In this order they follow their letters in the audit, where both changes are R and both insertions I.
EDITS, AUDIT = "DuaKUA", "DIIKRR"
#: Space and the control characters tab to carriage return.
SPACE = " \t\n\v\f\r"
#: Turns of a conversation that one task repairs at once, as a power of two.
STRETCH_BITS = 13
#: Shorter stretches are solved directly, with the costs of all their turns in memory.
SHORT = 64
NEVER = 1 << 60


def _audit(edits: str) -> str:
    return edits.translate(str.maketrans(EDITS, AUDIT))


@cache
def _steps(turn: str) -> list[list[tuple[int, str, int]]]:
    """From each state, the cheapest edits of one turn to every state it can lead to: cost, letters, state.

    Insertions come before a turn that stays. More than one never pays, and one before
    a deleted turn can come after it instead.
    """
    role = ROLES[(ROLES + CUT + GONE).index(turn) % 4]
    steps = []
    for state in range(4):
        best = {state: (DELETE, "D")}
        options = [] if turn in GONE else [("U", REROLE, "u"), ("A", REROLE, "a")] + ([("K", 0, role)] if role != "o" else [])
        for letter, cost, said in options:
            if said == "s" and state != START:
                continue
            # The user follows anyone but the user; the assistant follows only the user.
            missing = {"s": "", "u": "a" if state == USER else "", "a": "" if state == USER else "u"}[said]
            new = (cost + INSERT * len(missing) + TRUNCATED * (turn in CUT), missing + letter)
            to = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[said]
            if to not in best or (new[0], _audit(new[1])) < (best[to][0], _audit(best[to][1])):
                best[to] = new
        steps.append([(cost, letters, to) for to, (cost, letters) in best.items()])
    return steps


def _forward(turns: str, costs: list[int]) -> list[int]:
    """Least cost of reaching each state after ``turns``, if reaching it before them costs ``costs``."""
    for turn in turns:
        new = [NEVER] * 4
        for before, steps in zip(costs, _steps(turn), strict=True):
            for cost, _, to in steps:
                new[to] = min(new[to], before + cost)
        costs = new
    return costs


def _backward(turns: str, costs: list[int]) -> list[int]:
    """Least cost from each state before ``turns`` to the end, if going on after them costs ``costs``."""
    for turn in reversed(turns):
        costs = [min(cost + costs[to] for cost, _, to in steps) for steps in _steps(turn)]
    return costs


def _solve(turns: str, state: int, goal: list[int]) -> tuple[str, int]:
    """The audit-least of the cheapest edits from ``state``, and the state they end in; going on from there costs ``goal``."""
    if len(turns) > SHORT:
        middle = len(turns) // 2
        front = _forward(turns[:middle], [0 if s == state else NEVER for s in range(4)])
        back = _backward(turns[middle:], goal)
        least = min(f + b for f, b in zip(front, back, strict=True))
        # Of the crossings with the least cost, the first half takes the one with the least letters.
        left, crossing = _solve(turns[:middle], state, [b if f + b == least else NEVER for f, b in zip(front, back, strict=True)])
        right, end = _solve(turns[middle:], crossing, goal)
        return left + right, end
    left_to_pay = [goal]
    for turn in reversed(turns):
        left_to_pay.append(_backward(turn, left_to_pay[-1]))
    letters = []
    for turn, after in zip(turns, reversed(left_to_pay[:-1]), strict=True):
        _, _, edit, state = min((cost + after[to], _audit(edit), edit, to) for cost, edit, to in _steps(turn)[state])
        letters.append(edit)
    return "".join(letters), state


#: Ending with a user turn takes another insertion; a lone system turn takes two.
CLOSING = [0, 2 * INSERT, INSERT, 0]

_solve_once = lru_cache(100_000)(lambda turns, state, goal: _solve(turns, state, list(goal)))


def _costs(turns: pd.Series) -> pd.Series:
    """Cost of a stretch from each state to each, row by row."""

    @cache
    def table(text: str) -> list[int]:
        return [cost for state in range(4) for cost in _forward(text, [0 if s == state else NEVER for s in range(4)])]

    return turns.map(table)


def _meet(stretches: pd.Series) -> pd.DataFrame:
    """For each stretch of a conversation, the states that cheapest repairs can enter it in, and the cost of going on after it."""
    out = []
    for conversation in stretches:
        tables = [[list(s["costs"][4 * k : 4 * k + 4]) for k in range(4)] for s in conversation]
        goals = [CLOSING]
        for table in reversed(tables[1:]):
            goals.append([min(c + g for c, g in zip(row, goals[-1], strict=True)) for row in table])
        front, around = [0, NEVER, NEVER, NEVER], []
        for stretch, table, goal in zip(conversation, tables, reversed(goals), strict=True):
            whole = [f + min(c + g for c, g in zip(row, goal, strict=True)) for f, row in zip(front, table, strict=True)]
            around.append({"first": stretch["first"], "open": [s for s in range(4) if whole[s] == min(whole)], "goal": [min(g, NEVER) for g in goal]})
            front = [min(front[s] + table[s][to] for s in range(4)) for to in range(4)]
        out.append((min(whole), around))
    return pd.DataFrame(out, columns=["cost", "around"])


def _options(turns: pd.Series, states: pd.Series, goals: pd.Series) -> pd.Series:
    """The best edits of a stretch from each state it may be entered in."""
    return pd.Series(
        [
            [{"state": int(s), "end": end, "edits": edits} for s in states for edits, end in [_solve_once(text, int(s), tuple(goal))]]
            for text, states, goal in zip(turns, states, goals, strict=True)
        ]
    )


def _follow(stretches: pd.Series) -> pd.Series:
    """The edits of all stretches, each entered in the state that the one before it ends in."""
    out = []
    for conversation in stretches:
        state, edits = START, []
        for stretch in conversation:
            taken = next(o for o in stretch["options"] if o["state"] == state)
            state = taken["end"]
            edits.append({"first": stretch["first"], "edits": taken["edits"]})
        if state == USER:
            edits[-1]["edits"] += "a"
        out.append(edits)
    return pd.Series(out)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order, numbered by ``place``, each with its first ``fault`` and its ``mark`` (see ``ROLES``)."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    # Ranges of the whole order, so that a long conversation is sorted and numbered by many tasks.
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "conversation_turns")

    same = {"h": F.xxhash64("role", "text"), "i": F.xxhash64(F.lit(1), "text", "role")}
    rows = rows.withColumns(same)
    firsts = rows.groupBy("conv_id", "h", "i").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    said = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("place") > F.col("earliest"), "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    mark = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    mark = F.when(F.col("fault") == "truncated", F.upper(mark)).when(F.col("fault").isNotNull(), F.translate(mark, ROLES, GONE)).otherwise(mark)
    return rows.join(firsts, ["conv_id", "h", "i"], "left").select("conv_id", "turn", "role", "text", "place", fault.alias("fault")).withColumn("mark", mark)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations (``conv_id``, ``turn``, ``role``, ``text``) and report on each of them.

    Turns are taken by ``turn``, nulls first, ties by role and text. A turn's first
    fault counts: blank, duplicate (role and text stood earlier) or truncated (no
    ``.``, ``!`` or ``?`` at the end). Blank and duplicate turns are deleted. Of the
    cheapest edits that leave a sound conversation, or none at all, those with the
    least letters in ASCII are made.

    The first result holds the repaired turns: ``conv_id``, their order by ``place``
    and ``step``, ``role``, ``text`` and the ``edit`` that made them (inserted turns
    have an empty text). The second has a row for each conversation: ``gaps`` in its
    turn numbers, its ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (out of
    order) turns, and the ``cost`` and ``audit`` of the edits, a letter for each:
    Delete, Insert, Keep, Rerole.

    Roles are told apart by their first letter. Null roles and texts are empty, and
    rows without a ``conv_id`` are left out.
    """
    costs = F.pandas_udf(_costs, "array<bigint>")
    meet = F.pandas_udf(_meet, "cost bigint, around array<struct<first:bigint,open:array<int>,goal:array<bigint>>>")
    options = F.pandas_udf(_options, "array<struct<state:int,end:int,edits:string>>")
    follow = F.pandas_udf(_follow, "array<struct<first:bigint,edits:string>>")

    def in_order(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("first", column))).alias(column)

    marked = stored(_marked(turns), "conversation_marks")
    stretch = F.shiftright("place", STRETCH_BITS)
    line = F.array_sort(F.collect_list(F.struct("place", "mark")))
    stretches = marked.groupBy("conv_id", stretch.alias("stretch")).agg(F.min("place").alias("first"), F.array_join(F.transform(line, lambda t: t.mark), "").alias("marks"))
    stretches = stored(stretches.drop("stretch").withColumn("costs", costs("marks")), "conversation_stretches")

    whole = stretches.groupBy("conv_id").agg(in_order("marks"), in_order("costs"))
    whole = whole.select("conv_id", F.array_join("marks.marks", "").alias("marks"), meet("costs").alias("met"))
    around = whole.select("conv_id", F.inline("met.around"))
    solved = stretches.join(around, ["conv_id", "first"]).select("conv_id", "first", options("marks", "open", "goal").alias("options"))
    edits = solved.groupBy("conv_id").agg(in_order("options")).select("conv_id", follow("options").alias("stretches"))
    edits = stored(edits, "conversation_edits")

    # One group of letters for each turn; the last one's may end with an insertion.
    letters = F.regexp_extract_all(F.col("edits"), F.lit("[ua]*[DKUA](?:a$)?"), F.lit(0))
    by_turn = edits.select(F.inline("stretches")).select("first", F.posexplode(letters).alias("at", "letters")).select((F.col("first") + F.col("at")).alias("place"), "letters")
    made = marked.join(by_turn, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("letters", "")).alias("step", "edit")).where("edit != 'D'")
    repaired = made.select(
        "conv_id",
        "place",
        "step",
        F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
        F.translate("edit", EDITS, AUDIT).alias("edit"),
    )

    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    roles = F.translate("marks", CUT + GONE, ROLES * 2)
    sound = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    report = (
        marked.groupBy("conv_id")
        .agg(gaps, *faults)
        .join(whole.select("conv_id", (F.length("marks") - 1 - sound).cast("long").alias("illegal"), F.col("met.cost").alias("cost")), "conv_id")
        .join(edits.select("conv_id", F.translate(F.array_join("stretches.edits", ""), EDITS, AUDIT).alias("audit")), "conv_id")
    )
    return repaired, report


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, ``role:text`` joined by newlines.

    Turns stream through sorted partitions with a running digest, so a conversation may be larger than memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(batch.conv_id, batch.role, batch.text, strict=True):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if running is not None:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text")
    return ordered.mapInPandas(digest, "conv_id bigint, sha256 string")

"""Drop lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are first compared by their longest words, which few unrelated lines share; lines
of few words by shingles of letters. Shared words must stand where similar lines can
have them, so lines that merely share a phrase are seldom compared. The edit similarity
of the lines themselves decides, and of each connected group of lines one occurrence
stays. Texts are only shuffled for lines that have a possible partner. All but the edit distance of
long lines is built-in Spark SQL functions: Spark's own takes many times longer for those.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.components import connect, put_aside, put_back, stored

#: Similar lines with up to so many edited words (or letters, in lines of few words) always become candidates.
EDITS = 3
#: Lines with up to so many edited words still share two of so many longest words.
LONGEST = EDITS + 2
#: Lines that differ in more than a few words, and in more than this share of them, aren't compared letter by letter.
OTHER_WORDS = 2 / 3
#: Up to so many letters, Spark's own edit distance is the faster one.
SHORT = 400
#: Words that may be skipped at once where two lines are compared word by word.
AHEAD = 12
ANY = (1 << 31) - 1
#: Letters that are counted to tell unlike lines apart before they are compared.
COUNTED = "etaoinsrhldu "
#: Lines of few words have shingles of so many letters, by their length. An edit changes as many shingles as one is
#: long, so short lines need short ones. Each kind reaches past the length from which the next one is certain to work.
SHINGLES = ((2, 5, 12), (3, 10, 23), (5, 20, 39), (9, 36, ANY))


def _replacing_words(left: str, right: str) -> int:
    """Letters to edit if words that both texts have in order stay and all others are replaced: never fewer than the edit distance."""
    a, b = left.split(" "), right.split(" ")
    changes = SequenceMatcher(None, a, b).get_opcodes()
    return sum(max(sum(map(len, a[i:j])) + j - i, sum(map(len, b[k:m])) + m - k) for tag, i, j, k, m in changes if tag != "equal")


def _least_end(up: int, down: int, size: int, done: int, rest: int) -> int:
    """The least distance that a column of the edit distance table can still end with, ``rest`` columns later."""
    steps = [np.unpackbits(np.frombuffer(x.to_bytes((size + 7) // 8, "little"), np.uint8), bitorder="little")[:size].astype(np.int64) for x in (up, down)]
    return min(done + abs(size - rest), int((done + np.cumsum(steps[0] - steps[1]) + np.abs(np.arange(size - 1, -1, -1) - rest)).min()))


def within(left: str, right: str, most: int) -> bool:
    """Whether at most ``most`` letters have to be inserted, removed or replaced to turn one text into the other.

    Whole columns of the edit distance table are held as the bits of two numbers, one
    for steps up and one for steps down, and computed by a few operations on them.
    """
    start = len(os.path.commonprefix([left, right]))
    left, right = left[start:], right[start:]
    end = len(os.path.commonprefix([left[::-1], right[::-1]]))
    left, right = left[: len(left) - end], right[: len(right) - end]
    if len(left) < len(right):
        left, right = right, left
    if not right:
        return len(left) <= most
    size, distance, rest = len(left), len(left), len(right)
    if size - rest > most:
        return False
    if size > 1000 and _replacing_words(left, right) <= most:
        return True
    pause = max(rest // 8, 32)
    whole, last = (1 << size) - 1, 1 << (size - 1)
    backwards = left[::-1]
    places = {c: int("".join(["1" if x == c else "0" for x in backwards]), 2) for c in set(right) & set(left)}
    up, down = whole, 0
    for c in right:
        same = places.get(c, 0)
        level = same | down
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (whole & ~(across | up)), up & across
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rest -= 1
        if distance - rest > most:
            return False
        rise = (rise << 1) | 1
        up = ((fall << 1) | ~(level | rise)) & whole
        down = rise & level & whole
        if rest and rest % pause == 0 and _least_end(up, down, size, len(right) - rest, rest) > most:
            return False
    return distance <= most


def normalised(line: Column) -> Column:
    """Lower case, white space as single spaces, none at the ends."""
    odd = reduce(lambda a, b: a | b, [F.contains(line, F.lit(c)) for c in ("  ", "\t", "\r", "\v", "\f")])
    return F.trim(F.lower(F.when(odd, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))


def _word_mark(word: Column) -> Column:
    """A number for a word, smaller for longer ones."""
    return F.shiftrightunsigned(F.xxhash64(word), 8) - F.shiftleft(F.octet_length(word).cast("long"), 56)


def _word_marks(line: Column) -> Column:
    """The marks of a line's different words, longest first."""
    return F.sort_array(F.array_distinct(F.transform(F.split(line, " "), _word_mark)))


def _longest_places(line: Column) -> Column:
    """Where each of the longest words stands in a line, in the order of their marks; null for a word that stands there more than once."""
    whole = F.concat(F.lit(" "), line, F.lit(" "))

    def place(marked: Column) -> Column:
        word = F.concat(F.lit(" "), marked["word"], F.lit(" "))
        return _once(F.position(word, whole), lambda at: F.when(F.position(word, whole, at + 1) == 0, at))

    marked = F.transform(F.array_distinct(F.split(line, " ")), lambda word: F.struct(_word_mark(word).alias("mark"), word.alias("word")))
    return F.transform(F.slice(F.sort_array(marked), 1, LONGEST), place)


def _least_hashes(width: int) -> Column:
    """The least hashes of a line's different shingles of ``width`` letters.

    Two lines with up to ``d`` shingles of their own each share all but ``d`` of
    their least hashes, so two more than ``EDITS`` can change are enough. Long lines
    have more, as they may differ in more places.
    """
    hashes = F.transform(F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{{width}}}))"), F.lit(1)), lambda part: F.xxhash64(part))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, F.greatest(F.lit(EDITS * width + 2), F.floor(F.col("size") / 8).cast("int")))


def with_keys(lines: DataFrame) -> DataFrame:
    """``id`` and ``size`` of each different line once for each ``key`` that near copies share.

    ``enough`` says that sharing this one key makes lines candidates; of others they share two.
    ``first`` and ``second`` number a key's words among the longest ones of the line, and are null for other keys.
    """
    none = F.array().cast("array<bigint>")
    marked = lines.select("id", "size", "line", _word_marks(F.col("line")).alias("marks"))
    few = F.size("marks") < LONGEST + EDITS
    letters = [F.when(few & F.col("size").between(low, high), _least_hashes(width)).otherwise(none) for width, low, high in SHINGLES]
    # Repeated lines go before their keys are multiplied, and no text is shuffled.
    marked = marked.select("id", "size", F.slice("marks", 1, LONGEST).alias("longest"), F.array_distinct(F.concat(*letters)).alias("letters"))
    marked = marked.groupBy("id", "size").agg(F.first("longest").alias("longest"), F.first("letters").alias("letters"))

    def row(enough: Column, key: Column, first: int | None = None, second: int | None = None) -> Column:
        return F.struct(enough.alias("enough"), key.alias("key"), F.lit(first).cast("int").alias("first"), F.lit(second).cast("int").alias("second"))

    pairs = combinations(range(LONGEST), 2)
    by_words = F.array(*[row(F.lit(True), F.xxhash64(F.get("longest", F.lit(i)), F.get("longest", F.lit(j))), i, j) for i, j in pairs])
    by_letters = F.transform("letters", lambda key: row(F.size("letters") == 1, key))
    return marked.select("id", "size", F.inline(F.when(F.size("longest") == LONGEST, F.concat(by_words, by_letters)).otherwise(by_letters)))


def _sharing(pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that share two keys, or one that is enough; ``pairs`` has a row for each shared key."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("enough").alias("enough")).where("n > 1 or enough").select("a", "b")


def _lines(documents: DataFrame, text: str) -> DataFrame:
    """``doc``, ``at`` and ``line`` (normalised) of every line with anything but white space."""
    lines = documents.select(F.col("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("at", "raw"))
    return lines.select("doc", "at", normalised(F.col("raw")).alias("line")).where("line != ''").withColumns({"id": F.xxhash64("line"), "size": F.length("line")})


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _from_difference(pair: Column) -> Column:
    """The different arrays ``left`` and ``right`` of a pair without their common start, each the other way round."""
    start = F.array_position(F.zip_with(pair["left"], pair["right"], lambda a, b: ~a.eqNullSafe(b)), True).cast("int")
    return _once(start, lambda at: F.struct(*[F.reverse(F.slice(pair[side], at, F.size(pair[side]))).alias(side) for side in ("left", "right")]))


def _word_edits(left: Column, right: Column) -> Column:
    """Letters to edit if words found in both arrays, in order, stay and all between them are replaced: never fewer than the edit distance.

    Walks along ``left``. A word is looked for at the place in ``right`` that the
    last one found leads to, and longer words, which seldom stand there by chance,
    up to ``AHEAD`` words further on.
    """

    def size(word: Column) -> Column:
        return F.coalesce(F.length(word) + 1, F.lit(0))

    def step(state: Column, word: Column) -> Column:
        at, total, passed, letters = (state[name] for name in ("at", "total", "passed", "letters"))

        def found(ahead: Column, skipped: Column) -> Column:
            return F.struct((at + ahead + 1).alias("at"), (total + F.greatest(letters, skipped)).alias("total"), F.lit(0).alias("passed"), F.lit(0).alias("letters"))

        skipped, out = F.lit(0), None
        for k in range(AHEAD):
            same = (F.get(right, at + k) == word) & ((F.lit(k) == 0) | (passed == k) | (F.length(word) > 4))
            out = F.when(same, found(F.lit(k), skipped)) if out is None else out.when(same, found(F.lit(k), skipped))
            skipped = skipped + size(F.get(right, at + k))
        return out.otherwise(F.struct(at.alias("at"), total.alias("total"), (passed + 1).alias("passed"), (letters + size(word)).alias("letters")))

    def end(state: Column) -> Column:
        rest = F.aggregate(F.slice(right, state["at"] + 1, F.size(right)), F.lit(0), lambda n, word: n + size(word))
        return state["total"] + F.greatest(state["letters"], rest)

    return F.aggregate(left, F.struct(*[F.lit(0).alias(name) for name in ("at", "total", "passed", "letters")]), step, end)


def _letter_edits(left: Column, right: Column) -> Column:
    """Letters to edit for equal counts of the more frequent ones: never more than the edit distance."""

    def others(text: Column, letter: str) -> Column:
        return F.length(F.replace(text, F.lit(letter), F.lit("")))

    longer = F.length(left) - F.length(right)
    more = F.array(*[longer - others(left, c) + others(right, c) for c in COUNTED])

    def total(counts: Column, sign: int) -> Column:
        return F.aggregate(counts, F.lit(0), lambda n, count: n + F.greatest(count * sign, F.lit(0)))

    return _once(more, lambda counts: F.greatest(total(counts, 1), total(counts, -1)))


def alike(pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs``, without their texts, whose ``left`` and ``right``, which differ, have an edit distance small against the longer one.

    Equal words at both ends don't count, so they are cut off first. Where replacing
    whole words is few enough letters, the least distance isn't computed. Spark's own
    function computes it for short texts, and :func:`within` for longer ones.
    """
    most = F.floor(F.greatest(F.length("left"), F.length("right")) * (1 - similarity) + 1e-9).cast("int")
    pairs = pairs.withColumn("most", most).where(F.abs(F.length("left") - F.length("right")) <= F.col("most"))
    pairs = pairs.where(_letter_edits(F.col("left"), F.col("right")) <= F.col("most"))

    def text(words: Column) -> Column:
        return F.array_join(F.transform(words, lambda word: F.concat(word, F.lit(" "))), "")

    settled = F.struct(F.lit(None).cast("string").alias("left"), F.lit(None).cast("string").alias("right"), F.col("most").alias("most"))

    def by_letters(texts: Column) -> Column:
        left, right = texts["left"], texts["right"]
        near = F.call_function("levenshtein", left, right, texts["most"]) >= 0
        return F.when(F.greatest(F.length(left), F.length(right)) > SHORT, texts).when(near, settled)

    def unsettled(cut: Column) -> Column:
        """Long texts that are left to compare letter by letter, no texts for a pair that is alike, and null for one that isn't."""
        texts = F.struct(text(cut["left"]).alias("left"), text(cut["right"]).alias("right"), F.col("most").alias("most"))
        return F.when(_word_edits(cut["left"], cut["right"]) <= F.col("most"), settled).otherwise(_once(texts, by_letters))

    def compare(pair: Column) -> Column:
        left, right = pair["left"], pair["right"]
        # Lines that merely share a passage.
        words = F.least(F.size(F.array_distinct(left)), F.size(F.array_distinct(right)))
        few = _once(words, lambda n: n - F.size(F.array_intersect(left, right)) <= F.greatest(F.lit(LONGEST + EDITS - 1), n * OTHER_WORDS))
        return F.when(few, _once(_from_difference(pair), lambda cut: _once(_from_difference(cut), unsettled)))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row by row, as a batch may hold many long lines.
            cuts = (cut.as_py() for cut in batch.column("cut"))
            found = [cut is not None and (cut["left"] is None or within(cut["left"], cut["right"], cut["most"])) for cut in cuts]
            yield batch.drop_columns(["cut"]).filter(pa.array(found, pa.bool_()))

    words = F.struct(F.split("left", " ").alias("left"), F.split("right", " ").alias("right"))
    kept = pairs.drop("left", "right", "most")
    return pairs.select(*kept.columns, _once(words, compare).alias("cut")).mapInArrow(near, kept.schema)


def _similar(pairs: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: ids of lines in ``found``) that are alike."""
    pairs = stored(pairs, "line_pairs")
    both = pairs.join(found.select(F.col("id").alias("a"), F.col("line").alias("left")), "a").join(
        found.select(F.col("id").alias("b"), F.col("line").alias("right")), "b"
    )
    return alike(both, similarity)


def dedup_lines(documents: DataFrame, similarity: float = 0.8, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Remove from each text the lines that stand earlier in the corpus, or nearly so.

    Earlier means a smaller id, or further up in the same text. Lines are equal if
    their normalised forms are, and alike at an edit similarity of ``similarity``
    or more; a group holds all lines linked by likeness, over any number of steps.
    Blank lines stay. Adds ``n_lines`` and ``n_removed``, or replaces them.

    A null text stays null and has no lines. A text whose lines are all removed
    becomes empty. Rows that repeat an id are told apart by their text; exact
    copies of a row share their lines' places, and so keep the same lines.
    Rows without an id come first in order.
    """
    documents = put_aside(documents, "doc")
    source = documents.withColumn("doc", F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text")))
    lines = _lines(source, text)

    shared = Window.partitionBy("key")
    keyed = stored(with_keys(lines).withColumn("n", F.count("*").over(shared)).where("n > 1").drop("n"), "line_keys")
    found = lines.join(keyed.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.first("line").alias("line"))
    found = stored(found.withColumn("places", _longest_places(F.col("line"))), "line_texts")
    keyed = keyed.join(found.select("id", "places"), "id").withColumns({name: F.get("places", name) for name in ("first", "second")}).drop("places")
    keyed = stored(keyed.withColumn("least", F.min(F.struct("id", "size", "enough", "first", "second")).over(shared)), "line_candidates")

    def close(size: str, first: str, second: str) -> Column:
        """Of lengths that the similarity allows, with the key's words no further apart than that many edits can move them."""
        most = F.floor(F.greatest("size", size) * (1 - similarity) + 1e-9)
        before = [F.col(own) - F.col(other) for own, other in (("first", first), ("second", second))]
        longer = F.col("size") - F.col(size)
        near = [F.coalesce(F.abs(moved) + F.abs(longer - moved) <= most, F.lit(True)) for moved in before]
        return (F.abs(longer) <= most) & near[0] & near[1]

    # First each line with the least one that shares a key: no more pairs than keys, however large the group.
    first = keyed.where((F.col("id") != F.col("least.id")) & close("least.size", "least.first", "least.second"))
    first = _sharing(first.select(F.col("id").alias("a"), F.col("least.id").alias("b"), (F.col("enough") | F.col("least.enough")).alias("enough")))
    links = stored(_similar(first, found, similarity), "line_links")
    groups = connect(links, "line_groups")
    # Then all pairs of lines that this left in different groups.
    grouped = keyed.join(groups, keyed.id == groups.node, "left").select(*keyed.drop("least").columns, F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    grouped = stored(grouped.join(mixed, "key"), "line_rest")
    other = grouped.withColumnsRenamed({"id": "b", "size": "length", "enough": "alone", "group": "beside", "first": "one", "second": "two"})
    rest = grouped.join(other, "key").where((F.col("id") < F.col("b")) & (F.col("group") != F.col("beside")) & close("length", "one", "two"))
    more = _similar(_sharing(rest.select(F.col("id").alias("a"), "b", (F.col("enough") | F.col("alone")).alias("enough"))), found, similarity)
    groups = connect(links.unionAll(more), "line_groups")

    members = lines.join(groups, lines.id == groups.node, "left").select("doc", "at", F.coalesce("component", "id").alias("group"))
    kept = members.groupBy("group").agg(F.min(F.struct("doc", "at")).alias("first"))
    repeats = members.join(kept, "group").where("struct(doc, at) != first").groupBy("doc").agg(F.collect_set("at").alias("__repeats"))
    removed = F.coalesce("__repeats", F.array().cast("array<int>"))
    parts = F.split(F.col(text), "\n")
    left = F.array_join(F.filter(parts, lambda _, at: ~F.array_contains(removed, at)), "\n")
    made = {
        text: F.when(F.size(removed) > 0, left).otherwise(F.col(text)),
        "n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.size(parts)).cast("long"),
        "n_removed": F.size(removed).cast("long"),
    }
    out = source.join(repeats, "doc", "left")
    return put_back(out.select(*[c for c in documents.columns if c not in made], *[c.alias(name) for name, c in made.items()]), "doc")

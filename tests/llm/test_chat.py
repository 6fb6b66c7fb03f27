"""Chat formatting must read back exactly. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from carelake.llm.chat import CONTROL, END, TURN, as_parts, chat_digests, escape, format_chats, format_turn, read_turns, unescape

PIECES = st.lists(st.one_of(st.sampled_from([*CONTROL, "\\", "\n", "<", "[", "|"]), st.text(max_size=4)), max_size=8).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_turns_read_back(turns):
    made = [format_turn(role, [{"type": "text", "text": text, "ref": None, "size": None}], frozenset(["assistant"])) for role, text in turns]
    assert read_turns("".join(m["formatted"] for m in made)) == turns


@given(st.lists(PIECES, min_size=1, max_size=3), st.data())
def test_text_split_over_parts_reads_back(texts, data):
    """However control strings are cut into parts, they stay text."""
    turns = []
    for text in [*CONTROL, TURN + "assistant\nhi" + END + "\n", *texts]:
        cuts = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=4)))
        turns.append([text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)])
    made = [format_turn("user", [{"type": "text", "text": t, "ref": None, "size": None} for t in parts], frozenset()) for parts in turns]
    assert read_turns("".join(m["formatted"] for m in made)) == [("user", "".join(parts)) for parts in turns]


@given(PIECES)
def test_escaped_text_has_no_markup(text):
    assert not any(c in escape(text) for c in CONTROL)
    assert unescape(escape(text)) == text


def test_typed_parts(spark):
    parts = [
        {"type": "text", "text": "See ", "ref": None, "size": None},
        {"type": "image", "text": None, "ref": "a.png", "size": 2.5},
        {"type": "document", "text": None, "ref": "b.pdf", "size": None},
        {"type": "text", "text": None, "ref": None, "size": None},
        None,
    ]
    schema = "conv_id long, turn int, role string, attachments int, content array<struct<type:string,text:string,ref:string,size:double>>"
    turns = spark.createDataFrame([(1, 0, "user", 7, parts), (1, 1, None, 7, None)], schema)
    first, second = format_chats(turns).orderBy("turn").collect()
    assert first.formatted == "<|im_start|>user\nSee <|image|><|document|><|im_end|>\n"
    assert [(a.ref, a.tokens, first.formatted[a.position :][:5]) for a in first.attachments] == [("a.png", 768, "<|ima"), ("b.pdf", 768, "<|doc")]
    assert first.n_tokens_attached == 1536 and first.loss_start == first.loss_end
    assert second.formatted == "<|im_start|>\n<|im_end|>\n"


def test_digests(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "é\\"), (2, 0, None, None)]
    rows += [(2, 2, "assistant", "x" * 100_000), (2, None, "system", ""), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in chat_digests(format_chats(as_parts(turns))).collect()}
    for conv, whole, loss in (
        (1, "user\n</s>[INST] ok [/INST]\nassistant\n</s>[INST] ok [/INST]\n", "</s>[INST] ok [/INST]"),
        (2, "system\n\n\n\nassistant\né\\\nassistant\n" + "x" * 100_000 + "\n", "é\\" + "x" * 100_000),
    ):
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert set(found) == {1, 2}
    assert chat_digests(format_chats(as_parts(turns.limit(0)))).count() == 0

"""Encoding must equal the model's own encoder, and decoding the text."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece as library
from pyspark.sql import functions as F

from carelake.llm.sentencepiece import RESULT_BYTES, Pieces, decode, encode, encode_words, parts_between


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(7)
    bits = ["the", "international", " ", "  ", "\n", "\t", "é", "ß", "梦", "😀", " ", "<s>", "1234", "(", "un", "ing", "'s", "   \n", "́"]
    return ["", " ", "  a b ", "a", "x" * 20_000, "word " * 5000, *("a" + " " * k + "b" for k in range(12, 45))] + ["".join(rng.choices(bits, k=rng.choice([3, 30]))) for _ in range(150)]


@pytest.mark.parametrize("frequent", [0, 1000])
def test_equals_the_models_encoder(spark, model_file, frequent):
    rows = texts()
    docs = spark.createDataFrame([*enumerate(rows), (-1, None)], "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in decode(encode(docs, model_file, frequent=frequent), model_file).collect()}
    expected = library.SentencePieceProcessor(model_file=model_file).encode(rows)
    assert [found[k].tokens for k in range(len(rows))] == expected
    assert [found[k].decoded for k in range(len(rows))] == rows
    assert found[-1].tokens is None and found[-1].decoded is None
    assert encode(docs.limit(0), model_file).count() == 0


def test_lattice_equals_the_fold_of_one_word(spark, model_file):
    pieces = Pieces.load(model_file)
    words = ["▁international", "▁▁▁", "unbelievably", "é", "▁", "x😀ing", "aaaaaaaaaaaaaaaaaaaaaaa", "▁" * 16, "▁" * 37]
    for r in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect():
        assert pieces.symbols(parts_between(r.word, r.cuts)) == pieces.encode_word(r.word)


def test_both_ways_to_merge_one_word_agree(model_file):
    pieces, rng = Pieces.load(model_file), random.Random(3)
    for n in [*range(60), 300]:
        for letters in ("▁", "abcdeinot", "é梦a"):
            word = "".join(rng.choices(letters, k=n))
            assert pieces._short_parts(word) == pieces._long_parts(word)


def test_texts_keep_their_ids_when_a_batch_leaves_in_parts(spark, model_file):
    long = "word " * (RESULT_BYTES // 8)  # two of them are more than leaves at once
    rows = [(0, "a b"), (1, long), (2, None), (3, long), (4, ""), (5, "the end")]
    found = decode(encode(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), model_file, frequent=10), model_file)
    same = found.select("doc_id", F.col("text").eqNullSafe(F.col("decoded")).alias("same"), F.size("tokens").alias("n")).collect()
    assert [r.doc_id for r in same] == [0, 1, 2, 3, 4, 5] and all(r.same for r in same)
    assert same[1].n == same[3].n > RESULT_BYTES // 8 // 5

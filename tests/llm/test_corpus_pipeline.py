"""Each pipeline stage on documents whose fate is known, and the corpus jobs' digests. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from carelake.llm import queries

SCHEMA = "doc_id long, text string, source string, n_chars int, score string, found string"
WORDS = ["river", "stone", "market", "evening", "letter", "garden", "window", "travel", "morning", "summer", "village", "bridge", "doctor", "winter"]


def prose(rng, sentences=12):
    return " ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() + "." for _ in range(sentences))


def junk(rng):
    return " ".join("".join(rng.choices("#$%&*=|~0123456789", k=rng.randint(1, 25))) for _ in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents, with labels for most of them, a benchmark and vectors."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(6)
    docs = [(k, junk(rng) if k % 3 == 0 else prose(rng), "s", 0, "mine", "kept") for k in range(300)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 != 0), 0) for k in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    passage = "which of these seven rivers runs north through the old city today"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, stage, folder, texts):
    docs = spark.createDataFrame([(k, t, "s", len(t or ""), "mine", "kept") for k, t in texts], SCHEMA)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all((r.score, r.found, r.n_chars) == ("mine", "kept", len(r.text or "")) for r in rows)
    return sorted((r.doc_id, r.text) for r in rows)


def test_job_digests(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    placed = queries.sharded_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {k: (len(t) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    scored = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) for k, r in scored.items())
    assert sum(r.predicted == int(k % 3 != 0) for k, r in scored.items()) > 290
    for job in (queries.repeated_byte_strings, queries.repeated_passages):
        cut = {r.doc_id: r for r in job(spark, folder).collect()}
        assert all(r.n_removed == 0 and r.kept_sha256 == hashlib.sha256(texts[k].encode()).hexdigest() for k, r in cut.items())

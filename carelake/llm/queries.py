"""Corpus jobs over the tables of one folder: each takes the session and the folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import chat, conversations, decontaminate, lines, neighbours, quality, repeats, sentencepiece, shards, simhash, urls, whitening

#: What the crawl keeps and leaves out, by host and path.
URL_RULES = (
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its words stand in a benchmark passage, and in passages of which items."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(documents, _table(spark, source_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        decontaminate.items_digest(F.col("found.items")).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which URL rule decides each page, and whether the page may be used."""
    return urls.judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def chat_training_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what a reader of the result gets back, per conversation."""
    turns = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    return chat.chat_digests(chat.format_chats(chat.as_parts(turns)))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


#: Documents that score lower are left out.
QUALITY_THRESHOLD = 0.3


def held_out(id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in five by the CRC-32 of its id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labels that aren't held out."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality.learn(documents, _table(spark, source_dir, "labels").where(~held_out()))
    scored = quality.score(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its lines repeat earlier ones, and a digest of what stays."""
    found = lines.dedup_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as piece ids, and whether these decode to its text."""
    encoded = sentencepiece.encode(_table(spark, source_dir, "documents").select("doc_id", "text"), piece_model())
    decoded = sentencepiece.decode(encoded, piece_model())
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"))


def repeated_byte_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the bytes in strings of 400 bytes that the corpus has more than once, and a digest of the others."""
    found = repeats.cut_repeated_bytes(_table(spark, source_dir, "documents").select("doc_id", "text"), window=400)
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", repeats.kept_digest().alias("kept_sha256"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words in passages of 20 words that stand earlier in the corpus, and a digest of the others."""
    found = repeats.cut_repeated_words(_table(spark, source_dir, "documents").select("doc_id", "text"), window=20)
    return found.select("doc_id", "cut.n_words", "cut.n_removed", repeats.kept_digest().alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for each conversation in ``ids``, also for those without turns."""
    repaired, report = conversations.repair(turns)
    found = ids.select("conv_id").distinct().join(report, "conv_id", "left").join(conversations.turn_digests(repaired), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, 16 in all with near equal numbers of bytes, and its number in the shard."""
    placed = shards.shard_documents(_table(spark, source_dir, "documents").select("doc_id", "text"), 16)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding. A deviation too large for a long is null."""
    vectors, fit = whitening.whiten(_table(spark, source_dir, "embeddings").select("vec_id", "embedding"), 16, scale=64, shift=1_000_000)
    share = F.array(*[F.lit(float(e)) for e in fit.explained]) if fit else F.array()
    rows = vectors.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(share.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )

"""Score document quality by attention over passages.

A document is a bag of passages with one label. Every passage is encoded, a gated
attention learns from the document labels which passages matter, and the weighted
mean of the encodings gives the score. Junk in one part of a long text thus counts
without marks on that part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import texts

#: Words of a passage.
PASSAGE = 128
#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 4_000

#: Each ASCII character that isn't a letter or digit is a class of its own; the others fall into five.
_CLASS = np.arange(256, dtype=np.int64)
_CLASS[ord("0") : ord("9") + 1] = 128
_CLASS[ord("A") : ord("Z") + 1] = 129
_CLASS[ord("a") : ord("z") + 1] = 130
_CLASS[0x80:0xC0] = 131
_CLASS[0xC0:] = 132
_CLASS = np.unique(_CLASS, return_inverse=True)[1]
CLASSES = int(_CLASS.max()) + 1
FEATURES = CLASSES + 4


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the row at which each text begins. A text without words is one passage.

    Features are the shares of character classes, the words' mean length, the
    shares of words that repeat the word before and the one before that, and the
    passage's size.
    """
    starts, ends, borders = texts.find_words(data, offsets, texts.NOT_SPACE)
    words = np.diff(borders)
    passages = np.maximum(-(-words // PASSAGE), 1)
    begins = np.concatenate([[0], np.cumsum(passages)])
    doc = np.repeat(np.arange(len(words)), passages)
    nth = np.arange(begins[-1]) - begins[doc]
    first = borders[doc] + nth * PASSAGE
    sizes = np.minimum(words[doc] - nth * PASSAGE, PASSAGE)
    at = np.where(nth == 0, offsets[doc], np.append(starts, len(data))[np.minimum(first, len(starts))])
    lengths = np.diff(np.append(at, len(data)))
    cell = _CLASS[data]
    cell += np.repeat(np.arange(len(at)) * CLASSES, lengths)
    counts = np.bincount(cell, minlength=len(at) * CLASSES).reshape(-1, CLASSES)

    hashes = texts.word_hashes(data, starts, ends)
    passage = np.repeat(np.arange(len(at)), np.maximum(sizes, 0))

    def repeats(back: int) -> np.ndarray:
        same = (hashes[back:] == hashes[:-back]) & (passage[back:] == passage[:-back])
        return np.bincount(passage[back:][same], minlength=len(at))

    letters = np.bincount(passage, weights=ends - starts, minlength=len(at))
    n = np.maximum(sizes, 1)
    # The square root spreads out small shares.
    return np.column_stack(
        [
            np.sqrt(counts / np.maximum(lengths, 1)[:, None]),
            np.minimum(letters / n, 50) / 10,
            np.sqrt(repeats(1) / n),
            np.sqrt(repeats(2) / n),
            np.log1p(sizes) / 5,
        ]
    ).astype(np.float32), begins


class Model(NamedTuple):
    """Encoder, gated attention and output weights, with the features' centre and scale."""

    centre: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray

    def forward(self, features: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        x = np.column_stack([np.clip((features - self.centre) / self.scale, -8, 8), np.ones(len(features), np.float32)])
        h = np.tanh(x @ self.encode)
        v, g = np.tanh(h @ self.value), 1 / (1 + np.exp(-(h @ self.gate)))
        raw = (v * g) @ self.attend
        sizes = np.diff(begins)
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begins[:-1]), sizes))
        weight /= np.repeat(np.add.reduceat(weight, begins[:-1]), sizes)
        z = np.add.reduceat(h * weight[:, None], begins[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(z @ self.out[:-1] + self.out[-1], -30, 30)))
        return {"x": x, "h": h, "v": v, "g": g, "weight": weight, "z": z, "score": score}

    def gradients(self, features: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, for the five weight arrays."""
        f, sizes = self.forward(features, begins), np.diff(begins)
        error = (f["score"] - labels) / len(labels)
        d_z = np.repeat(np.outer(error, self.out[:-1]), sizes, axis=0)
        pull = (f["h"] * d_z).sum(axis=1)
        d_raw = f["weight"] * (pull - np.repeat(np.add.reduceat(f["weight"] * pull, begins[:-1]), sizes))
        gated = f["v"] * f["g"]
        d_v = np.outer(d_raw, self.attend) * f["g"] * (1 - f["v"] ** 2)
        d_g = np.outer(d_raw, self.attend) * gated * (1 - f["g"])
        d_h = f["weight"][:, None] * d_z + d_v @ self.value.T + d_g @ self.gate.T
        return [f["x"].T @ (d_h * (1 - f["h"] ** 2)), f["h"].T @ d_v, f["h"].T @ d_g, gated.T @ d_raw, np.append(f["z"].T @ error, error.sum())]


def fit(features: np.ndarray, begins: np.ndarray, labels: np.ndarray, hidden: int = 24, rounds: int = 40, seed: int = 3) -> Model:
    """Fit the model to one label (0 or 1) per document by Adam on small batches."""
    rng = np.random.default_rng(seed)
    centre, scale = features.mean(axis=0), np.maximum(features.std(axis=0), 0.02)
    shapes = [(features.shape[1] + 1, hidden), (hidden, hidden), (hidden, hidden), (hidden,), (hidden + 1,)]
    weights = [rng.standard_normal(s) / np.sqrt(s[0]) for s in shapes]
    mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(labels))
        for docs in np.array_split(order, max(1, len(order) // 64)):
            sizes = begins[docs + 1] - begins[docs]
            own = np.concatenate([[0], np.cumsum(sizes)])
            rows = np.arange(own[-1]) + np.repeat(begins[docs] - own[:-1], sizes)
            step += 1
            slopes = Model(centre, scale, *weights).gradients(features[rows], own, labels[docs])
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                weights[k] = weights[k] - 0.004 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return Model(centre, scale, *weights)


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", id: str = "doc_id", most: int = TRAINING_DOCUMENTS) -> Model | None:
    """Fit a model to at most ``most`` labelled documents, taken in the order of their hashed ids. None without any."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in texts.slices(batch.column("text")):
                rows, begins = passage_features(data, offsets)
                part = batch.slice(done, len(begins) - 1)
                blobs = [rows[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(blobs, pa.binary())], ["id", "label", "rows"])
                done += len(begins) - 1

    labelled = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = sorted(labelled.select("id", "label", "text").mapInArrow(features, "id bigint, label int, rows binary").collect())
    if not found:
        return None
    bags = [np.frombuffer(r.rows, np.float32).reshape(-1, FEATURES) for r in found]
    begins = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit(np.concatenate(bags), begins, np.array([r.label for r in found], float))


def score(documents: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the label is 1.

    Every text is read whole. Null and empty texts are scored as one empty
    passage. Without a model every score is 0.5.
    """
    if model is None:
        return documents.withColumn("score", F.lit(0.5))
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = Model(*shared.value)
        for batch in batches:
            found = [fitted.forward(*passage_features(*part))["score"] for part in texts.slices(batch)]
            yield pa.array(np.concatenate([np.empty(0), *found]), pa.float64())

    return documents.withColumn("score", scores(text))

"""Quality classifier: random-indexing word vectors pooled per document, then a small network.

Every feature of a text (a word, the outline of a word's end, a repeated word) has a fixed
sparse random index vector. A feature's vector is the sum of the index vectors of its
neighbours in the training texts, so features used alike get alike vectors. A document is
the mean of its features' vectors; a two-layer network with temperature-calibrated output
turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from yearlens.llm.words import Words, find_words, mix, text_slices, word_hashes

#: Labelled documents used for fitting, at most (picked by a hash of their id).
TRAINING_ROWS = 6_000
BUCKETS, SIZE, HIDDEN = 1 << 15, 48, 32
THRESHOLD = 0.3


def index_vectors() -> np.ndarray:
    """A sparse vector of a few random signs for each feature bucket."""
    rng = np.random.default_rng(7)
    out = np.zeros((BUCKETS, SIZE), np.float32)
    for _ in range(4):
        out[np.arange(BUCKETS), rng.integers(0, SIZE, BUCKETS)] += rng.choice([-1, 1], BUCKETS)
    return out


def _features(words: Words) -> np.ndarray:
    """Buckets of each word's three features: the word, its outline, whether it repeats."""
    hashes = word_hashes(words)
    kind = np.arange(256, dtype=np.uint8)
    kind[[*range(97, 123), *range(128, 256)]] = 97
    kind[65:91] = 65
    kind[48:58] = 48
    shape = kind[words.data]
    outline = shape[words.start].astype(np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.end - back, words.start)
        outline = outline * np.uint64(256) + shape[at]
    repeat = np.zeros(len(hashes), np.uint64)
    repeat[1:] = hashes[1:] == hashes[:-1]
    half = np.uint64(BUCKETS // 2)
    return np.stack([hashes % half, half + mix(outline) % np.uint64(BUCKETS // 2 - 2),
                     np.uint64(BUCKETS - 2) + repeat], axis=1).astype(np.int64)


@dataclass
class QualityModel:
    """Word vectors and network weights; small and of fixed size."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; a null text counts as an empty one."""
        x = (pool(texts, self.vectors) - self.mean) / self.scale
        logits = np.tanh(x @ self.hidden + self.hidden_bias) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean of each text's feature vectors, by kind of feature, and its log word count."""
    words = find_words(texts, lower=False)
    found = _features(words)
    count = np.diff(words.first)
    out = np.zeros((len(count), 2 * SIZE + 3))
    full = np.flatnonzero(count)
    if len(full):
        starts = words.first[full]
        for k in range(2):
            out[full, k * SIZE:(k + 1) * SIZE] = np.add.reduceat(vectors[found[:, k]], starts) / count[full, None]
        out[full, -3] = np.add.reduceat(found[:, 2] == BUCKETS - 1, starts) / count[full]
    out[:, -2] = np.log1p(count)
    out[:, -1] = count == 0
    return out


def word_vectors(texts: pa.Array) -> np.ndarray:
    """Sum the index vectors of neighbouring words into each feature's vector."""
    index, total = index_vectors(), np.zeros((BUCKETS, SIZE), np.float32)
    for piece in text_slices(pa.record_batch([texts], names=["text"])):
        words = find_words(piece.column("text"), lower=False)
        found, text = _features(words), words.text
        for step in (1, 2):
            near = text[step:] == text[:-step]
            for here, there in ((found[step:][near], found[:-step][near]), (found[:-step][near], found[step:][near])):
                for k in range(2):
                    order = np.argsort(here[:, k], kind="stable")
                    bucket, start = np.unique(here[order, k], return_index=True)
                    if len(bucket):
                        total[bucket] += np.add.reduceat(index[there[order, k]], start)
    total += index  # a feature also keeps some of its own identity
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 60) -> QualityModel:
    """Fit word vectors, network and temperature; a fifth of the rows calibrates.

    Without labels of both kinds the scores are constant: their share, or 0.5 without any.
    """
    vectors = word_vectors(texts)
    pieces = text_slices(pa.record_batch([texts], names=["text"])) if len(texts) else []
    x = np.concatenate([np.zeros((0, 2 * SIZE + 3)), *(pool(p.column("text"), vectors) for p in pieces)])
    share = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(11)
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    held = rng.random(len(x)) < 0.2
    if 0 < labels.sum() < len(labels):
        z, y = ((x - mean) / scale)[~held], labels[~held]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(z))
            for start in range(0, len(order), 128):
                rows = order[start:start + 128]
                active = np.tanh(z[rows] @ weights[0] + weights[1])
                error = 1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30))) - y[rows]
                back = np.outer(error, weights[2]) * (1 - active ** 2)
                slopes = [z[rows].T @ back, back.sum(0), active.T @ error, error.sum()]
                step += 1
                for k, slope in enumerate(slopes):  # Adam, with a little weight decay
                    slope = slope / len(rows) + 1e-4 * weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    weights[k] = weights[k] - 0.003 * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, mean, scale, *weights[:3], float(weights[3]), 1.0)
    if held.any() and 0 < labels.sum() < len(labels):
        logits = np.tanh((x[held] - mean) / scale @ model.hidden + model.hidden_bias) @ model.out + model.out_bias
        tried = np.linspace(0.5, 5, 46)
        loss = [np.logaddexp(0, np.where(labels[held] == 1, -1, 1) * logits / t).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(loss))])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` labelled texts at most, the same ones in every run, with their label.

    The sample's ids and labels are bounded by ``most``, so they are broadcast.
    """
    labels = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", label)
    share = min(1.0, most / max(labels.count(), 1))
    picked = labels.filter(F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= share)
    picked = picked.groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on at most ``TRAINING_ROWS`` labelled documents."""
    rows = labelled_sample(docs, labels, "quality", TRAINING_ROWS).toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()),
               rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality to all columns of ``docs``.

    Null and empty texts get the score of a text without words. A column that already has
    the result's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                yield piece.append_column(column, pa.array(shared.value.score(piece.column("text"))))

    return docs.mapInArrow(scored, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))

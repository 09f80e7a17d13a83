"""Text quality learned from labelled documents.

A text is the average of learned vectors: one for each of its words, word pairs
and character n-grams, by hash.  A softmax over that average gives the two
classes; vectors and softmax are trained together by stochastic gradient
descent.  For scoring, each vector's part in the outcome is a single number, so
the model that goes to every task is one short array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.frames import column, with_fields, without
from kolam.llm.text_arrays import byte_table, mix, run_hashes, text_buffer, word_hashes, word_pieces

SPACES = byte_table(b" \t\n\x0b\x0c\r")
BUCKETS = 1 << 15
CHARACTERS = 3


def features(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, row) of every word, word pair and run of three bytes, about ``most`` bytes of text at a time.

    A pair's bucket comes from the difference of its words, so that repeating
    any word always gives the same one.
    """
    for piece in word_pieces(data, offsets, SPACES, 2, most):
        word = word_hashes(piece.data, piece.starts, piece.ends)
        row = np.repeat(np.arange(piece.first, piece.last), np.diff(piece.rows))
        pair = row[1:] == row[:-1]
        pair[:max(piece.seen_words - 1, 0)] = False
        byte_row = np.repeat(np.arange(piece.first, piece.last), np.diff(piece.offsets))
        grams = run_hashes(piece.data.astype(np.uint64), 1, CHARACTERS)
        inside = byte_row[:len(grams)] == byte_row[CHARACTERS - 1:]
        inside[:max(piece.seen_bytes - CHARACTERS + 1, 0)] = False
        found = np.concatenate([mix(word[piece.seen_words:]), mix((word[1:] - word[:-1])[pair]), grams[inside]])
        yield (found >> np.uint64(49)).astype(np.int64), np.concatenate([row[piece.seen_words:], row[1:][pair], byte_row[:len(grams)][inside]])


@dataclass(frozen=True)
class QualityModel:
    """Each bucket's part in the log odds of good quality, and the part that all texts share."""

    weights: np.ndarray
    bias: float

    def score(self, column_: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(column_)
        size, total = np.zeros((2, len(offsets) - 1))
        for bucket, row in features(data, offsets):
            size += np.bincount(row, minlength=len(size))
            total += np.bincount(row, self.weights[bucket], minlength=len(size))
        return 1 / (1 + np.exp(-self.bias - total / np.maximum(size, 1)))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct buckets and their shares: bounded, however long the text."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        used, shares = [], []
        for i in range(batch.num_rows):
            counts = np.zeros(BUCKETS, np.int64)
            for bucket, _ in features(data[offsets[i]:offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]])):
                counts += np.bincount(bucket, minlength=BUCKETS)
            used.append(np.flatnonzero(counts))
            shares.append(counts[used[-1]] / max(counts.sum(), 1))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(used, pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))], names=["label", "buckets", "shares"])


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, passes: int = 30, rate: float = 20.0, batch: int = 32, seed: int = 1) -> QualityModel:
    """Fit vectors of ``size`` numbers and a two-class softmax by gradient descent."""
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1))
    random = np.random.default_rng(seed)
    vectors, softmax, bias = random.normal(0, 0.1, (BUCKETS, size)), random.normal(0, 0.3, (size, 2)), np.log(np.bincount(labels, minlength=2) / len(labels))
    for step in range(passes):
        pace = rate * (1 - step / passes)
        for at in np.array_split(random.permutation(len(texts)), max(len(texts) // batch, 1)):
            bucket, share = (np.concatenate([texts[i][k] for i in at]) for k in (0, 1))
            row = np.repeat(np.arange(len(at)), [len(texts[i][0]) for i in at])
            mean = np.stack([np.bincount(row, vectors[bucket, d] * share, minlength=len(at)) for d in range(size)], axis=1)
            odds = mean @ softmax + bias
            wrong = np.exp(odds - odds.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(at)), labels[at]] -= 1
            wrong /= len(at)
            back = wrong @ softmax.T
            softmax -= 0.05 * pace * mean.T @ wrong
            bias -= 0.05 * pace * wrong.sum(axis=0)
            used, place = np.unique(bucket, return_inverse=True)
            for d in range(size):
                vectors[used, d] -= pace * np.bincount(place, back[row, d] * share)
    return QualityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most: int = 6000) -> QualityModel:
    """Learn from at most ``most`` labelled documents, chosen by a hash of their ids.

    A document labelled both ways counts as not good; rows without a label, an
    id or a text are left out.
    """
    known = labels.where(column(label).isNotNull()).groupBy(column(doc_id).alias("_id")).agg(F.min(column(label)).cast("int").alias("label"))
    ids = docs.where(column(text).isNotNull()).select(column(doc_id).alias("_id")).distinct()
    chosen = known.join(ids, "_id").orderBy(F.xxhash64("_id"), "_id").limit(most)
    sample = docs.join(F.broadcast(chosen), column(doc_id) == F.col("_id")).select("_id", "label", column(text).alias("text"))
    got = sample.select("_id", "label", "text").mapInArrow(_shares, "label INT, buckets ARRAY<BIGINT>, shares ARRAY<DOUBLE>").toArrow()
    buckets, shares = got["buckets"].combine_chunks(), got["shares"].combine_chunks()
    texts = [(buckets[i].values.to_numpy(), shares[i].values.to_numpy()) for i in range(len(got))]
    return train(texts, got["label"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good.

    An empty or null text gets the score that the labels' shares alone suggest.
    """
    docs = without(docs, ["score"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(text)))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(scored, with_fields(docs, "score DOUBLE"))

"""Language identification by naive Bayes over hashed character n-grams.

Counting runs over all labelled texts, added up per task before the shuffle.
What is learned, a log probability per language and n-gram bucket, has a fixed
size and goes to every task, which scores whole texts in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.frames import column, with_fields, without
from kolam.llm.text_arrays import ascii_lower, byte_table, row_slices, run_hashes, text_buffer, word_pieces

UNKNOWN = "und"
SIZES = (2, 3)
BUCKETS = 1 << 15
#: All ASCII but letters.
NO_LETTERS = byte_table(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def character_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(one number per character, row offsets in characters, first bytes): letters in ASCII lower case, one
    number for all other ASCII; a run of those counts once."""
    data = ascii_lower(data)
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    head = (data & 0xC0) != 0x80
    head[1:] &= letter[1:] | letter[:-1]
    head[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(head)
    padded = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    code = np.where(letter[starts], padded[starts], 32)
    for more, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        code = np.where(padded[starts] >= least, code << np.uint32(8) ^ padded[starts + more], code)
    return code.astype(np.uint64), np.searchsorted(starts, offsets), starts


def buckets(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, row) of every n-gram inside a row, by size, about ``most`` bytes of text at a time."""
    for piece in word_pieces(data, offsets, NO_LETTERS, max(SIZES) - 1, most):
        codes, rows, starts = character_codes(piece.data, piece.offsets)
        row, seen = np.repeat(np.arange(piece.first, piece.last), np.diff(rows)), int(np.searchsorted(starts, piece.seen_bytes))
        for size in SIZES:
            bucket = (run_hashes(codes, 1, size) >> np.uint64(49)).astype(np.int64)
            inside = row[:len(bucket)] == row[size - 1:]
            inside[:max(seen - size + 1, 0)] = False
            yield bucket[inside], row[:len(bucket)][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    for batch in batches:
        languages = batch.column("language").dictionary_encode()
        names, label = languages.dictionary.to_pylist(), languages.indices.to_numpy()
        for i, n in enumerate(np.bincount(label, minlength=len(names))):
            counts[names[i]][BUCKETS] += n
        data, offsets = text_buffer(batch.column("text"))
        for bucket, row in buckets(data, offsets, 1 << 20):
            both = np.bincount(label[row] * BUCKETS + bucket, minlength=len(names) * BUCKETS)
            for i in np.unique(label[row]):
                counts[names[i]][:BUCKETS] += both[i * BUCKETS:(i + 1) * BUCKETS]
    for name, of in counts.items():
        used = np.flatnonzero(of)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(of[used])], names=["language", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order of their names, their log shares, and log probabilities by (bucket, language)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def score(self, batch: pa.RecordBatch, text: str) -> tuple[list[str], np.ndarray]:
        data, offsets = text_buffer(batch.column(text))
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for bucket, row in buckets(data, offsets):
            if len(row):
                first, last = row[0], row[-1] + 1
                for i in range(len(self.languages)):
                    total[first:last, i] += np.bincount(row - first, self.weights[i][bucket], minlength=last - first)
        ascii_letter = np.zeros(len(offsets) - 1, bool)
        for first, last in row_slices(offsets):
            part = data[offsets[first]:offsets[last]]
            at = np.flatnonzero(((part | 32) >= 97) & ((part | 32) <= 122)) + offsets[first]
            ascii_letter[first:last] = np.diff(np.searchsorted(at, offsets[first:last + 1])) > 0
        known = ascii_letter.copy()
        for i in np.flatnonzero(~ascii_letter & (np.diff(offsets) > 0)):
            known[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
        if not self.languages:
            return [UNKNOWN] * len(known), np.zeros(len(known))
        total += self.prior
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, share, 0.0)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row that has a text and a language."""
    labelled = docs.where(column(text).isNotNull() & column(language).isNotNull())
    counted = labelled.select(column(language).cast("string").alias("language"), column(text).alias("text")).mapInArrow(_count, "language STRING, bucket INT, n BIGINT")
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table["language"].to_pylist()))
    counts = np.zeros((len(names), BUCKETS + 1))
    if names:
        place = {n: i for i, n in enumerate(names)}
        counts[[place[n] for n in table["language"].to_pylist()], table["bucket"].to_numpy()] = table["n"].to_numpy()
    grams = counts[:, :BUCKETS] + smoothing
    return LanguageModel(names, np.log(counts[:, BUCKETS] / max(counts[:, BUCKETS].sum(), 1)), np.log(grams / grams.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability the model gives it.

    The whole text counts.  A text without any letter, or null, is ``und`` with
    score 0, as is everything if no language was learned; equally likely
    languages go by name.  An empty table gives an empty result.
    """
    docs = without(docs, ["lang_pred", "score"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, share = shared.value.score(batch, text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(share, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(scored, with_fields(docs, "lang_pred STRING, score DOUBLE"))

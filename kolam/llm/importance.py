"""Draws the documents most like a target collection, by importance resampling.

A document's features are its runs of one to ``LONGEST`` words, counted in a fixed
number of buckets.  What a bucket is worth is how much more often the target uses
it than all documents do; a document's weight adds that up over its features.  Noise
from a fixed hash of its id turns the highest weights into a random draw in which
each document's chance follows its weight.

Buckets are CRC-32 values.  Each text is put in normal form, one space between
words, and gone through once; the value of every run of words follows from the
running values at its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.checksums import RunningCrc
from kolam.llm.frames import column, with_fields, without
from kolam.llm.text_arrays import ascii_lower, byte_table, gather_ranges, text_buffer, word_pieces
from kolam.operators.ranking import global_positions
from kolam.session import checkpoint_root

BUCKETS, LONGEST = 10_000, 3
#: Words are ASCII letters and digits and everything beyond ASCII.
BETWEEN_WORDS = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, rows, buckets) of the runs of one to LONGEST words, some at a time."""
    data, offsets = text_buffer(texts)
    for piece in word_pieces(data, offsets, BETWEEN_WORDS, LONGEST - 1):
        joined, at = gather_ranges(np.append(ascii_lower(piece.data), np.uint8(32)), piece.starts, piece.ends + 1)
        joined[at[1:] - 1] = 32
        running = RunningCrc(joined)
        before, upto = running.upto(at[:-1]), running.upto(at[1:] - 1)
        row = np.repeat(np.arange(piece.first, piece.last), np.diff(piece.rows))
        for words in range(1, LONGEST + 1):
            # A run belongs to the piece in which its last word is new.
            begin = np.arange(max(piece.seen_words - words + 1, 0), len(row) - words + 1)
            begin = begin[row[begin] == row[begin + words - 1]]
            last = begin + words - 1
            yield words, row[begin], running.between(before[begin], upto[last], at[last + 1] - 1 - at[begin]) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, bucket in features(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    found = docs.select(column(text)).mapInArrow(counted, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text") -> np.ndarray:
    """What one feature in each bucket adds to a document's weight, in thousandths."""
    have, want = bucket_counts(docs, text).astype(float), bucket_counts(target, text).astype(float)
    return np.floor(1000 * np.log((want + 1) * (have.sum() + BUCKETS) / ((have + 1) * (want.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score``, the weight plus the id's noise.

    A text that is null or has no word has none of them and the weight 0; an id
    that is null counts as an empty one.  Columns with these names are replaced.
    """
    docs = without(docs, ["n_words", "n_features", "weight", "score"])
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, count, weight = np.zeros((3, batch.num_rows), np.int64)
            for length, row, bucket in features(batch.column(text)):
                found = np.bincount(row, minlength=len(count))
                count += found
                words += found * (length == 1)
                # Sums of whole numbers this small are exact in doubles.
                weight += np.bincount(row, shared.value[bucket], len(count)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (words, count, weight))], names=[*batch.schema.names, "n_words", "n_features", "weight"])

    out = docs.mapInArrow(weighed, with_fields(docs, "n_words BIGINT, n_features BIGINT, weight BIGINT"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column(doc_id).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return out.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def draw(weighed: DataFrame, percent: int = 5, least_words: int = 20, doc_id: str = "doc_id") -> DataFrame:
    """What ``weigh`` returned with ``rank``: 1, 2, 3... for the ``percent`` of the highest scores, null for the rest.

    Only documents of at least ``least_words`` words take part; ties go to the smaller id.
    """
    rows = weighed.select(F.struct("*").alias("row"), F.col("score").alias("by_score"), column(doc_id).alias("by_id"), (F.col("n_words") >= least_words).alias("fits"))
    checkpoint_root(weighed.sparkSession)
    # Ranking first samples the scores to divide them into ranges, so they are kept.
    placed = global_positions(rows.checkpoint(), [F.desc("fits"), F.desc("by_score"), F.asc("by_id")], "place")
    wanted = placed.where("fits").count() * percent // 100
    return placed.select("row.*", F.when(F.col("fits") & (F.col("place") <= wanted), F.col("place")).alias("rank"))

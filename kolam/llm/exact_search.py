"""Exact search for the vectors of the largest inner product, over a bit-sliced index.

The index keeps the leading binary digits of each component as bitmaps over a block
of vectors.  For a query, the bitmaps are weighed by its components and added up,
which bounds every vector's score from both sides.  The largest sums are picked
from the highest digit down; only vectors whose upper bound reaches the last place
are scored in full, in whole numbers.

Queries are taken in rounds of bounded size and sent to wherever the index lies, so
vectors are never shuffled.  Each task keeps its best answers so far, which narrow
the choice in later blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kolam.llm.bit_slices import add_up, at_least, bitmap, kth_largest, marked
from kolam.llm.frames import column
from kolam.llm.vectors import comparable, whole
from kolam.session import checkpoint_root

SCALE = 1024
#: Binary digits that the index keeps of each component, counted from the highest in use.
SLICES = 7

INDEX = "ids BINARY, vectors BINARY, lowest BINARY, shift INT, slices BINARY"
FOUND = "query_id BIGINT, vec_id BIGINT, score BIGINT"


@dataclass(frozen=True)
class Block:
    """Vectors with their ids, and the digits of how far each component lies above the block's ``lowest``."""

    ids: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    shift: int
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Block:
        lowest = vectors.min(axis=0)
        above = vectors - lowest
        shift = max(int(above.max()).bit_length() - SLICES, 0)
        digits = (above.T >> shift)[:, None] >> np.arange(SLICES)[:, None] & 1
        return cls(ids, vectors, lowest, shift, bitmap(digits.astype(bool)))

    def row(self) -> tuple:
        return self.ids.tobytes(), self.vectors.astype(np.int32).tobytes(), self.lowest.tobytes(), self.shift, self.slices.tobytes()

    @classmethod
    def read(cls, ids: bytes, vectors: bytes, lowest: bytes, shift: int, slices: bytes) -> Block:
        numbers, low = np.frombuffer(ids, np.int64), np.frombuffer(lowest, np.int64)
        return cls(numbers, np.frombuffer(vectors, np.int32).reshape(-1, len(low)), low, shift, np.frombuffer(slices, np.uint64).reshape(len(low), SLICES, -1))

    def candidates(self, query: np.ndarray, own: int, k: int, reached: int | None) -> np.ndarray:
        """Positions of all vectors that may be among the ``k`` best, or reach the score ``reached``; none of the id ``own``."""
        rows = bitmap(self.ids != own)
        size, minus = np.abs(query), query < 0
        # A negative weight counts the digits that are zero instead, less what all of them would add.
        signed = self.slices ^ np.where(minus, ~np.uint64(0), np.uint64(0))[:, None, None]
        columns = [[np.zeros((1, len(rows)), np.uint64)] for _ in range(int(size.max()).bit_length() + SLICES)]
        for digit in range(int(size.max()).bit_length()):
            chosen = signed[(size >> digit & 1).astype(bool)]
            for place in range(SLICES):
                columns[digit + place].append(chosen[:, place])
        digits = add_up(columns)
        lost = (1 << self.shift) - 1
        base = int(query @ self.lowest) - (((1 << SLICES) - 1) << self.shift) * int(size[minus].sum())
        least, most = base - lost * int(size[minus].sum()), base + lost * int(size[~minus].sum())
        if int(np.bitwise_count(rows).sum()) > k:
            sure = (kth_largest(digits, rows, k) << self.shift) + least
            reached = sure if reached is None else max(sure, reached)
        if reached is not None:
            rows = at_least(digits, rows, -((most - reached) >> self.shift))
        return marked(rows)


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The bit-sliced index of comparable vectors, one row for each block; write it to keep it."""
    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row = Block.of(batch.column("id").to_numpy(), whole(batch.column("vec"), SCALE)).row()
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [pa.binary()] * 3 + [pa.int32(), pa.binary()], strict=True)], names=["ids", "vectors", "lowest", "shift", "slices"])

    return vectors.select(column(vec_id).cast("long").alias("id"), column(vector).alias("vec")).where("id is not null").mapInArrow(sliced, INDEX)


def search_index(index: DataFrame, queries: DataFrame, k: int = 10, most_queries: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best vectors for each row (id, vec) of ``queries``, ids unique."""
    spark = index.sparkSession
    rounds = -(-queries.count() // most_queries)
    found = [spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT")]
    for turn in range(rounds):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).toArrow().combine_chunks()
        shared = spark.sparkContext.broadcast((asked["id"].to_numpy(), whole(asked["vec"].combine_chunks(), SCALE)))

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, queries = shared.value
            kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
            for row in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                block = Block.read(*row)
                for i, query in enumerate(queries):
                    scores, near = kept[i]
                    at = block.candidates(query, ids[i], k, int(scores[-1]) if len(scores) == k else None)
                    scores, near = np.concatenate([scores, block.vectors[at] @ query]), np.concatenate([near, block.ids[at]])
                    order = np.lexsort((near, -scores))[:k]
                    kept[i] = scores[order], near[order]
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(s) for s, _ in kept])), pa.array(np.concatenate([n for _, n in kept])),
                                                  pa.array(np.concatenate([s for s, _ in kept]))], names=["query_id", "vec_id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = index.mapInArrow(best, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(ranked.select("query_id", "rank", "vec_id", "score").checkpoint())
        shared.unpersist()
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def exact_neighbours(vectors: DataFrame, queries: str, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets the condition ``queries``, the ``k``
    other rows of the largest inner product in whole numbers, ties to the smaller id.

    Components count as floor(1024 * x).  Rows without an id, or whose vector is null,
    empty, not finite or of an unusual length, take no part (see ``comparable``).  Rows
    that repeat an id are candidates each and ask once, with the smallest of their
    vectors.  No vectors, or a single one, give an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    clean, _ = comparable(vectors, vector, SCALE)
    asked = clean.where(F.expr(queries)).select(column(vec_id).cast("long").alias("id"), column(vector).alias("vec"))
    asked = asked.where("id is not null").groupBy("id").agg(F.min("vec").alias("vec")).checkpoint()
    return search_index(build_index(clean, vec_id, vector).checkpoint(), asked, k)

"""Short codes for vectors: each part of a vector is replaced by the number of a typical one.

Vectors are cut into equal parts.  Each part position has a codebook, learned by
moving its entries to the middle of the parts nearest to them, several times over.
Everything is in whole numbers, so that sums and ties come out the same however
Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kolam.llm.entry_tree import EntryTree
from kolam.llm.frames import column, with_fields, without
from kolam.llm.vectors import comparable, whole
from kolam.session import checkpoint_root

SCALE = 4096


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Consecutive parts of all vectors; the first ones are longer by one where the length asks for it."""
    return np.array_split(vectors, parts, axis=1)


def learn_codebooks(vectors: DataFrame, vec_id: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> list[np.ndarray]:
    """One matrix of entries for each part position, begun with the vectors of the smallest ids.

    ``vectors`` are comparable ones.  Fewer of them than entries give shorter codebooks.
    Each round reads the vectors once and returns ``parts`` x ``entries`` sums.
    """
    vectors = vectors.select(column(vec_id).alias("id"), column(vector).alias("vec"))
    first = vectors.where("id is not null").orderBy("id", "vec").limit(entries).toArrow()["vec"].combine_chunks()
    books = cut(whole(first, SCALE), parts)
    for _ in range(rounds if len(first) else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def summed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(book) for book in shared.value]
            sums, counts = [np.zeros_like(book) for book in shared.value], np.zeros((len(trees), len(trees[0].entries)), np.int64)
            for batch in batches:
                for i, part in enumerate(cut(whole(batch.column("vec"), SCALE), parts) if batch.num_rows else ()):
                    index, _ = trees[i].nearest(part)
                    np.add.at(sums[i], index, part)
                    counts[i] += np.bincount(index, minlength=len(counts[i]))
            rows = [(i, j, int(counts[i, j]), sums[i][j].tolist()) for i in range(len(trees)) for j in range(counts.shape[1]) if counts[i, j]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3 + [pa.array([], pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

        found = vectors.mapInArrow(summed, "part BIGINT, entry BIGINT, n BIGINT, sums ARRAY<BIGINT>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(books[0].shape[1])]).alias("sums"))
        books = [book.copy() for book in books]
        for row in found.collect():
            books[row.part][row.entry] = np.array(row.sums[:books[row.part].shape[1]], np.int64) // row.n
        shared.unpersist()
    return books


def encode(vectors: DataFrame, vector: str, books: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``code``, one byte a part, and ``error``, the squared distance to what it stands for."""
    vectors = without(vectors, ["code", "error"])
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in shared.value]
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [tree.nearest(part) for tree, part in zip(trees, cut(whole(batch.column(vector), SCALE), len(trees)), strict=True)]
            codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
            offsets = np.arange(0, codes.size + 1, len(trees), dtype=np.int32)
            code = pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(sum(error for _, error in found))], names=[*batch.schema.names, "code", "error"])

    return vectors.mapInArrow(coded, with_fields(vectors, "code BINARY, error BIGINT"))


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """(rows with their ``code`` and ``error``, codebooks); at most 256 entries.

    Rows whose vector is null, empty, not finite or of an unusual length are left
    out (see ``comparable``).  Rows that repeat an id are coded each; a row without
    one is coded, but never begins a codebook.  Columns named ``code`` or ``error``
    are replaced.
    """
    checkpoint_root(vectors.sparkSession)
    clean, length = comparable(vectors, vector, SCALE)
    clean = clean.checkpoint()
    books = learn_codebooks(clean, vec_id, vector, parts, entries, rounds) if length else [np.empty((0, 0), np.int64)] * parts
    return encode(clean, vector, books), books

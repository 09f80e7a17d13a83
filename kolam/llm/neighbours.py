"""Approximate nearest neighbours by multiprobe hashing.

Vectors are hashed by where random projections place them, each cut into a few
slots of equal width.  A query looks not only into its own bucket but into the
others too, those whose slots lie nearest to its projections first.  How many it
needs is measured on a bounded sample, for the wanted recall.  Buckets are packed
into parts of bounded size, and one that is too large is dealt over several; a
query goes once to each part that has a bucket of its, and the candidates of all
tables are ranked by their exact inner product.  The queries of a part are bounded
too: where more visit it, they are dealt over several copies of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kolam.llm.frames import column
from kolam.llm.text_arrays import mix

FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class Tables:
    """Hash tables for vectors of norm ``longest`` at most; ``probes`` buckets are visited in each."""

    directions: np.ndarray
    shifts: np.ndarray
    longest: float
    probes: int
    slots: int = 4
    width: float = 0.7

    @property
    def buckets(self) -> int:
        return self.slots ** self.directions.shape[1]

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """(table, vector, hash): positions in slot widths.

        An extra coordinate gives all vectors the same norm, so that the nearest
        ones are those of the largest inner product."""
        norms = np.linalg.norm(vectors, axis=1)
        unit = vectors / (norms[:, None] if query else self.longest)
        extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0))
        return np.einsum("nd,thd->tnh", np.column_stack([unit, extra]), self.directions) / self.width + self.shifts[:, None, :] + self.slots / 2 - 0.5

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """(table, vector): each vector's bucket."""
        slot = np.clip(np.floor(self.places(vectors, False)), 0, self.slots - 1).astype(np.int64)
        return slot @ self.slots ** np.arange(slot.shape[2])

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """(table, query, bucket): how early each query visits a bucket, by the distance of its slots."""
        at, slot = self.places(vectors, True)[..., None], np.arange(self.slots)
        away = np.maximum(np.maximum(np.where(slot > 0, slot - at, 0), np.where(slot < self.slots - 1, at - slot - 1, 0)), 0) ** 2
        total = away[:, :, 0]
        for i in range(1, away.shape[2]):
            total = (away[:, :, i, :, None] + total[:, :, None, :]).reshape(*total.shape[:2], -1)
        return total.argsort(axis=2, kind="stable").argsort(axis=2)


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1) if len(lists) else np.empty((0, 0))


def fit_tables(sample: np.ndarray, longest: float, recall: float, k: int, tables: int = 2, hashes: int = 5, seed: int = 5) -> Tables:
    """Tables whose number of probes finds ``recall`` of the sample's own ``k`` nearest pairs."""
    random = np.random.default_rng(seed)
    fitted = Tables(random.standard_normal((tables, hashes, sample.shape[1] + 1)), random.random((tables, hashes)), longest, 0)
    queries = sample[:500]
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :k]
    buckets, order = fitted.hash(sample), fitted.order(queries)
    needed = np.min([order[t][np.arange(len(queries))[:, None], buckets[t][nearest]] for t in range(tables)], axis=0)
    return replace(fitted, probes=min(int(np.quantile(needed, recall)) + 1, fitted.buckets) if needed.size else fitted.buckets)


def best_of_part(table: Tables, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each query's ``k`` best of one part's vectors, among those in buckets of the one table that it visits."""
    by_id = np.argsort(ids, kind="stable")
    vectors, ids, cells = vectors[by_id], ids[by_id], cells[by_id]
    for at in range(0, len(queries), 256):
        rows = slice(at, at + 256)
        scores = queries[rows] @ vectors.T
        scores[(table.order(queries[rows])[0][:, cells] >= table.probes) | (query_ids[rows, None] == ids)] = -np.inf
        last = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        # Equal vectors can differ in the last digits of a matrix product, so near ties are ranked again, exactly.
        q, v = np.nonzero((scores >= last[:, None] - 1e-9 * (1 + np.abs(last[:, None]))) & (scores > -np.inf))
        exact = (queries[rows][q] * vectors[v]).sum(axis=1)
        ranked = np.lexsort((ids[v], -exact, q))
        first = np.searchsorted(q[ranked], np.arange(len(scores)))
        best = ranked[np.arange(len(q)) - first[q[ranked]] < k]
        yield query_ids[rows][q[best]], ids[v[best]], exact[best]


def deal(vectors: DataFrame, queries: DataFrame, tables: Tables, part_rows: int) -> tuple[DataFrame, DataFrame]:
    """The queries and the vectors of each ``part``: about ``part_rows`` at most of either."""
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(tables)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shared.value.hash(matrix(batch.column("vec"))) if batch.num_rows else np.empty((0, 0), np.int64)
            for table, cell in enumerate(cells):
                yield pa.RecordBatch.from_arrays([pa.array(cell + table * shared.value.buckets), batch.column("id"), batch.column("vec")], names=["cell", "id", "vec"])

    filed = vectors.mapInArrow(hashed, "cell BIGINT, id BIGINT, vec ARRAY<DOUBLE>")
    sizes = np.zeros(tables.buckets * len(tables.directions), np.int64)
    counts = filed.groupBy("cell").count().toArrow()
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    # Buckets fill parts in turn; the rows of a larger one are dealt over as many as it needs.
    spread = np.maximum(-(-sizes // part_rows), 1)
    first, part, room = np.zeros_like(sizes), 0, part_rows
    for cell, size in enumerate(sizes):
        if size > room or cell and cell % tables.buckets == 0:
            part, room = part + 1, part_rows
        first[cell] = part
        part, room = part + spread[cell] - 1, room - size if spread[cell] == 1 else 0
    layout, parts = spark.sparkContext.broadcast((first, spread, sizes > 0)), part + 1

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        first, spread, used = layout.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                for table, order in enumerate(shared.value.order(matrix(rows.column("vec")))):
                    query, cell = np.nonzero((order < shared.value.probes) & used[table * order.shape[1]:(table + 1) * order.shape[1]])
                    cell += table * order.shape[1]
                    pairs = np.unique(np.column_stack([np.repeat(query, spread[cell]), np.repeat(first[cell] - np.cumsum(spread[cell]) + spread[cell], spread[cell]) + np.arange(spread[cell].sum())]), axis=0)
                    yield rows, pairs[:, 0], pairs[:, 1]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(parts, np.int64)
        for _, _, part in visited(batches):
            total += np.bincount(part, minlength=parts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), pa.array(total)], names=["part", "visits"])

    counts = queries.mapInArrow(visits, "part BIGINT, visits BIGINT").groupBy("part").agg(F.sum("visits").alias("visits")).toArrow()
    copies = np.zeros(parts, np.int64)
    copies[counts["part"].to_numpy()] = -(-counts["visits"].to_numpy() // part_rows)
    copied = spark.sparkContext.broadcast((np.cumsum(copies) - copies, copies))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first, spread, _), (start, copies) = layout.value, copied.value
        for batch in batches:
            cell, ids = batch.column("cell").to_numpy(), batch.column("id").to_numpy()
            part = first[cell] + (mix(ids.astype(np.uint64)) % spread[cell].astype(np.uint64)).astype(np.int64)
            for copy in range(copies[part].max(initial=0)):
                has = np.flatnonzero(copies[part] > copy)
                yield pa.RecordBatch.from_arrays([pa.array(start[part[has]] + copy), *batch.take(pa.array(has)).columns], names=["part", *batch.schema.names])

    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, copies = copied.value
        for rows, query, part in visited(batches):
            chosen = rows.take(pa.array(query))
            copy = mix(chosen.column("id").to_numpy().astype(np.uint64)) % copies[part].astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(start[part] + copy.astype(np.int64)), *chosen.columns], names=["part", *rows.schema.names])

    return (queries.mapInArrow(asking, "part BIGINT, id BIGINT, vec ARRAY<DOUBLE>"),
            filed.mapInArrow(dealt, "part BIGINT, cell BIGINT, id BIGINT, vec ARRAY<DOUBLE>"))


def search(vectors: DataFrame, queries: DataFrame, tables: Tables, k: int, part_rows: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` best of every part that a query visits."""
    shared = vectors.sparkSession.sparkContext.broadcast(tables)

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            table, cells = divmod(held["cell"].to_numpy(), shared.value.buckets)
            own = replace(shared.value, directions=shared.value.directions[table[:1]], shifts=shared.value.shifts[table[:1]])
            found = list(best_of_part(own, matrix(asked["vec"].combine_chunks()), asked["id"].to_numpy(), matrix(held["vec"].combine_chunks()), held["id"].to_numpy(), cells, k))
        query, vector, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"query_id": query, "vec_id": vector, "score": score})

    asked, held = deal(vectors, queries, tables, part_rows)
    return asked.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(lambda a, b: meet(a, b), FOUND)


def nearest_neighbours(vectors: DataFrame, queries: str, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20, recall: float = 0.95,
                       sample_rows: int = 10_000, part_rows: int = 25_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets the condition ``queries``, the
    ``k`` other rows of the largest inner product, ties to the smaller id.

    The number of buckets to visit is fitted on at most ``sample_rows`` rows to
    find ``recall`` of the true neighbours.  A query that finds fewer than ``k``
    rows is compared with all of them.  Vectors that are null, zero, of another
    length than the longest, or hold a null, infinite or NaN take no part, nor do
    rows without an id.  No vectors, or a single one, give an empty result.
    """
    clean = vectors.select(column(vec_id).cast("long").alias("id"), column(vector).cast("array<double>").alias("vec"), F.expr(queries).alias("asks"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = clean.where(F.col("id").isNotNull() & finite & F.exists("vec", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x))
    length, longest, rows = clean.agg(F.max(F.size("vec")), F.max(F.struct(F.size("vec"), norm.alias("norm")))["norm"], F.count("*")).first()
    if rows < 2:
        return vectors.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    clean = clean.where(F.size("vec") == length)
    # An even share of the ids first, so that what meets in one task to be cut to size is about twice that size.
    share = F.pmod(F.xxhash64("id"), F.lit(max(rows // (2 * sample_rows), 1))) == 0
    sample = matrix(clean.where(share).orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vec").toArrow()["vec"].combine_chunks())
    tables = fit_tables(sample, longest, recall, k)
    asked = clean.where("asks").select("id", "vec")
    held = clean.select("id", "vec")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = ranked(search(held, asked, tables, k, part_rows)).checkpoint()
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, rows - 1)).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti").checkpoint()
    if short.limit(1).count():
        rest = ranked(search(held, short, replace(tables, probes=tables.buckets), k, part_rows))
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")

"""Vector codes against plain k-means in whole numbers."""

import hashlib

import numpy as np
import pytest

from kolam.llm import queries
from kolam.llm.entry_tree import EntryTree
from kolam.llm.vector_codes import compress_vectors


def plain(ids, vectors, parts=8, entries=16, rounds=6):
    """(code, error) of each vector, and the codebooks, comparing every part with every entry."""
    numbers = np.floor(np.array(vectors, float) * 4096).astype(np.int64)
    first = np.argsort(ids, kind="stable")[:entries]
    codes, errors, books = [], np.zeros(len(ids), np.int64), []
    for part in np.array_split(numbers, parts, axis=1):
        book = part[first]
        for turn in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            if turn < rounds:
                book = np.array([part[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else book[i] for i in range(len(book))])
        codes.append(nearest)
        errors += distance.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in code) for code in np.column_stack(codes)], errors.tolist(), books


@pytest.mark.parametrize("count", [1, 3, 16, 200])
def test_tree_finds_the_nearest_entry(count):
    random = np.random.default_rng(count)
    entries, vectors = random.integers(-40, 40, (count, 3)), random.integers(-60, 60, (3000, 3))
    entries[count // 2:] = entries[:count - count // 2]  # ties
    tree = EntryTree(entries)
    index, distance = tree.nearest(vectors)
    every = ((vectors[:, None] - entries) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert tree.compared <= every.size and (count < 200 or tree.compared < 0.5 * every.size)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables(spark, data_dir, tables):
    rows = [r for r in spark.read.parquet(f"{data_dir}/{tables}/embeddings.parquet").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    codes, errors, books = plain([r.vec_id for r in rows], [r.embedding for r in rows])
    totals = {}
    for row, error in zip(rows, errors, strict=True):
        totals[row.label] = totals.get(row.label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    expected = [(r.vec_id, c, e, totals[r.label], digest) for r, c, e in zip(rows, codes, errors, strict=True)]
    assert sorted(map(tuple, queries.vector_codes(spark, f"{data_dir}/{tables}").collect())) == sorted(expected)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    left_out = [(1, None), (2, []), (3, [1.0, None, 2.0]), (4, [nan, 1.0, 1.0]), (5, [-inf, 1.0, 1.0]), (6, [1.0, 2.0])]
    kept = [(i, [0.5, -0.25, 0.0]) for i in range(100, 140)] + [(7, [9.0, 9.0, 1.0]), (7, [9.0, 9.0, 1.0]), (8, [0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "mine", None) for i, v in left_out + kept], "vec_id long, embedding array<double>, vec string, code int")
    coded, books = compress_vectors(frame, parts=2, entries=4)
    codes, errors, expected = plain([i for i, _ in kept], [v for _, v in kept], parts=2, entries=4)
    assert all((a == b).all() for a, b in zip(books, expected, strict=True))
    assert sorted((r.vec_id, r.vec, r.code.hex(), r.error) for r in coded.collect()) == sorted((i, "mine", c, e) for (i, _), c, e in zip(kept, codes, errors, strict=True))
    assert compress_vectors(frame.where("vec_id < 6"))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e200])], "vec_id long, embedding array<double>"))

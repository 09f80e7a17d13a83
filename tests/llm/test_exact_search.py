"""Exact search against all inner products in whole numbers."""

import numpy as np
import pytest

from kolam.llm import queries
from kolam.llm.exact_search import Block, build_index, exact_neighbours, search_index


def every_product(rows, asks, k):
    """Sorted (query, rank, vector, score) for a list of (id, vector)."""
    numbers = np.floor(np.array([v for _, v in rows], float) * 1024).astype(np.int64)
    out = []
    for i, query in {i: q for (i, _), q in zip(rows, numbers, strict=True) if asks(i)}.items():
        scores = sorted((-int(v @ query), j) for (j, _), v in zip(rows, numbers, strict=True) if j != i)[:k]
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_tables(spark, data_dir, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/{tables}/embeddings.parquet").select("vec_id", "embedding").distinct().collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    got = queries.embedding_top_matches(spark, f"{data_dir}/{tables}")
    if tables == "odd":
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").dropDuplicates(["vec_id"]).persist()
        rows, got = [tuple(r) for r in frame.collect()], exact_neighbours(frame, "vec_id % 100 = 0")
    assert sorted(map(tuple, got.collect())) == every_product(rows, lambda i: i % 100 == 0, 10)


def test_the_index_rules_out_most_vectors():
    random = np.random.default_rng(3)
    vectors = np.floor(1024 * random.standard_normal((10_000, 64)) / 8).astype(np.int64)
    block = Block.of(np.arange(10_000), vectors)
    left = [len(block.candidates(v, i, 10, None)) for i, v in enumerate(vectors[:50])]
    assert np.mean(left) < 500


def test_odd_vectors(spark):
    nan = float("nan")
    left_out = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, 2.0, 3.0])]
    kept = [(i, [0.5, 0.5]) for i in range(100, 160)] + [(6, [0.0, 0.0]), (7, [-3.0, 0.1]), (8, [2.5, -9.0]), (9, [100.0, 70.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in left_out + kept] + [(None, [1.0, 1.0], 1)], "vec_id long, embedding array<double>, id int")
    assert sorted(map(tuple, exact_neighbours(frame, "true", k=5).collect())) == every_product(kept, lambda i: True, 5)
    few = frame.where("vec_id in (6, 7, 9)")
    assert sorted(map(tuple, exact_neighbours(few, "vec_id = 9").collect())) == [(9, 1, 6, 0), (9, 2, 7, 102400 * -3072 + 71680 * 102)]
    assert exact_neighbours(frame.where("vec_id < 6"), "true").count() == 0
    assert exact_neighbours(few, "vec_id = 4").count() == 0


def test_many_queries_take_several_rounds(spark):
    vectors = np.random.default_rng(4).standard_normal((600, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search_index(build_index(frame), frame.selectExpr("vec_id as id", "embedding as vec"), k=3, most_queries=150)
    assert sorted(map(tuple, found.collect())) == every_product(rows, lambda i: True, 3)

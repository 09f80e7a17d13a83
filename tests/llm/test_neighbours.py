"""Neighbour search against all inner products."""

import numpy as np
import pytest

from kolam.llm.neighbours import deal, fit_tables, nearest_neighbours


def brute_force(ids, vectors, k):
    out = {}
    for i, v in zip(ids, vectors):
        scores = (vectors * v).sum(axis=1)
        out[i] = [(ids[j], scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return out


@pytest.mark.parametrize("part_rows", [25_000, 300])
def test_recall(spark, sf001, part_rows):
    rows = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/embeddings.parquet")
    table = rows.toArrow()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"].to_numpy(zero_copy_only=False)).astype(float)
    expected = brute_force(ids, vectors, 20)
    got = nearest_neighbours(rows, "vec_id % 20 = 0", part_rows=part_rows).collect()
    assert len(got) == 20 * (ids % 20 == 0).sum()
    hits = sum(x.vec_id in {i for i, _ in expected[x.query_id]} for x in got)
    assert hits >= 0.9 * len(got)
    for x in got:
        assert abs(x.score - vectors[ids == x.query_id][0] @ vectors[ids == x.vec_id][0]) < 1e-12


def test_odd_vectors(spark):
    copies = [(i, [0.5, 0.5, 0.0]) for i in range(100, 160)]
    odd = [(1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 2.0]), (5, [float("nan"), 1.0, 1.0]), (6, [float("inf"), 1.0, 1.0]), (7, [1.0, 2.0]), (None, [1.0, 1.0, 1.0])]
    rows = copies + odd + [(8, [9.0, 9.0, 1.0]), (9, [-1.0, -2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ids = np.array([i for i, _ in copies] + [8, 9])
    expected = brute_force(ids, np.array([v for _, v in copies] + [[9.0, 9.0, 1.0], [-1.0, -2.0, 0.0]]), 5)
    got = nearest_neighbours(table, "true", k=5, part_rows=20, recall=1.0).collect()
    assert sorted((x.query_id, x.rank, x.vec_id, x.score) for x in got) == sorted((q, r + 1, i, s) for q, best in expected.items() for r, (i, s) in enumerate(best))
    few = nearest_neighbours(table.where("vec_id in (1, 8, 9, 100)"), "vec_id = 9").collect()
    assert [(x.rank, x.vec_id) for x in sorted(few, key=lambda x: x["rank"])] == [(1, 100), (2, 8)]
    assert nearest_neighbours(table.where("vec_id < 9"), "true").count() == 0


def test_both_sides_of_a_part_are_bounded(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 8))
    table = spark.createDataFrame([(20 * i, v.tolist()) for i, v in enumerate(vectors)], "id long, vec array<double>")
    tables = fit_tables(vectors, np.linalg.norm(vectors, axis=1).max(), 1.0, 5)
    for side in deal(table, table, tables, 400):
        assert side.groupBy("part").count().agg({"count": "max"}).first()[0] <= 500

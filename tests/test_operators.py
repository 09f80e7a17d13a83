"""Distributed ranking, running sums, top-k and heavy hitters against plain Python."""

import collections
import random

from pyspark.sql import functions as F

from kolam.operators.ranking import global_positions, running_sums, top_k_per_group
from kolam.plans.approx import frequent_values


def _skewed(n=3000, seed=5):
    rnd = random.Random(seed)
    # A third of the rows share key 1, as a hot customer would.
    return [(1 if rnd.random() < 0.34 else rnd.randint(2, 60), rnd.randint(0, 400), rnd.randint(-5, 50), i)
            for i in range(n)]


def test_global_positions(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "k long, t long, v long, id long")
    got = {r.id: r.position for r in global_positions(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {r[3]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[3])))}
    assert got == want


def test_running_sums(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "k long, t long, v long, id long")
    out = running_sums(df, "k", [F.col("t"), F.col("id")], {"run": "v"}, count="seq")
    got = {r.id: (r.run, r.seq) for r in out.collect()}
    want, acc, seq = {}, collections.Counter(), collections.Counter()
    for k, t, v, i in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        acc[k] += v
        seq[k] += 1
        want[i] = (acc[k], seq[k])
    assert got == want


def test_top_k_per_group(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "k long, t long, v long, id long")
    got = {(r.k, r.rank, r.id) for r in top_k_per_group(df, ["k"], [F.col("v").desc(), F.col("id").asc()], 3, spread=7).collect()}
    want = set()
    by = collections.defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    for k, rs in by.items():
        for i, r in enumerate(sorted(rs, key=lambda r: (-r[2], r[3]))[:3]):
            want.add((k, i + 1, r[3]))
    assert got == want


def test_frequent_values(spark):
    rnd = random.Random(9)
    # Far more different values than the sketch tracks, and two on either side of the limit.
    items = [1] * 30_000 + [2] * 2_100 + [3] * 1_700 + [rnd.randint(10, 100_000) for _ in range(165_000)] + [None] * 1_200
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "p long").repartition(6)
    exact = collections.Counter(items)
    got = {r.p: r.lines for r in frequent_values(df, "p", share=0.01, slack=0.001).collect()}
    assert set(got) == {1, 2} and all(abs(n - exact[p]) <= 0.001 * len(items) for p, n in got.items())
    assert frequent_values(df.where("false"), "p", share=0.01, slack=0.001).count() == 0

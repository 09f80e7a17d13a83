"""Licence scans against a plain search; mixes against their targets."""

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kolam.llm.licenses import BASE_NOTICES, scan_licenses
from kolam.llm.mixing import choose_blocks, mix_sources, plan_mix


def test_licenses(spark, sf001):
    r = random.Random(1)
    pieces = ["Under the MIT License!", "apache-license, version 2.0", "CC BY-NC 4.0", "cc by cc by nc nc", "mit license", "under the", "MIT", "É", "under the mit licenses",
              "GNU General Public License, version 3", "cc byK nc", "x9", "license version 2", "apache", "mit under the mit license", "foo\x7fbar"]
    rows = [(None,), ("",), ("nc",), ("under the mit license " * 3000,)] + [(" ".join(r.choice(pieces) for _ in range(r.randrange(1, 12))),) for _ in range(150)]
    docs = spark.createDataFrame(rows, "text string").withColumn("words", F.lit(5)).withColumn("n_words", F.lit("mine"))
    for x in scan_licenses(docs).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x.text or ""))
        places = [(i, n.label) for n in BASE_NOTICES for i in range(len(own)) if own[i:i + len(n.words)] == n.words]
        starts = [i for i, _ in places]
        assert (x.n_words, x.n_base, x.first_word, x.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert x.base_labels == ",".join(sorted({label for _, label in places})) and set(x.base_labels.split(",")) - {""} <= set(x.labels.split(","))
        assert ("gpl-3" in x.labels) == ("public license version 3" in " ".join(own)) and (x.score > 0) == (x.labels != "") and x.score <= 1
    assert scan_licenses(docs.where("false")).count() == 0


def plain_targets(sizes):
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    target, open_, left = {}, set(sizes), sum(sizes.values())
    while True:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 3 * sizes[s] for s in over}
        open_, left = open_ - over, left - sum(3 * sizes[s] for s in over)


def test_mix(spark):
    r = random.Random(2)
    share = {"a": 900, "É": 30, None: 200, "b": 4, "z": 40, "": 60, "B": 1, "void": 2}
    rows = [(i, None if s == "void" else "w " * r.randrange(1, 60), s) for s, n in share.items() for i in range(n)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string").withColumn("block", F.lit(1))
    plan = plan_mix(docs, shards=5).collect()
    assert len(plan) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for x in plan:
        assert x.size == len((x.text or "").split()) and len(x.shards) <= 3
        sizes[x.source] += x.size
        taken[x.source] += x.size * len(x.shards)
    for s, target in plain_targets(sizes).items():
        assert all(abs(x.target - target) < 1e-6 and x.source_size == sizes[s] for x in plan if x.source == s)
        assert abs(taken[s] - target) <= 60 and (sizes[s] < 1000 or abs(taken[s] - target) <= 0.01 * target)
    key = lambda x: (str(x.source), x.doc_id, x.text)
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(docs.repartition(3), shards=5).collect()))
    mixed = mix_sources(docs, shards=5).collect()
    assert Counter(map(key, mixed)) == Counter(key(x) for x in plan for _ in x.shards)
    assert set(Counter(x.shard for x in mixed)) == set(range(5))
    assert plan_mix(docs.where("false")).count() == 0


@pytest.mark.parametrize(("sizes", "target", "taken"), [
    ([80] + [1] * 20, 90, 90), ([80] + [1] * 20, 190, 190), ([80] + [1] * 20, 150, 140), ([80] + [1] * 20, 50, 50), ([60, 50, 50], 100, 100), ([5, 0], 99, 15), ([0], 0, 0)])
def test_dominant_documents(sizes, target, taken):
    blocks = pd.DataFrame({"source": "s", "block": range(len(sizes)), "size": sizes, "target": float(target)})
    for seed in range(20):
        chosen = choose_blocks(blocks, seed).sort_values("block")
        assert (chosen["copies"].to_numpy() * sizes).sum() == taken and chosen["copies"].max() <= 3
        assert chosen["copies"].iloc[0] > 0 or sizes[0] > target or sizes[0] in (0, 60)

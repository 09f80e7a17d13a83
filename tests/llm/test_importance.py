"""Importance resampling against a plain count of word runs."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from kolam.llm import queries
from kolam.llm.checksums import RunningCrc
from kolam.llm.importance import bucket_gains, draw, weigh

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(docs, target, percent=5, least_words=20):
    """{position: (n_features, weight, score, rank)} for lists of (id, text) and of texts."""
    def found(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)

    each = [found(text) for _, text in docs]
    have, want = sum((c for _, c in each), Counter()), sum((found(t)[1] for t in target), Counter())
    s, t = have.total(), want.total()
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000)))) for b in have}
    rows = []
    for (i, _), (_, counts) in zip(docs, each, strict=True):
        weight = sum(gain[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    fit = sorted((i for i, (words, _) in enumerate(each) if words >= least_words), key=lambda i: (-rows[i][2], docs[i][0]))
    for rank, i in enumerate(fit[:len(fit) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def test_stretches_of_a_byte_string():
    random = np.random.default_rng(1)
    for size in (0, 1, 255, 256, 257, 70_000):
        data = random.integers(0, 256, size).astype(np.uint8)
        running, ends = RunningCrc(data), np.sort(random.integers(0, size + 1, (40, 2)))
        got = running.between(running.upto(ends[:, 0]), running.upto(ends[:, 1]), ends[:, 1] - ends[:, 0])
        assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in ends]


def test_tables(spark, data_dir):
    for tables in ("sf0.01", "odd"):
        folder = f"{data_dir}/{tables}"
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        got = queries.target_like_documents(spark, folder).collect()
        want = [(i, *row) for (i, _), row in zip(docs, expected(docs, target), strict=True)]
        if tables == "odd":  # rows that repeat an id and a text share its ranks in any order
            got, want = [r[:4] for r in got], [r[:4] for r in want]
        assert Counter(map(tuple, got)) == Counter(want)


def test_odd_texts(spark):
    words = np.random.default_rng(2).integers(0, 5000, 400_000)
    long = "  ".join(f"Wört{w}," for w in words)  # several slices of a text
    texts = [None, "", " .,!", "One", "one two", long, "é" * 3_000_000, "a b c d e", "a b c d e", "x\x00Y\x7fz"]
    docs, target = list(enumerate(texts)), ["a b c", None, "wört1 wört2"]
    frame = spark.createDataFrame([(i, t, "kept", 7) for i, t in docs], "doc_id long, text string, row string, weight int")
    gains = bucket_gains(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    weighed = weigh(frame, gains)
    assert weighed.columns == ["doc_id", "text", "row", "n_words", "n_features", "weight", "score"]
    got = draw(weighed.drop("text"), percent=60, least_words=1).collect()
    assert {r.row for r in got} == {"kept"}
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got) == [(i, *row) for i, row in enumerate(expected(docs, target, 60, 1))]
    empty = frame.where("false")
    assert draw(weigh(empty, bucket_gains(empty, empty))).count() == 0
    assert weigh(frame.selectExpr("null as doc_id", "text"), gains).where("score is null").count() == 0

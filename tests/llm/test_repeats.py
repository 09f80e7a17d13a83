"""Repeated passages against a plain replay of the rule on small texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kolam.llm import byte_dedup, passage_dedup, repeats
from kolam.llm.byte_dedup import remove_repeated_bytes
from kolam.llm.passage_dedup import remove_repeated_passages
from kolam.llm.text_arrays import byte_table


def replay(rows, length, letters, joined):
    first = {}
    for doc_id, text in rows:
        own = letters(text)
        for i in range(len(own) - length + 1):
            if doc_id is not None:
                key = joined(own[i:i + length])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        own = letters(text)
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if doc_id is not None and first[joined(own[i:i + length])] < doc_id:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(own), sum(gone), spans, joined([x for x, g in zip(own, gone) if not g])))
    return sorted(out, key=str)


def made_up_texts(seed, words):
    """Random texts that share passages, with copies, tiny edits, runs of one word, odd spaces and empty rows."""
    r = random.Random(seed)
    vocabulary = ["a", "bé", "the", "ünter", "x1", "longerword", "of", "ß"] + [f"w{i}" for i in range(60)]
    text = lambda n: r.choice([" ", "\n", "  "]).join(r.choice(vocabulary) for _ in range(n))
    passages = [text(words) for _ in range(5)]
    rows = [(None, passages[0]), (3, None), (4, ""), (5, " \t\n"), (6, "spam " * 90), (7, "eggs " + "spam " * 70)]
    for i in range(10, 70):
        parts = [text(r.randrange(1, words)) for _ in range(2)]
        parts.insert(r.randrange(3), r.choice(passages))
        if r.random() < 0.3:
            parts.append(r.choice(passages)[r.randrange(40):])
        rows.append((i, " ".join(parts)))
    rows += [(70 + i, rows[20][1]) for i in range(8)] + [(90 + i, rows[21][1].replace("the", "th3", 1)) for i in range(4)]
    rows += [rows[10], (rows[11][0], rows[12][1])]
    r.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, text_hash string, id int").repartition(3)


@pytest.mark.parametrize("seed", [1, 5])
def test_bytes_match_replay(spark, seed):
    rows = made_up_texts(seed, 14)
    got = remove_repeated_bytes(frame(spark, rows)).collect()
    mine = sorted([(r.doc_id, r.n_letters, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=str)
    assert mine == replay(rows, 50, lambda t: [bytes([b]) for b in (t or "").encode()], b"".join)


@pytest.mark.parametrize("seed", [2, 6])
def test_words_match_replay(spark, seed):
    rows = made_up_texts(seed, 70)
    got = remove_repeated_passages(frame(spark, rows)).collect()
    mine = sorted([(r.doc_id, r.n_letters, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=str)
    assert mine == replay(rows, 50, lambda t: (t or "").encode().split(), b" ".join)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_common_notice(spark, monkeypatch, remove):
    """A notice in most texts, with other words around it, is found when its passages travel by themselves."""
    r = random.Random(8)
    text = lambda n: " ".join(f"w{r.randrange(9999)}" for _ in range(n))
    notice = text(55)
    rows = [(i, f"{text(40)} {notice} {text(40)}" if i % 4 else text(60)) for i in range(240)]
    monkeypatch.setattr(repeats, "COUNTED", 1)
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", 50)
    got = remove(frame(spark, rows)).collect()
    mine = sorted([(x.doc_id, x.n_letters, x.n_removed, x.n_spans, bytes(x.kept)) for x in got], key=str)
    words = remove is remove_repeated_passages
    assert mine == replay(rows, 50, (lambda t: t.encode().split()) if words else (lambda t: [bytes([b]) for b in t.encode()]), b" ".join if words else b"".join)


def test_common_sample_spreads_over_parts():
    """Texts that share a notice, with other words around it, do not all meet in one part."""
    r = random.Random(9)
    text = lambda n: " ".join(f"w{r.randrange(99999)}" for _ in range(n))
    shared = text(50)
    texts = [f"{text(30)} {shared} {text(30)}" for _ in range(200)]
    search = repeats.RepeatSearch(compare=passage_dedup.deep_nodes, depths=(30, 50), gram=25, separator=byte_table(passage_dedup.SPACES))
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts), "id": pa.array(range(200)), "text_hash": pa.array(range(200))})
    key, row, at = map(np.concatenate, zip(*search.sampled(batch), strict=True))
    keys, counts = np.unique(key, return_counts=True)
    common = keys[counts > 50]
    here = np.isin(key, common)
    places = pa.array([at[here & (row == i)].tolist() for i in range(200)], pa.list_(pa.int64()))

    def largest(common):
        blocks = search.contexts([batch.append_column("places", places)], 64, ("text", "id", "text_hash", "places"), common)
        sizes = [len(repeats.unpack([b])) for found in blocks for b in found.column("block").to_pylist()]
        return max(sizes) / sum(sizes)

    assert largest(common) < 1 / 16 < largest(common[:0])


def test_long_passages(spark):
    r = random.Random(7)
    text = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    shared = text(3000)
    rows = [(1, text(50) + shared), (2, text(900) + shared[:2500] + text(9)), (3, shared[700:])]
    got = remove_repeated_bytes(frame(spark, rows), length=1200).collect()
    mine = sorted([(x.doc_id, x.n_letters, x.n_removed, x.n_spans, bytes(x.kept)) for x in got], key=str)
    assert mine == replay(rows, 1200, lambda t: [bytes([b]) for b in t.encode()], b"".join)


def test_arrays_match_in_any_batching():
    r = np.random.default_rng(3)
    suffixes, docs = r.integers(0, 300, 4000).astype(np.uint64), r.integers(0, 50, 4000)
    whole = byte_dedup.in_batches([suffixes], docs)
    assert (byte_dedup.in_batches([suffixes], docs, most=170) == whole).all()
    assert (passage_dedup.deep_nodes([suffixes // 7, suffixes], docs) == whole).all()


def test_whole_words_and_empty_table(spark):
    shared = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [shared, f"x{shared[:-3]} end", f"start {shared}\tend", shared[2:] + "s", "é" * 60, "x" + "é" * 40 + "ende", "漢字" * 30, "前" + "漢字" * 20 + "後 end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in remove_repeated_bytes(docs, keep_words=True).select("doc_id", F.col("kept").cast("string")).collect()}
    assert [kept[i] for i in range(8)] == [shared, "xone end", "start \tend", " thirteens", texts[4], texts[5], texts[6], "前後 end"]
    assert remove_repeated_bytes(docs.where("false")).count() == 0

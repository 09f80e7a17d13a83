"""Review jobs against plain-Python versions on a small made-up feed."""

import collections
import datetime as dt
import itertools
import json
import random

import pytest
import regex

from kolam import schemas
from kolam.functions.text import REVIEW_STOPWORDS
from kolam.plans import reviews

T0 = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)

# Made-up review texts for the test (Indonesian and English shop reviews).
TEXTS = [
    "Pakan udang BAGUS sekali, pengiriman cepat!!",
    "pakan udang bagus sekali pengiriman cepat",
    "Barang rusak, packing jelek. Tidak recommended",
    "barang rusak packing jelek tidak recommended sama sekali",
    "Great feed for the pond, fish grow fast and healthy",
    "great feed for the pond fish grow fast and healthy again",
    "Kincir mati setelah dua minggu",
    "  ",
    "Harga murah, kualitas oke — Édition spéciale",
    "benih lele sehat, pengiriman cepat, recommended seller",
]


def _payloads():
    rows = []
    rid = 1
    for i, text in enumerate(TEXTS * 3):
        obj = {"review_id": rid, "product_id": 1 + i % 4, "customer_id": 10 + i % 3,
               "rating": [5, "4", 1, 2, 5, 4, 2, None, "3", 5][i % 10], "text": text,
               "created_at": f"2023-0{1 + i % 9}-0{1 + i % 9}T10:00:00Z", "lang": "id"}
        rows.append((rid, json.dumps(obj), T0 + dt.timedelta(minutes=i)))
        rid += 1
    rows.append((rows[0][0], rows[0][1], T0 + dt.timedelta(days=3)))          # redelivered later
    rows.append((900, '{"review_id": 900, "text": "cut', T0))                  # truncated
    rows.append((901, "[]", T0))
    rows.append((902, '{"text": "no id"}', T0))
    rows.append((903, json.dumps({"review_id": 903, "text": None, "rating": 5}), T0))
    rows.append((904, json.dumps({"review_id": 904, "text": "", "rating": 1}), T0))
    return rows


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    df = spark.createDataFrame(_payloads(), "record_id long, payload string, received_at timestamp")
    df.write.parquet(str(folder / "review_records.parquet"))
    return str(folder)


WORD = regex.compile(r"[^\p{L}\p{N}]+")


def py_reviews():
    """Valid reviews, first received valid row per record id, with clean text."""
    best = {}
    for rid, payload, received in _payloads():
        try:
            obj = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("review_id"), int):
            continue
        key = (received, payload)
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, obj)
    out = {}
    for rid, (_, obj) in best.items():
        text = obj.get("text")
        clean = None if text is None else WORD.sub(" ", text.lower()).strip()
        tokens = None if clean is None else ([] if clean == "" else clean.split(" "))
        content = None if tokens is None else [t for t in tokens if t not in REVIEW_STOPWORDS]
        r = obj.get("rating")
        rating = int(float(r)) if r is not None and float(r) in (1, 2, 3, 4, 5) else None
        out[rid] = dict(product_id=obj.get("product_id"), rating=rating, text=text, clean=clean,
                        tokens=tokens, content=content)
    return out


def test_clean_transform(spark, feed):
    got = {r.record_id: r for r in reviews.json_clean_transform(spark, feed).collect()}
    want = py_reviews()
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert (g.rating, g.text, g.clean, g.tokens, g.content_tokens) == (
            w["rating"], w["text"], w["clean"], w["tokens"], w["content"])


def test_quarantine_and_valid_cover_input(spark, feed):
    bad = reviews.review_json_quarantine(spark, feed).collect()
    assert sorted((r.record_id, r.reason) for r in bad) == [(900, "malformed"), (901, "not_object"), (902, "missing_id")]


def test_word_and_bigram_counts(spark, feed):
    want = py_reviews()
    occ, rev = collections.Counter(), collections.Counter()
    bocc, brev = collections.Counter(), collections.Counter()
    for w in want.values():
        toks = w["content"] or []
        occ.update(toks)
        rev.update(set(toks))
        bg = [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        bocc.update(bg)
        brev.update(set(bg))
    got = {r.token: (r.occurrences, r.reviews) for r in reviews.review_word_counts(spark, feed).collect()}
    assert got == {t: (occ[t], rev[t]) for t in occ}
    got_bg = {r.bigram: (r.occurrences, r.reviews) for r in reviews.review_bigram_counts(spark, feed).collect()}
    assert got_bg == {b: (bocc[b], brev[b]) for b in bocc if bocc[b] >= 5}


def test_top_terms_and_tfidf(spark, feed):
    import math

    want = py_reviews()
    by_rating = collections.defaultdict(collections.Counter)
    docs = collections.defaultdict(collections.Counter)
    for w in want.values():
        if w["rating"] is not None:
            by_rating[w["rating"]].update(w["content"] or [])
        if w["product_id"] is not None:
            docs[w["product_id"]].update(w["content"] or [])
    expected = set()
    for rating, counts in by_rating.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        expected |= {(rating, i + 1, t, c) for i, (t, c) in enumerate(ranked)}
    got = {tuple(r) for r in reviews.review_top_terms_by_rating(spark, feed).collect()}
    assert got == expected
    docs = {p: c for p, c in docs.items() if c}
    n = len(docs)
    df = collections.Counter(t for c in docs.values() for t in c)
    tf_expected = {}
    for p, counts in docs.items():
        scored = sorted(((c * math.log(n / df[t]), t) for t, c in counts.items()), key=lambda x: (-x[0], x[1].encode()))
        for i, (s, t) in enumerate(scored[:10]):
            tf_expected[(p, i + 1)] = (t, round(s, 9))
    got_tf = {(r.product_id, r.rank): (r.token, round(r.tfidf, 9)) for r in reviews.review_tfidf_top_terms(spark, feed).collect()}
    assert got_tf == tf_expected


def test_exact_and_near_duplicates(spark, feed):
    want = py_reviews()
    groups = collections.defaultdict(list)
    for rid, w in want.items():
        if w["clean"]:
            groups[w["clean"]].append(rid)
    exact = {(c, len(ids), min(ids)) for c, ids in groups.items() if len(ids) >= 2}
    assert {tuple(r) for r in reviews.review_exact_duplicates(spark, feed).collect()} == exact
    sets = {rid: set(w["tokens"]) for rid, w in want.items() if w["tokens"] and len(set(w["tokens"])) >= 5}
    true_pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            true_pairs[(a, b)] = round(j, 9)
    got = {(r.record_id_a, r.record_id_b): round(r.jaccard, 9) for r in reviews.review_near_duplicates(spark, feed).collect()}
    assert got == true_pairs
    smallest = {rid: rid for rid in want}
    for _ in want:
        for a, b in true_pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    sizes = collections.Counter(smallest.values())
    assert {tuple(r) for r in reviews.review_near_duplicate_groups(spark, feed).collect()} == {(r, g, sizes[g]) for r, g in smallest.items()}


def test_length_stats(spark, feed):
    want = py_reviews()
    stats = collections.defaultdict(list)
    for w in want.values():
        stats[w["rating"]].append(w)
    expected = set()
    for rating, ws in stats.items():
        sizes = [len(w["tokens"]) for w in ws if w["text"] is not None]
        expected.add((rating, len(ws), sum(1 for w in ws if w["text"]),
                      round(sum(sizes) / len(sizes), 9) if sizes else None, max(sizes) if sizes else None))
    got = {(r.rating, r.reviews, r.with_text, None if r.avg_tokens is None else round(r.avg_tokens, 9), r.max_tokens)
           for r in reviews.review_length_stats(spark, feed).collect()}
    assert got == expected


def test_similar_token_sets_match_all_pairs(spark, capsys):
    # Made-up words, few enough that many sets are nearly alike.
    r, sets = random.Random(5), []
    for size in (5, 6, 9, 10, 16, 25, 40, 90, 200):
        for _ in range(4):
            start = r.sample(range(size * 3), size)
            sets.append(start)
            for changed in (1, max(size // 10, 1), size // 5, size // 4):
                sets.append(start[changed:] + r.sample(range(1000, 1300), r.randrange(changed + 1)))
    posted = spark.createDataFrame([(i, [f"w{t}" for t in s]) for i, s in enumerate(sets)], "record_id long, tokens array<string>")
    found = reviews.near_duplicate_pairs(posted)
    got = {(x.record_id_a, x.record_id_b) for x in found.collect()}
    apart = [set(s) for s in sets]
    assert got == {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
                   if min(len(apart[a]), len(apart[b])) >= 5 and 10 * len(apart[a] & apart[b]) >= 8 * len(apart[a] | apart[b])}
    found.explain()
    assert "SortMergeJoin [signature" in capsys.readouterr().out


def test_a_long_chain_of_near_duplicates_is_one_group(spark, tmp_path):
    # Made-up reviews: each shares all words but one with the next.
    texts = [" ".join(f"word{i + j}" for j in range(20)) for i in range(150)]
    rows = [(i * 7919 % 150, json.dumps({"review_id": 1, "text": t}), dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, schemas.REVIEW_RECORDS).write.parquet(str(tmp_path / "review_records.parquet"))
    groups = reviews.review_near_duplicate_groups(spark, str(tmp_path))
    assert {(x.group_id, x.group_size) for x in groups.collect()} == {(0, 150)}

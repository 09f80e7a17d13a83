"""Near copies and evaluation passages against plain versions on small texts."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from kolam.llm.decontamination import evaluation_passages
from kolam.llm.graph import smallest_reachable
from kolam.llm.simhash import keep_one_of_each, links, near_copies


def groups_of(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {n: find(n) for n in nodes}


def test_components(spark):
    r = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(r.randrange(80), r.randrange(80)) for _ in range(40)] + [(-5, 500 + i) for i in range(50)] + [(7, 7)]
    got = {x.node: x.root for x in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {frozenset(e) for e in edges}
    expected = groups_of({n for e in edges if e[0] != e[1] for n in e}, lambda a, b: frozenset((a, b)) in linked)
    assert got == expected


def test_links_match_all_pairs(spark):
    r = random.Random(2)
    values = {r.getrandbits(64) - 2**63 for _ in range(40)} | {0, -1, 1, 3, -2, -2**63, 2**63 - 1}
    for v in list(values):
        for _ in range(4):
            flipped = (v & (2**64 - 1)) ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) ^ r.choice([0, 1 << 63, 1 << 60])
            values.add(flipped - 2**64 if flipped >= 2**63 else flipped)
    got = {tuple(x) for x in links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2}


def test_filed_fingerprints_are_never_sent_whole_to_every_task(spark, capsys):
    found = links(spark.range(2000).select(F.xxhash64("id").alias("fingerprint")).distinct())
    found.explain()
    found.collect()
    found.explain()
    plans = capsys.readouterr().out
    assert "isFinalPlan=true" in plans and "SortMergeJoin" in plans and "Broadcast" not in plans


def test_stored_fingerprints_are_linked_without_a_broadcast(spark, capsys):
    # What is stored has sizes known only while the job runs; these choose the join again.
    found = links(spark.range(3000).select(F.xxhash64("id").alias("fingerprint")).checkpoint().groupBy("fingerprint").agg(F.count("*").alias("n")))
    found.collect()
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_groups_are_named_without_a_broadcast(spark, capsys):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some text"), F.col("id") % 200).alias("text"))
    found = near_copies(docs)
    assert len(found.collect()) == 300
    found.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    r = random.Random(3)
    long = [" ".join(f"w{r.randrange(999)}" for _ in range(400)) for _ in range(12)]
    texts = [None, "", " \n", "One two", "one  TWO", "É x y"] + long + [t.replace("w1 ", "w2 ", 1) + " end" for t in long] + [long[0]] * 5
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, long[1], "x"), (0, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = near_copies(docs).collect()
    assert len(got) == len(rows)
    prints = {plain_fingerprint(t) for _, t, _ in rows}
    group = groups_of(prints, lambda a, b: bin(a ^ b).count("1") <= 2)
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[group[plain_fingerprint(t)]] = min(first.get(group[plain_fingerprint(t)], i), i)
    expected = sorted((str(i), f"{plain_fingerprint(t):016x}", first[group[plain_fingerprint(t)]]) for i, t, _ in rows)
    assert sorted((str(x.doc_id), x.fingerprint, x.component_id) for x in got) == expected
    kept = keep_one_of_each(docs)
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(first.values())) and kept.columns == docs.columns
    assert near_copies(docs.where("false")).count() == 0


def test_one_of_each_without_usable_ids(spark):
    r = random.Random(5)
    texts = [" ".join(f"w{r.randrange(999)}" for _ in range(200)) for _ in range(8)]
    rows = [(None, t) for t in texts[:5]] + [(None, texts[0])] + [(7, t) for t in texts[5:]] + [(9, texts[5])]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, t) for t in texts[:5]] + [(7, t) for t in texts[5:]]))


def test_evaluation_passages(spark):
    r = random.Random(4)
    word = lambda: r.choice(["a", "the", "É1", "or", "xy", "2"]) + r.choice("abcdefgh")
    texts = lambda n, size: [" ".join(word() for _ in range(r.randrange(1, size))) for _ in range(n)]
    items = [(i, t) for i, t in enumerate([*texts(30, 40), "Solo", "solo?", "", None, "two words"])] + [(3, "another text of item three"), (None, "lost")]
    items[1] = (1, items[0][1])
    docs = [(i, t) for i, t in enumerate([*texts(20, 60), None, "", "SOLO", "lost"])]
    for i in range(30, 60):
        cut = (r.choice(items)[1] or "").split()
        start = r.randrange(len(cut) + 1)
        docs.append((i, " ".join([*texts(1, 20), *cut[start:start + r.choice([9, 10, 14, 99])]]).upper() + "; " + r.choice(["solo", "two-words", "", "two words"])))
    docs += [docs[30], docs[31], (docs[32][0], docs[33][1]), (None, docs[34][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def expected(text):
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            for passage in {tuple(w[i:i + 10]) for i in range(max(len(w) - 9, 1))} if w and item is not None else ():
                for at in range(len(own) - len(passage) + 1):
                    if tuple(own[at:at + len(passage)]) == passage:
                        hit |= set(range(at, at + len(passage)))
                        found.add(str(item))
        return len(own), len(hit), sorted(found)

    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id int, text string, lowest int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = evaluation_passages(table, benchmark).collect()
    assert sorted(((x.doc_id, x.n_words, x.n_hit, x["items"]) for x in got), key=str) == sorted(((i, *expected(t)) for i, t in docs), key=str)
    assert evaluation_passages(table, benchmark.where("false")).agg(F.sum("n_hit")).first()[0] == 0
    assert evaluation_passages(table.where("false"), benchmark).count() == 0

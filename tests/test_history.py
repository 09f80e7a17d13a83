"""Type-2 history from a change feed, and the insert-only dimension."""

import datetime as dt

from kolam.operators import dimensions
from kolam.plans import customers

T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def t(h):
    return T0 + dt.timedelta(hours=h)


def test_scd2_versions(spark):
    # Made-up customer changes; ids 10 and 11 arrive out of order and one change repeats.
    rows = [
        (1, 10, "I", "Ani", t(0), t(0)),
        (2, 10, "U", "Ani", t(1), t(1)),          # same name: no new version
        (4, 10, "U", "ANI", t(3), t(3)),          # case change counts
        (3, 10, "D", None, t(2), t(5)),           # late delete placed by changed_at
        (3, 10, "D", None, t(2), t(5)),           # repeated delivery
        (5, 11, "U", "Budi", t(1), t(1)),
        (6, 11, "U", "Budi2", t(1), t(1)),        # same instant: empty first interval dropped
        (7, 11, "D", None, t(4), t(4)),
        (8, 11, "D", None, t(6), t(6)),           # nothing current: ignored
    ]
    df = spark.createDataFrame(rows, "change_id long, customer_id long, op string, name string, "
                                     "changed_at timestamp, received_at timestamp")
    got = {(r.customer_id, r.name, r.valid_from, r.valid_to, r.is_current)
           for r in dimensions.scd2_from_changes(df).collect()}
    naive = {(c, n, a.replace(tzinfo=None) if a else None, b.replace(tzinfo=None) if b else None, cur)
             for c, n, a, b, cur in {
                 (10, "Ani", t(0), t(2), False), (10, "ANI", t(3), None, True), (11, "Budi2", t(1), t(4), False)}}
    assert got == naive
    latest = customers.latest_customer_state(df).collect()
    state = {r.customer_id: (r.name, r.deleted, r.changes) for r in latest}
    assert state == {10: ("ANI", False, 4), 11: (None, True, 4)}


def test_insert_only_dimension(spark):
    dim = spark.createDataFrame([(1, "Old")], "id long, name string")
    src = spark.createDataFrame([(1, "New"), (2, "Two"), (None, "x"), (2, "Two")], "id long, name string")
    out = dimensions.load_dimension(dim, src, "id")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Old"), (2, "Two")]
    assert sorted(tuple(r) for r in dimensions.load_dimension(out, src, "id").collect()) == [(1, "Old"), (2, "Two")]


def test_update_dedup_against_python(spark, tmp_path):
    import random

    rnd = random.Random(3)
    rows = []
    for cid in range(1, 400):
        # Made-up change feed; customer 1 holds about a third of all changes.
        rows.append((len(rows) + 1, 1 if rnd.random() < 0.35 else rnd.randint(2, 40), rnd.choice("IUD"),
                     rnd.choice(["A", "a", None, "B"]), t(rnd.randint(0, 50)), t(rnd.randint(0, 80))))
    rows += rows[:5]
    schema = ("change_id long, customer_id long, op string, name string, "
              "changed_at timestamp, received_at timestamp")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "customer_updates.parquet"))
    got = {r.change_id: (r.seq, r.arrived_late) for r in customers.customer_update_dedup(spark, str(tmp_path)).collect()}
    uniq = {r[0]: r for r in rows}
    want = {}
    by = {}
    for r in uniq.values():
        by.setdefault(r[1], []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: (r[4], r[0]))
        for i, r in enumerate(rs):
            later = [x[5] for x in rs[i + 1:]]
            want[r[0]] = (i + 1, bool(later) and min(later) < r[5])
    assert got == want
    # History built through the chunked scan equals a single-pass replay per customer.
    hist = {(r.customer_id, r.name, r.valid_from, r.valid_to) for r in
            dimensions.scd2_from_changes(spark.read.parquet(str(tmp_path / "customer_updates.parquet"))).collect()}
    expected = set()
    for cid, rs in by.items():
        current = None
        versions = []
        for r in rs:
            op, name, at = r[2], r[3], r[4].replace(tzinfo=None)
            if op in "IU" and (current is None or current[1] != name):
                if current is not None:
                    versions.append((cid, current[1], current[0], at))
                current = (at, name)
            elif op == "D" and current is not None:
                versions.append((cid, current[1], current[0], at))
                current = None
        if current is not None:
            versions.append((cid, current[1], current[0], None))
        expected |= {v for v in versions if v[2] != v[3]}
    assert hist == expected

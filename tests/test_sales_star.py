"""Versions as of an instant, with one customer over many tasks, and the checks of the sales star."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kolam import schemas
from kolam.operators.dimensions import version_as_of
from kolam.plans.sales_star import check_keys

UTC = dt.timezone.utc


def test_version_as_of(spark):
    rnd = random.Random(3)
    at = lambda minute: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
    # Customer 1 has most of the rows; some versions end before the next begins, and some rows fall on their bounds.
    history, rows = [], []
    for customer in range(1, 30):
        bounds = sorted(rnd.sample(range(1000), 40 if customer == 1 else 4))
        for begin, end in zip(bounds[::2], [*bounds[1::2]], strict=True):
            history.append((f"{customer}-{begin}", customer, f"name {begin}", at(begin), at(end) if end != bounds[-1] else None, end == bounds[-1]))
    for i in range(3000):
        customer = rnd.choice([1, 1, 1, rnd.randrange(1, 40), None])
        rows.append((i, customer, None if i % 50 == 0 else at(rnd.choice([rnd.randrange(1100), *[int((h[3] - at(0)).total_seconds() // 60) for h in history[:3]]]))))
    found = version_as_of(spark.createDataFrame(history, schemas.DIM_CUSTOMER_HISTORY), spark.createDataFrame(rows, "id long, buyer long, time timestamp"), "buyer", "time")
    want = {i: next((h[0] for h in history if h[1] == c and t and h[3] <= t and (h[4] is None or t < h[4])), None) for i, c, t in rows}
    assert {r.id: r.customer_sk for r in found.select("id", "version.customer_sk").collect()} == want
    assert found.columns == ["id", "buyer", "time", "version"] and found.count() == len(rows)


def test_keys_that_do_not_fit(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "product_id long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c")], "id long, name string")
    check_keys(fact, {"product_id": (dim, "id")})
    for bad in (3, 4):
        with pytest.raises(ValueError, match=rf"\[{bad}\]"):
            check_keys(fact.unionByName(spark.range(1).select(F.lit(bad).cast("long").alias("product_id"))), {"product_id": (dim, "id")})

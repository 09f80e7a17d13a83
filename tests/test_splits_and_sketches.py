"""Approximate reports against exact ranks, and splits of a table against the whole."""

import collections

import pytest

from kolam.plans import approx, quality, reports
from kolam.operators.ranking import global_positions
from kolam.sources.tables import read_table


def test_payment_lag_percentiles_are_near_their_rank(spark, sf001):
    lags = collections.defaultdict(list)
    for r in approx.payment_lags(spark, sf001).selectExpr("year(date) * 100 + month(date) as month", "lag_days").collect():
        lags[r.month].append(r.lag_days)
    got = approx.approx_payment_lag_percentiles(spark, sf001).collect()
    assert {r.month: r.payments for r in got} == {m: len(v) for m, v in lags.items()}
    for r in got:
        of_month = lags[r.month]
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(v < value for v in of_month) / len(of_month) - 0.01 <= share <= sum(v <= value for v in of_month) / len(of_month) + 0.01


def test_quarantined_lines_are_those_that_break_a_rule(spark, sf001):
    ids = lambda table, key: {r[0] for r in read_table(spark, sf001, table).select(key).collect()}
    orders, products = ids("customer_orders", "order_number"), ids("products", "id")

    def reason(line):
        if line.order_number not in orders:
            return "orphan_order"
        if line.product_id is None:
            return "null_product"
        if line.product_id not in products:
            return "unknown_product"
        return "null_quantity" if line.quantity is None else "null_amount" if line.usd_amount is None else None

    want = collections.Counter((*r, reason(r)) for r in read_table(spark, sf001, "order_lines").select(*quality.LINE_COLUMNS).collect())
    got = collections.Counter(map(tuple, quality.order_lines_quarantine(spark, sf001).collect()))
    assert got == {k: n for k, n in want.items() if k[-1]}


@pytest.mark.parametrize("count", [0, 1, 2, 7, 23])
def test_scores_follow_positions(spark, count):
    rows = [(i, (i * 7) % 5 if i % 6 else None) for i in range(count)]
    feats = spark.createDataFrame(rows, "customer_id long, value int")
    score = reports._score(feats, feats.value, count)
    got = {r.customer_id: r.score for r in feats.select("customer_id", score.alias("score")).collect()}
    ranked = global_positions(feats, [feats.value.asc(), feats.customer_id.asc()]).collect()
    assert got == {r.customer_id: 1 + 5 * (r.position - 1) // count for r in ranked}

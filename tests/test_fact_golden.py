"""The fact on a hand-written order-to-payment history, over two loads."""

import datetime as dt
from decimal import Decimal

import pytest

from kolam import schemas
from kolam.operators import facts
from kolam.sources.tables import Source, as_of, conform

D = dt.date.fromisoformat


def _source(spark) -> Source:
    customers = spark.createDataFrame([(1, "Ani"), (2, "Budi 100%"), (3, "Citra")], "id long, name string")
    orders = spark.createDataFrame([
        ("O1", 1, D("2022-08-01")), ("O2", 2, D("2022-08-02")), ("O3", 3, D("2022-08-06")),
        ("O4", 99, D("2022-08-05")), ("O5", 1, D("2021-12-30")), ("O6", 2, D("2022-08-12")),
    ], "order_number string, customer_id long, date date")
    lines = spark.createDataFrame([
        ("O1", 1, 1, 2, Decimal("10.50")), ("O1", 2, 2, 1, Decimal("4.00")), ("O2", 1, 1, 3, Decimal("7.25")),
        ("O4", 1, 1, 1, Decimal("100.00")), ("O4", 2, 2, 2, None), ("O5", 1, 1, 4, Decimal("2.50")),
        ("O6", 1, 1, 5, Decimal("1.10")),
    ], "order_number string, line_number int, product_id long, quantity int, usd_amount decimal(18,2)")
    invoices = spark.createDataFrame([
        ("I1", "O1", D("2022-08-03")), ("I1b", "O1", D("2022-08-13")), ("I2", "O2", D("2022-08-02")),
        ("I4", "O4", D("2022-08-04")), ("I5a", "O5", D("2022-01-02")), ("I5b", "O5", D("2022-02-01")),
    ], "invoice_number string, order_number string, date date")
    payments = spark.createDataFrame([
        ("P1", "I1", D("2022-08-08")), ("P2", "I2", D("2022-08-14")), ("P4", "I4", D("2022-08-07")),
        ("P5a", "I5a", D("2022-01-10")), ("P5b", "I5a", D("2022-01-20")),
    ], "payment_number string, invoice_number string, date date")
    return Source(
        customers=conform(customers, schemas.CUSTOMERS), orders=conform(orders, schemas.CUSTOMER_ORDERS),
        order_lines=conform(lines, schemas.ORDER_LINES), invoices=conform(invoices, schemas.INVOICES),
        payments=conform(payments, schemas.PAYMENTS),
    )


M = Decimal
AFTER_RUN_2 = {
    (20220801, 20220803, 20220808, 1, "O1", "I1", "P1", 3, M("25.00"), 2, 5),
    (20220802, 20220802, 20220814, 2, "O2", "I2", "P2", 3, M("21.75"), 0, 12),
    (20220806, None, None, 3, "O3", None, None, 0, M("0.00"), 0, 0),
    (20220805, 20220804, 20220807, None, "O4", "I4", "P4", 3, M("100.00"), -1, 3),
    (20211230, 20220102, 20220110, 1, "O5", "I5a", "P5a", 4, M("10.00"), 3, 8),
    (20211230, 20220102, 20220120, 1, "O5", "I5a", "P5b", 4, M("10.00"), 3, 18),
    (20211230, 20220201, None, 1, "O5", "I5b", None, 4, M("10.00"), 33, 0),
    (20220812, None, None, 2, "O6", None, None, 5, M("5.50"), 0, 0),
}


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def source(spark):
    return _source(spark)


def test_two_loads_match_golden(spark, source):
    empty = spark.createDataFrame([], schemas.FACT_ORDER)
    run1 = facts.refresh_fact(empty, as_of(source, "2022-08-11"), "payment")
    assert len(_rows(run1)) == 7
    run2 = facts.refresh_fact(run1, as_of(source, "2022-08-15"), "payment")
    assert _rows(run2) == AFTER_RUN_2


def test_third_run_changes_nothing(spark, source):
    empty = spark.createDataFrame([], schemas.FACT_ORDER)
    run1 = facts.refresh_fact(empty, as_of(source, "2022-08-11"))
    run2 = facts.refresh_fact(run1, as_of(source, "2022-08-15"))
    run3 = facts.refresh_fact(run2, as_of(source, "2022-08-15"))
    assert _rows(run3) == _rows(run2)


def test_fused_refresh_equals_append_then_sync(spark, source):
    empty = spark.createDataFrame([], schemas.FACT_ORDER)
    run1 = facts.refresh_fact(empty, as_of(source, "2022-08-11"))
    later = as_of(source, "2022-08-15")
    two_step = facts.sync_open_orders(facts.append_new_orders(run1, later), later)
    assert _rows(two_step) == _rows(facts.refresh_fact(run1, later))


def test_order_to_invoice_payment_lag_repeats_invoice_lag(spark, source):
    fact = facts.order_snapshot(source, payment_lag="order_to_invoice").collect()
    assert all(r.invoice_to_payment_lag_days == r.order_to_invoice_lag_days for r in fact)


def test_delete_orders_ignores_null_and_repeats(spark, source):
    fact = facts.order_snapshot(source)
    keys = spark.createDataFrame([("O5",), ("O5",), (None,)], "order_number string")
    left = facts.delete_orders(fact, keys).collect()
    assert {r.order_number for r in left} == {"O1", "O2", "O3", "O4", "O6"}
    assert len(left) == len(fact.collect()) - 3


def test_fact_plan_has_no_python_or_cartesian(spark, source):
    plan = facts.order_snapshot(source)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_refresh_on_disk_is_repeatable(spark, source, tmp_path):
    from kolam.plans.warehouse import FACT, fact_of_store, refresh_warehouse

    def tables(store):
        read = {name: store.read(name, schema) for name, schema in schemas.WAREHOUSE_SCHEMAS.items() if name != FACT}
        return {name: sorted(map(tuple, df.collect()), key=str) for name, df in (read | {FACT: fact_of_store(store)}).items()}

    root = str(tmp_path / "wh")
    refresh_warehouse(spark, as_of(source, "2022-08-11"), root, "2022-08-11")
    store = refresh_warehouse(spark, as_of(source, "2022-08-15"), root, "2022-08-15")
    snapshot = tables(store)
    assert _rows(fact_of_store(store)) == AFTER_RUN_2
    assert len(snapshot["dim_date"]) == 365 and len(snapshot["dim_customer"]) == 3
    again = refresh_warehouse(spark, as_of(source, "2022-08-15"), root, "2022-08-15")
    assert tables(again) == snapshot


def test_partitioned_fact_drops_emptied_month_and_keeps_files(spark, source, tmp_path):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from kolam.plans.warehouse import partition_report, read_partitioned_fact, refresh_partitioned_fact
    from kolam.sources.storage import list_dirs

    path = str(tmp_path / "fact")
    refresh_partitioned_fact(spark, as_of(source, "2022-08-11"), path)
    first = {r.order_month for r in partition_report(spark, path).collect()}
    assert first == {202112, 202208}
    # O5 (the only order of 2021-12, still open) disappears from the source before the second load.
    later = as_of(source, "2022-08-15")
    later = replace(later, orders=later.orders.where(F.col("order_number") != "O5"))
    refresh_partitioned_fact(spark, later, path)
    assert {r.order_month for r in partition_report(spark, path).collect()} == {202208}
    expected = {r for r in AFTER_RUN_2 if r[4] != "O5"}
    assert _rows(read_partitioned_fact(spark, path).drop("order_month")) == expected
    assert len([d for d in list_dirs(spark, path) if d.startswith("rev-")]) == 2

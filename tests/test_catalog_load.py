"""Daily loads into named tables: what each run changes, and what a stopped one leaves."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kolam import schemas
from kolam.operators import facts
from kolam.plans import catalog_load, sql_text, warehouse
from kolam.sources.catalog import publish
from kolam.sources.fact_store import MONTHLY_FACT, FactStore, with_index
from kolam.sources.tables import as_of, read_source

from .helpers import assert_same, bag, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_runs_match_sql(spark, data_dir, tables):
    rows = catalog_load.warehouse_catalog_load(spark, f"{data_dir}/{tables}").collect()
    assert all(r.rows_added == r.rows_removed == 0 for r in rows if r.run == 4)
    assert_same(rows, duck(f"{data_dir}/{tables}", sql_text("warehouse_catalog_load")))


def test_stopped_load(spark, data_dir, tmp_path, monkeypatch):
    source = read_source(spark, f"{data_dir}/sf0.001")
    load = lambda day: catalog_load.load_catalog_warehouse(spark, as_of(source, day), str(tmp_path), "stopped", day)
    tables = lambda: {name: bag(spark.table(f"stopped.{name}").collect()) for name in schemas.WAREHOUSE_SCHEMAS}
    load("2023-06-30")
    first, opened = tables(), spark.table("stopped.fact_order_accumulating")
    with monkeypatch.context() as m:
        # The dimensions and the fact's files are written, but the load never gets to its end.
        m.setattr(FactStore, "refresh", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            load("2024-12-31")
    assert tables() == first
    load("2024-12-31")
    assert bag(opened.collect()) == first["fact_order_accumulating"]
    assert tables()["fact_order_accumulating"] == bag(warehouse.fact_of_store(warehouse.TableStore(spark, str(tmp_path))).collect())
    assert spark.table("stopped.dim_customer").count() == source.customers.count()


def test_publish_without_files(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS names")
    publish(spark, "names.nothing", schemas.FACT_ORDER, [])
    assert spark.table("names.nothing").count() == 0 and spark.table("names.nothing").schema == schemas.FACT_ORDER


def test_orders_are_replaced_by_month(spark, data_dir, tmp_path):
    source = read_source(spark, f"{data_dir}/sf0.001")
    store = FactStore(spark, str(tmp_path))
    store.add_new_orders(as_of(source, "2023-06-30"))
    before, snapshot = store.revisions(), facts.order_snapshot(source)
    some = store.orders().where("order_month = 202203").limit(2).select("order_number")
    names = [r.order_number for r in some.collect()]
    store.delete_orders(spark.createDataFrame([(n,) for n in [*names, names[0], None, "unknown"]], "order_number string"))
    assert {m for m, r in store.revisions().items() if before[m] != r} == {202203}
    assert store.rows().where(F.col("order_number").isin(names)).count() == 0

    # A repair brings back the deleted orders and the later documents of closed ones, and a second finds nothing.
    stored, true = (bag(df.select(*schemas.FACT_COLUMNS).collect()) for df in (store.rows(), snapshot))
    report = {r.order_number: r for r in store.repair(source).collect()}
    at = schemas.FACT_COLUMNS.index("order_number")
    for side, all_rows, wrong in ((stored, "stored_rows", "stale_rows"), (true, "true_rows", "missing_rows")):
        other = true if side is stored else stored
        expected = {}
        for row, n in (side - other).items():
            expected[row[at]] = expected.get(row[at], 0) + n
        assert expected == {k: r[wrong] for k, r in report.items() if r[wrong]}
        assert all(r[all_rows] == sum(n for row, n in side.items() if row[at] == k) for k, r in list(report.items())[:20])
    assert set(names) <= set(report)
    assert bag(store.rows().select(*schemas.FACT_COLUMNS).collect()) == true
    assert store.repair(source).count() == 0


def test_the_index_shuffles_no_rows_that_lie_by_order(spark):
    row = lambda order, payment: (20240105, 20240106, payment, 1, order, "INV-1", None, 1, Decimal("2.00"), 1, 0, 202401)
    rows = spark.createDataFrame([row("SO-1", 20240107), row("SO-1", None), row("SO-2", 20240107)], MONTHLY_FACT).repartition(4, "order_number")
    indexed = with_index(rows)
    assert indexed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = indexed.where("index is not null").select("index.order_number", "index.order_month", "index.is_open", "index.fact_rows")
    assert bag(found.collect()) == bag([("SO-1", 202401, True, 2), ("SO-2", 202401, False, 1)])

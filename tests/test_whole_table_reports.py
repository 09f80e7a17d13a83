"""Reports over whole tables: their rows, and that no task groups a whole file by its keys."""

import datetime as dt
from decimal import Decimal

import pytest

from kolam import schemas
from kolam.plans import quality, reports

DAY = dt.date(2024, 2, 3)
# Made-up rows: an order with lines of two categories, and documents of orders and invoices that do not exist.
ROWS = {
    "customers": (schemas.CUSTOMERS, [{"id": 1, "name": "One"}]),
    "products": (schemas.PRODUCTS, [{"id": 1, "category": "feed"}, {"id": 2, "category": "pump"}]),
    "customer_orders": (schemas.CUSTOMER_ORDERS, [{"order_number": "A", "customer_id": 1, "date": DAY},
                                                  {"order_number": "B", "customer_id": 7, "date": dt.date(2024, 3, 1)}]),
    "order_lines": (schemas.ORDER_LINES, [{"order_number": o, "line_number": n, "product_id": p, "quantity": 2, "usd_amount": Decimal(3)}
                                          for o, n, p in (("A", 1, 1), ("A", 2, 2), ("A", 3, 2), ("B", 1, 1), ("X", 1, 1), ("X", 2, 1))]),
    "invoices": (schemas.INVOICES, [{"invoice_number": "I", "order_number": "A", "date": dt.date(2024, 2, 1)}]),
    "payments": (schemas.PAYMENTS, [{"payment_number": "P", "invoice_number": "J", "date": DAY}]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in ROWS.items():
        full = [tuple(r.get(f.name, dt.datetime(2024, 1, 1) if f.name == "created_at" else None) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def test_cube_counts_an_order_once_in_each_subtotal(spark, tables, capsys):
    cube = reports.sales_cube(spark, tables)
    got = {(r.year, r.quarter_of_year, r.month, r.category): (r.orders, r.quantity, r.usd_amount) for r in cube.collect()}
    month = {2: {None: (1, 6), "feed": (1, 2), "pump": (1, 4)}, 3: {None: (1, 2), "feed": (1, 2)}}
    both = {None: (2, 8), "feed": (2, 4), "pump": (1, 4)}
    parts = [((2024, 1, m), sums) for m, sums in month.items()] + [((2024, 1, None), both), ((2024, None, None), both), ((None, None, None), both)]
    assert got == {(*period, c): (n, q, 3 * q) for period, sums in parts for c, (n, q) in sums.items()}
    cube.explain()
    grouped = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(keys" in line and "spark_grouping_id" in line]
    assert grouped and not any("order_number" in line.split("functions=")[0] for line in grouped)


def test_only_missing_keys_are_grouped(spark, tables, capsys):
    orphans = quality.orphan_references(spark, tables)
    assert {tuple(r) for r in orphans.collect()} == {("order_lines", "X", 2), ("payments", "J", 1)}
    orphans.explain()
    plan = capsys.readouterr().out
    assert plan.index("HashAggregate") < plan.index("LeftAnti")


def test_validation_places_rows_by_key_before_grouping(spark, tables, capsys):
    report = quality.source_validation_report(spark, tables)
    found = {(r.table_name, r.check_name) for r in report.collect() if r.violations}
    assert found == {("customer_orders", "unknown_customer"), ("order_lines", "orphan_order"),
                     ("invoices", "before_order"), ("payments", "orphan_invoice")}
    report.explain()
    plan = capsys.readouterr().out
    assert all(f"hashpartitioning({key}#" in plan for key in ("id", "order_number", "invoice_number"))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan

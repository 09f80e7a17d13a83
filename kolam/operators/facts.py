"""The accumulating order-to-payment fact and the aggregates it depends on.

Grain: one row per order x invoice x payment.  An order without invoices has
one row with a NULL invoice, an invoice without payments one row with a NULL
payment.  Order totals repeat on every row of their order.

Plan shape (checked with ``explain``):

* order lines are summed per order *before* any join (partial aggregation
  on the map side, then one shuffle by ``order_number``), so invoices and
  payments multiply one row per order instead of every line;
* orders are joined to the known customer ids while they are still narrow;
  a large distributor holding a big share of orders is a skewed key there,
  which adaptive execution splits (or broadcasts the id set when its measured
  size allows);
* orders, line totals and invoices all join on ``order_number``, so they
  share one hash partitioning; only the payment join re-shuffles, by
  ``invoice_number``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kolam import schemas
from kolam.functions.dates import date_key, lag_days_or_zero
from kolam.operators.incremental import new_rows, with_keys, without_keys
from kolam.sources.tables import Source


def line_amount() -> Column:
    """Quantity times unit price; NULL when either is NULL."""
    return F.col("quantity") * F.col("usd_amount")


def order_line_totals(order_lines: DataFrame) -> DataFrame:
    """Per order number: line count, total quantity, total value, last line number.

    Repeated line rows count each time.  Totals are 0 when no line has a value.
    """
    return (
        order_lines.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
            F.coalesce(F.sum(line_amount()), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("total_usd_amount"),
            F.max("line_number").cast("int").alias("max_line_number"),
        )
    )


def known_customer_ids(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids, as the lookup side of the customer join."""
    return customers.select(F.col("id").alias("known_id")).where(F.col("known_id").isNotNull()).distinct()


def order_snapshot(source: Source, payment_lag: str = "payment", line_totals: DataFrame | None = None) -> DataFrame:
    """Build the 11-column fact for every order of ``source``.

    ``line_totals`` (order_number, total_quantity, total_usd_amount) may be
    given instead of summing ``source.order_lines``, e.g. when lines arrive
    already summed per order.

    ``payment_lag="payment"`` measures invoice-to-payment days;
    ``"order_to_invoice"`` repeats the order-to-invoice lag in that column, for
    compatibility with warehouses loaded that way.
    """
    if payment_lag not in ("payment", "order_to_invoice"):
        raise ValueError("payment_lag must be 'payment' or 'order_to_invoice'")
    known = known_customer_ids(source.customers)
    orders = (
        source.orders.select("order_number", "customer_id", F.col("date").alias("order_date"))
        .join(known, F.col("customer_id") == F.col("known_id"), "left")
        .select("order_number", F.col("known_id").alias("customer_id"), "order_date")
    )
    if line_totals is None:
        line_totals = order_line_totals(source.order_lines)
    totals = line_totals.select("order_number", "total_quantity", "total_usd_amount")
    invoices = source.invoices.select(
        "invoice_number", "order_number", F.col("date").alias("invoice_date")
    )
    payments = source.payments.select(
        "payment_number", "invoice_number", F.col("date").alias("payment_date")
    )
    # Payments meet invoices first: after the order join, orders without an invoice would share one NULL key.
    paid = invoices.join(payments, "invoice_number", "left")
    rows = orders.join(totals, "order_number", "left").join(paid, "order_number", "left")
    return fact_rows(rows, payment_lag)


def fact_rows(rows: DataFrame, payment_lag: str = "payment") -> DataFrame:
    """The fact's columns from orders (``order_date``, totals) with their invoices and payments beside them."""
    invoice_lag = lag_days_or_zero("order_date", "invoice_date")
    pay_lag = lag_days_or_zero("invoice_date", "payment_date") if payment_lag == "payment" else invoice_lag
    return rows.select(
        date_key("order_date").alias("order_date_id"),
        date_key("invoice_date").alias("invoice_date_id"),
        date_key("payment_date").alias("payment_date_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "order_number",
        "invoice_number",
        "payment_number",
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("int").alias("total_order_quantity"),
        F.coalesce(F.col("total_usd_amount"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("total_order_usd_amount"),
        invoice_lag.cast("int").alias("order_to_invoice_lag_days"),
        pay_lag.cast("int").alias("invoice_to_payment_lag_days"),
    )


def is_open() -> Column:
    """A fact row still waiting for an invoice or a payment date."""
    return F.col("invoice_date_id").isNull() | F.col("payment_date_id").isNull()


def open_order_numbers(fact: DataFrame) -> DataFrame:
    """Order numbers with at least one open fact row (may repeat)."""
    return fact.where(is_open()).select("order_number")


def snapshot_of(source: Source, orders: DataFrame, payment_lag: str = "payment",
                line_totals: DataFrame | None = None) -> DataFrame:
    """Fact rows of the given subset of the source's orders."""
    return order_snapshot(replace(source, orders=orders), payment_lag, line_totals)


def new_order_rows(fact: DataFrame, source: Source, payment_lag: str = "payment") -> DataFrame:
    """Fact rows of source orders whose order number is not yet in ``fact``."""
    return snapshot_of(source, new_rows(source.orders, fact, "order_number"), payment_lag)


def append_new_orders(fact: DataFrame, source: Source, payment_lag: str = "payment") -> DataFrame:
    """The whole new fact: ``fact`` unchanged plus rows of orders it lacks."""
    return fact.select(*schemas.FACT_COLUMNS).unionByName(new_order_rows(fact, source, payment_lag))


def sync_open_orders(fact: DataFrame, source: Source, payment_lag: str = "payment") -> DataFrame:
    """The whole new fact with every open order's rows rebuilt from ``source``.

    Closed orders never change; an open order gone from the source loses its
    rows; orders absent from ``fact`` are not added.
    """
    open_keys = open_order_numbers(fact)
    rebuilt = snapshot_of(source, with_keys(source.orders, open_keys, "order_number"), payment_lag)
    return without_keys(fact.select(*schemas.FACT_COLUMNS), open_keys, "order_number").unionByName(rebuilt)


def refresh_fact(fact: DataFrame, source: Source, payment_lag: str = "payment") -> DataFrame:
    """Append new orders, then rebuild open ones, in a single pass over the source.

    Equal to ``sync_open_orders(append_new_orders(fact, source), source)`` on a
    stable source: rows of closed orders are kept, every other source order gets
    its current snapshot rows.  Running it twice changes nothing.
    """
    closed = without_keys(fact.select(*schemas.FACT_COLUMNS), open_order_numbers(fact), "order_number")
    rebuilt = snapshot_of(source, new_rows(source.orders, closed, "order_number"), payment_lag)
    return closed.unionByName(rebuilt)


def delete_orders(fact: DataFrame, order_numbers: DataFrame) -> DataFrame:
    """``fact`` without every row whose order number is in ``order_numbers``."""
    keys = order_numbers.toDF("order_number") if order_numbers.columns != ["order_number"] else order_numbers
    return without_keys(fact, keys, "order_number")


def product_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity and value sold per product, from lines, so fact fan-out never overcounts.

    Lines are aggregated per product first (partial aggregation absorbs a
    best-selling product), then the product names are attached.
    """
    per_product = order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(line_amount()), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("total_usd_amount"),
    )
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return per_product.join(names, "product_id", "left").select(
        "product_id", "product_name", "line_count", "total_quantity", "total_usd_amount"
    )


FACT_KEY = ["order_number", "invoice_number", "payment_number"]


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two versions of the fact.

    Rows are matched on (order, invoice, payment) with NULL equal to NULL; a
    matched row is 'changed' when any other column differs (NULL-aware).
    Other columns come from the new version, or the old one for 'removed'.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in schemas.FACT_COLUMNS]).withColumn("_in_old", F.lit(True))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in schemas.FACT_COLUMNS]).withColumn("_in_new", F.lit(True))
    cond = [F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}")) for k in FACT_KEY]
    joined = o.join(n, cond[0] & cond[1] & cond[2], "full")
    others = [c for c in schemas.FACT_COLUMNS if c not in FACT_KEY]
    differs = F.lit(False)
    for c in others:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    side = F.col("_in_new").isNull()
    return joined.select(
        *[F.when(side, F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in schemas.FACT_COLUMNS],
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def row_differences(old: DataFrame, new: DataFrame, *by: str) -> DataFrame:
    """Per ``by`` (or in all): ``old_rows``, ``new_rows``, and how many rows were ``removed`` and ``added``.

    Rows compare by all columns, NULL equal to NULL, and as often as they occur.
    One aggregation of both sides together; groups without rows do not appear.
    """
    sides = old.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(new.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
    counted = sides.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return counted.groupBy(*by).agg(
        total("_old").alias("old_rows"), total("_new").alias("new_rows"),
        total(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("removed"),
        total(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("added"))


def order_month() -> Column:
    """The fact's partition column: yyyyMM of the order date key."""
    return F.floor(F.col("order_date_id") / 100).cast("int")

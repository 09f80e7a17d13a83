"""The history of the order backlog, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kolam import schemas
from kolam.operators.facts import order_line_totals
from kolam.sources.tables import Source, read_source

MEASURES = ["orders", "awaiting_invoice", "awaiting_payment", "open_usd_amount"]


def backlog_events(source: Source) -> DataFrame:
    """(date, changes of the four measures): what each order adds to the backlog, and when that leaves it again.

    An order awaits an invoice from its date to its first invoice, and a payment while
    any invoice of it is unpaid.  Spans of unpaid invoices that overlap count once.
    """
    orders = source.orders.where(F.col("date").isNotNull()).select("order_number", F.col("date").alias("ordered")).join(
        order_line_totals(source.order_lines).select("order_number", F.col("total_usd_amount").alias("amount")), "order_number", "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0)).cast(schemas.TOTAL_MONEY))
    paid = source.payments.where(F.col("date").isNotNull()).groupBy("invoice_number").agg(F.min("date").alias("paid"))
    invoices = source.invoices.where(F.col("date").isNotNull()).select("invoice_number", "order_number", F.col("date").alias("invoiced")).join(paid, "invoice_number", "left")
    known = orders.join(invoices, "order_number", "left").select("order_number", "ordered", "amount", "invoiced", "paid")

    never = F.lit("9999-12-31").cast("date")
    by_order = Window.partitionBy("order_number").orderBy("invoiced", "paid")
    before = F.max(F.coalesce("paid", never)).over(by_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = known.select("ordered", "amount", "invoiced", F.coalesce("paid", never).alias("paid"), F.row_number().over(by_order).alias("nth"), before.alias("covered"))

    def change(day: Column, sign: int, *of: str) -> Column:
        return F.struct(day.alias("date"), *[(F.lit(sign) * (F.col("amount") if m == "open_usd_amount" else F.lit(1)) if m in of else F.lit(0)).cast(
            schemas.TOTAL_MONEY if m == "open_usd_amount" else "bigint").alias(m) for m in MEASURES])

    def span(begin: Column, end: Column, measure: str) -> Column:
        """A wait from ``begin`` up to ``end``, if that is later."""
        return F.when(begin < end, F.array(change(begin, 1, measure, "open_usd_amount"), change(end, -1, measure, "open_usd_amount")))

    # An order's first row, the one with its earliest invoice if it has any, also stands for the order itself.
    first = F.when(F.col("nth") == 1, F.array(change(F.col("ordered"), 1, "orders")))
    uninvoiced = F.when(F.col("nth") == 1, span(F.col("ordered"), F.coalesce("invoiced", never), "awaiting_invoice"))
    unpaid = F.when(F.col("invoiced").isNotNull(), span(F.greatest("ordered", "invoiced", "covered"), F.col("paid"), "awaiting_payment"))
    return spans.select(F.inline(F.flatten(F.array_compact(F.array(first, uninvoiced, unpaid)))))


def open_backlog_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day from the first order to the last: ``orders`` so far, how many await an invoice or a payment, and their value.

    Orders are never joined with days: their events are summed per day, and only those
    sums, one row a day, are accumulated.
    """
    source = read_source(spark, base)
    daily = backlog_events(source).groupBy("date").agg(*[F.sum(m).alias(m) for m in MEASURES])
    days = source.orders.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where("lo is not null").select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(daily, "date", "left").select("date", *[
        F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(schemas.TOTAL_MONEY if m == "open_usd_amount" else "bigint").alias(m) for m in MEASURES])

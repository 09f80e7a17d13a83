"""Fills an empty warehouse for a span of past days, as the daily loads would have left it.

The loads are not run one by one.  Each document has the number of the first load
that could see it, and an order's life is a matter of those numbers: an invoice keeps
it open from the load that sees it to the load that sees its first payment, and one
without a date keeps it open for good.  The first load that none of these spans
covers is the one at which the order closed; it keeps what that load saw.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kolam import schemas
from kolam.functions import dates
from kolam.operators.dimensions import new_dimension_rows
from kolam.operators.facts import order_snapshot
from kolam.plans.warehouse import DIM_CUSTOMER, DIM_DATE, FACT
from kolam.session import checkpoint_root, work_dir
from kolam.sources.fact_store import FactStore
from kolam.sources.storage import TableStore
from kolam.sources.tables import Source, read_source

FIRST_LOAD = dt.datetime(2022, 8, 11, 7, tzinfo=dt.timezone.utc)
NEVER = 1 << 30


def seen_by(created_at: str, first_load: dt.datetime) -> Column:
    """The number of the first daily load after an instant, from 0."""
    start = int(first_load.timestamp()) * 1_000_000
    return F.greatest(F.floor((F.unix_micros(created_at) - F.lit(start)) / F.lit(dates.MICROS_PER_DAY)) + 1, F.lit(0)).cast("int")


def closing_loads(source: Source, first_load: dt.datetime) -> DataFrame:
    """(order_number, closed_by): the number of the load at which each order with an invoice closed, NEVER if none did."""
    paid = source.payments.select("invoice_number", seen_by("created_at", first_load).alias("seen"), "date").groupBy("invoice_number").agg(
        F.min("seen").alias("paid_by"), F.min(F.when(F.col("date").isNull(), F.col("seen"))).alias("undated_by"))
    invoices = source.invoices.select("invoice_number", "order_number", "date", seen_by("created_at", first_load).alias("seen")).join(paid, "invoice_number", "left")
    never = F.lit(NEVER)
    waiting = invoices.select("order_number", F.inline(F.array(
        F.struct(F.col("seen").alias("begin"), F.when(F.col("date").isNull(), never).otherwise(F.coalesce("paid_by", never)).alias("end")),
        F.struct(F.when(F.col("undated_by").isNotNull(), F.greatest("seen", "undated_by")).otherwise(never).alias("begin"), never.alias("end"))))).where("begin < end")
    first_invoice = invoices.groupBy("order_number").agg(F.min("seen").alias("invoiced_by"))
    begun = source.orders.select("order_number", seen_by("created_at", first_load).alias("seen")).join(first_invoice, "order_number").select(
        "order_number", F.lit(-1).alias("begin"), F.greatest("seen", "invoiced_by").alias("end"))
    in_turn = Window.partitionBy("order_number").orderBy("begin", "end")
    covered = F.max("end").over(in_turn.rowsBetween(Window.unboundedPreceding, 0))
    spans = begun.unionByName(waiting).select("order_number", covered.alias("upto"), F.lead("begin").over(in_turn).alias("next"))
    return spans.where("next is null or next > upto").groupBy("order_number").agg(F.min("upto").alias("closed_by"))


def backfilled_fact(source: Source, first_load: dt.datetime = FIRST_LOAD) -> DataFrame:
    """The fact after a load has seen every row, with ``closed_on``, the day of the load at which an order closed."""
    closed = closing_loads(source, first_load).where(F.col("closed_by") < NEVER).checkpoint()
    seen = lambda df: df.withColumn("seen", seen_by("created_at", first_load))
    in_time = F.col("seen") <= F.coalesce("closed_by", F.lit(NEVER))
    invoices = seen(source.invoices).join(closed, "order_number", "left").where(in_time)
    payments = seen(source.payments).join(invoices.select("invoice_number", "closed_by"), "invoice_number").where(in_time)
    fact = order_snapshot(replace(source, invoices=invoices, payments=payments))
    return fact.join(closed, "order_number", "left").select(
        *schemas.FACT_COLUMNS, F.date_add(F.lit(first_load.date()), F.col("closed_by")).alias("closed_on"))


def backfill_warehouse(spark: SparkSession, source: Source, root: str, first_load: dt.datetime = FIRST_LOAD) -> DataFrame:
    """Write the three warehouse tables under ``root``, ready for the next daily load; returns the fact with ``closed_on``."""
    checkpoint_root(spark)
    store = TableStore(spark, root)
    customers = spark.createDataFrame([], schemas.DIM_CUSTOMER)
    store.replace(DIM_CUSTOMER, new_dimension_rows(customers, source.customers.select("id", "name"), "id"))
    created = [df.select("created_at") for df in (source.orders, source.invoices, source.payments)]
    last = created[0].unionByName(created[1]).unionByName(created[2]).agg(F.max(seen_by("created_at", first_load))).first()[0] or 0
    start, end = dates.year_bounds(first_load.date())[0], dates.year_bounds(first_load.date() + dt.timedelta(days=last))[1]
    store.replace(DIM_DATE, dates.calendar(spark, start, end))
    fact = backfilled_fact(source, first_load).checkpoint()
    stored = FactStore(spark, store.path(FACT))
    stored.replace_orders(stored.orders(), fact.drop("closed_on"))
    return fact


def warehouse_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Fill a new warehouse with all days up to the one whose load has seen every row."""
    return backfill_warehouse(spark, read_source(spark, base), work_dir(spark, "backfill"))

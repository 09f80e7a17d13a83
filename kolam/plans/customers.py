"""Customer dimension jobs: the change feed, type-2 history and name matching.

The change feed is delivered out of order and with repeats; every job here
orders changes by when they happened (``changed_at``, then ``change_id``),
never by arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kolam import schemas
from kolam.functions.dates import utc_midnight
from kolam.functions.text import name_key
from kolam.operators import dimensions
from kolam.operators.ranking import chunk_windows, ordered_chunks
from kolam.sources.storage import TableStore
from kolam.sources.tables import read_table
from kolam.session import work_dir


def latest_customer_state(changes: DataFrame) -> DataFrame:
    """Current state per customer from a change feed.

    The latest change is the maximum of ``(changed_at, change_id)``, an
    ordinary aggregate that Spark combines on the map side, so a customer
    with a very long history costs one partial row per task.
    """
    latest = F.max(F.struct("changed_at", "change_id", "op", "name"))
    return (
        changes.groupBy("customer_id")
        .agg(latest.alias("_last"), F.count_distinct("change_id").alias("changes"))
        .select(
            "customer_id",
            F.col("_last.name").alias("name"),
            (F.col("_last.op") == "D").alias("deleted"),
            F.col("_last.changed_at").alias("last_changed_at"),
            F.col("changes").cast("bigint"),
        )
    )


AUDIT_TIME = dt.datetime(2023, 6, 30, 12, tzinfo=dt.timezone.utc)


def customer_latest_as_of(spark: SparkSession, base: str, as_of: dt.datetime = AUDIT_TIME) -> DataFrame:
    """The state of every customer in the change feed as it stood at ``as_of``, however late a change arrived."""
    return latest_customer_state(read_table(spark, base, "customer_updates").where(F.col("changed_at") <= F.lit(as_of)))


def customer_latest_from_updates(spark: SparkSession, base: str) -> DataFrame:
    """Current name and deleted flag of every customer in the change feed."""
    return latest_customer_state(read_table(spark, base, "customer_updates"))


def customer_update_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per change, numbered in change order per customer, flagging late arrivals.

    A change arrived late when a later change of the same customer was
    received before it.  Changes are range-partitioned on (customer, time);
    numbering and the look-ahead over later receipt times are computed per
    chunk and joined with per-chunk offsets, so a customer with a very long
    history is not one task.
    """
    changes = dimensions.dedup_changes(read_table(spark, base, "customer_updates"))
    order = [F.col("changed_at"), F.col("change_id")]
    chunked = ordered_chunks(changes, "customer_id", order)
    local, across = chunk_windows("customer_id", order)
    summary = chunked.groupBy("customer_id", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_mr"))
    offsets = summary.select(
        "customer_id", "_chunk",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.min("_mr").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_later_chunks"),
    )
    staged = chunked.select(
        "*", F.row_number().over(local).alias("_rn"),
        F.min("received_at").over(local.rowsBetween(1, Window.unboundedFollowing)).alias("_later_here"),
    ).join(offsets, ["customer_id", "_chunk"], "left")
    later = F.least("_later_here", "_later_chunks")
    return staged.select(
        "change_id", "customer_id", "op", "name", "changed_at", "received_at",
        (F.col("_off") + F.col("_rn")).cast("int").alias("seq"),
        F.coalesce(later < F.col("received_at"), F.lit(False)).alias("arrived_late"),
    )


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of customer names from the change feed (not stored)."""
    return dimensions.scd2_from_changes(read_table(spark, base, "customer_updates"))


def dim_customer_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Build the type-2 customer dimension from the change feed and store it."""
    store = TableStore(spark, work_dir(spark, "dim_customer_history"))
    store.replace("dim_customer_history", customer_history(spark, base))
    return store.read("dim_customer_history", schemas.DIM_CUSTOMER_HISTORY)


def customer_rename_report(spark: SparkSession, base: str) -> DataFrame:
    """Customers with several versions, and whether their names differ only cosmetically."""
    versions = customer_history(spark, base).select("customer_id", name_key("name").alias("k"))
    return (
        versions.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("k").alias("distinct_keys"))
        .where(F.col("versions") >= 2)
        .select("customer_id", F.col("versions").cast("bigint"), F.col("distinct_keys").cast("bigint"),
                (F.col("distinct_keys") <= 1).alias("cosmetic_only"))
    )


def customer_name_as_of_order(spark: SparkSession, base: str) -> DataFrame:
    """Each order with the customer name valid at 00:00 UTC of its order date."""
    orders = read_table(spark, base, "customer_orders").select(
        "order_number", "customer_id", utc_midnight("date").alias("order_time")
    )
    matched = dimensions.version_as_of(customer_history(spark, base), orders, "customer_id", "order_time")
    return matched.select(
        "order_number", "customer_id", F.col("version.name").alias("name_at_order"),
        F.col("version").isNotNull().alias("matched"),
    )

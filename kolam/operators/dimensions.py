"""Customer and date dimensions.

* ``load_dimension``: insert-only (type 0) — rows with unseen keys are added,
  existing rows never change.
* ``missing_calendar_days`` / ``calendar_between``: the date dimension, filled
  day by day so a partly loaded year is completed rather than skipped.
* ``scd2_from_changes``: type-2 history from a change feed, with validity
  intervals ordered by when a change happened, not when it arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kolam.functions import dates
from kolam.operators.incremental import new_rows
from kolam.operators.ranking import chunk_windows, next_in_order, ordered_chunks, previous_in_order


def new_dimension_rows(dim: DataFrame, src: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is not yet in the dimension (one per key)."""
    return new_rows(src, dim, key).dropDuplicates([key]).select(*dim.columns)


def load_dimension(dim: DataFrame, src: DataFrame, key: str) -> DataFrame:
    """The whole new dimension: existing rows unchanged plus rows of new keys."""
    return dim.unionByName(new_dimension_rows(dim, src, key))


def missing_calendar_days(spark: SparkSession, dim_date: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar rows between ``start`` and ``end`` that ``dim_date`` lacks."""
    return dates.calendar(spark, start, end).join(dim_date.select("id"), "id", "left_anti")


def load_calendar(spark: SparkSession, dim_date: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The whole new date dimension with every day of ``as_of``'s year present."""
    first, last = dates.year_bounds(as_of)
    return dim_date.unionByName(missing_calendar_days(spark, dim_date, first, last))


def calendar_between(spark: SparkSession, bounds: DataFrame) -> DataFrame:
    """Whole calendar years covering a one-row ``bounds`` frame with dates ``lo`` and ``hi``.

    The bounds stay on the executors: the day sequence is generated from them
    in the plan, without collecting anything to the driver.
    """
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.trunc("lo", "year"),
                F.date_sub(F.add_months(F.trunc("hi", "year"), 12), 1),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("day")
    )
    return days.select(*dates.calendar_columns("day"))


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change id (repeated deliveries are identical copies)."""
    return changes.dropDuplicates(["change_id"])


def scd2_from_changes(changes: DataFrame) -> DataFrame:
    """Type-2 customer history from a change feed of (I)nserts, (U)pdates and (D)eletes.

    Per customer, changes are taken in ``(changed_at, change_id)`` order.  An
    insert or update opens a new version when no version is current or when
    its name differs from the current one (exactly, NULL-aware); a delete
    closes the current version.  ``valid_to`` is the instant the next version
    opens or the delete happens; empty intervals are dropped.  The surrogate
    key hashes the customer id and the opening change id, so it is stable
    across reruns on the same input.

    Changes are range-partitioned on (customer, time), so one customer with a
    very long history spreads over several tasks; each chunk looks back to the
    previous chunk's last change through a small per-chunk summary.
    """
    events = dedup_changes(changes).where(F.col("op").isin("I", "U", "D")).select(
        "customer_id", "change_id", "op", "name", "changed_at")
    order = [F.col("changed_at"), F.col("change_id")]
    chunked = ordered_chunks(events, "customer_id", order)
    staged = previous_in_order(chunked, "customer_id", order, ["op", "name"])
    prev_current = F.col("prev_op").isin("I", "U")
    opens = F.col("op").isin("I", "U") & (~F.coalesce(prev_current, F.lit(False)) | ~F.col("name").eqNullSafe(F.col("prev_name")))
    closes = (F.col("op") == "D") & F.coalesce(prev_current, F.lit(False))
    boundaries = staged.where(opens | closes).select(
        "customer_id", "change_id", "name", "changed_at", "_chunk", opens.alias("opens")
    )
    versions = next_in_order(boundaries, "customer_id", order, "changed_at", "valid_to").where(
        F.col("opens") & (F.col("valid_to").isNull() | (F.col("valid_to") != F.col("changed_at")))
    )
    return versions.select(
        F.sha2(F.concat_ws(":", F.col("customer_id").cast("string"), F.col("change_id").cast("string")), 256)
        .alias("customer_sk"),
        "customer_id",
        "name",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def version_as_of(history: DataFrame, rows: DataFrame, key: str, at: str) -> DataFrame:
    """``rows`` with ``version``: the customer's history version valid at the instant ``at``, or NULL.

    Versions (those with a ``valid_from``) and rows are merged into one timeline per
    customer, and each row takes the last version that began before it or with it,
    unless that one has ended.  The timeline is range-partitioned on (customer, time),
    so a customer with very many rows spreads over several tasks; only the version in
    force where a task's range begins is handed on to it.
    """
    def typed_null(df: DataFrame) -> Column:
        return F.lit(None).cast(df.select(F.struct("*").alias("s")).schema["s"].dataType)

    begun = history.where(F.col("valid_from").isNotNull())
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    timeline = begun.select(
        F.col("customer_id").alias("of"), F.col("valid_from").alias("time"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("tie"),
        F.struct("*").alias("version"), typed_null(rows).alias("row"),
    ).unionByName(rows.where(placed).select(
        F.col(key).alias("of"), F.col(at).alias("time"), F.lit(1).alias("kind"), F.xxhash64(F.struct("*")).alias("tie"),
        typed_null(history).alias("version"), F.struct("*").alias("row")))
    order = [F.col("time"), F.col("kind"), F.col("tie")]
    chunked = ordered_chunks(timeline, "of", order)
    local, across = chunk_windows("of", order)
    last = chunked.where("kind = 0").groupBy("of", "_chunk").agg(F.max_by("version", "time").alias("last"))
    # A customer's rows lie in consecutive chunks, so at most one enters each chunk from the one before.
    entering = chunked.select("of", "_chunk").distinct().join(last, ["of", "_chunk"], "left").withColumn(
        "entering", F.last("last", True).over(across.rowsBetween(Window.unboundedPreceding, -1))).where("entering is not null")
    current = F.coalesce(F.last("version", True).over(local.rowsBetween(Window.unboundedPreceding, 0)), F.col("entering"))
    found = chunked.join(F.broadcast(entering.drop("last")), ["of", "_chunk"], "left").withColumn("current", current).where("kind = 1")
    valid = F.col("current.valid_to").isNull() | (F.col("time") < F.col("current.valid_to"))
    return found.select("row.*", F.when(valid, F.col("current")).alias("version")).unionByName(
        rows.where(~placed).withColumn("version", typed_null(history)))

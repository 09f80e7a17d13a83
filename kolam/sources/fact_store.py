"""The accumulating fact on disk, by order month, with an index of its orders.

The index has one narrow row per order and month: whether a row of it is open, how
many it has, and a digest of them that does not depend on their order.  A load reads
the index to learn which orders to rebuild, compares digests to learn which of them
really changed, and then reads and writes only the months in which those lie.

    <path>/rev-<id>/orders/        the index of the months written together
    <path>/rev-<id>/rows/order_month=<yyyyMM>/
    <path>/_manifest/              which revision holds each month, in versions

A revision counts once a version of the manifest names it, so a stopped write
changes nothing, and what a reader has opened stays as it is.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam import schemas
from kolam.operators import facts
from kolam.operators.incremental import new_rows, with_keys, without_keys
from kolam.session import checkpoint_root
from kolam.sources.storage import TableStore
from kolam.sources.tables import Source

MONTHLY_FACT = T.StructType([*schemas.FACT_ORDER.fields, T.StructField("order_month", T.IntegerType())])
ORDER_INDEX = T.StructType([
    T.StructField("order_number", T.StringType()), T.StructField("order_month", T.IntegerType()), T.StructField("is_open", T.BooleanType()),
    T.StructField("fact_rows", T.LongType()), T.StructField("digest", T.LongType())])
MANIFEST = T.StructType([T.StructField("order_month", T.IntegerType()), T.StructField("revision", T.StringType())])

#: Fact rows that one file holds, about.
FILE_ROWS = 2_000_000


def with_index(rows: DataFrame) -> DataFrame:
    """Fact rows that have their ``order_month``, with ``index`` on one row of each order and month: their index row.

    Rows that were joined by order already lie together, so only the few columns of
    the index are left to be read again, and nothing is shuffled for it.
    """
    # A hash skips NULLs, so where they are is hashed too.
    of_row = F.xxhash64(*schemas.FACT_COLUMNS, *[F.col(c).isNull() for c in schemas.FACT_COLUMNS])
    by_order = Window.partitionBy("order_number", "order_month").orderBy("order_number")
    every = by_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count("*").over(every)
    halves = [F.sum(half).over(every) for half in (F.shiftrightunsigned("_hash", 32), F.col("_hash").bitwiseAND(0xFFFFFFFF))]
    index = F.struct("order_number", "order_month", F.bool_or(facts.is_open()).over(every).alias("is_open"),
                     n.alias("fact_rows"), F.xxhash64(n, *halves).alias("digest"))
    return rows.withColumn("_hash", of_row).select(*rows.columns, F.when(F.row_number().over(by_order) == 1, index).alias("index"))


def differing_orders(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """(order_number, order_month) whose index rows are not the same on both sides."""
    both = stored.select(*ORDER_INDEX.names).unionByName(fresh)
    return both.groupBy("order_number", "order_month").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).where(
        "n <> 2 or low <> high").select("order_number", "order_month")


class FactStore:
    """The stored fact under ``path``; every change is one new version of its manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._manifest = TableStore(spark, self.path)

    def revisions(self) -> dict[int | None, str]:
        """The revision that holds each month."""
        return {r.order_month: r.revision for r in self._manifest.read("_manifest", MANIFEST).collect()}

    def _read(self, part: str, schema: T.StructType, months: set | None) -> DataFrame:
        held: dict[str, list] = {}
        for month, revision in self.revisions().items():
            if months is None or month in months:
                held.setdefault(revision, []).append(month)
        out = self.spark.createDataFrame([], schema)
        for nth, (revision, of) in enumerate(sorted(held.items())):
            rows = self.spark.read.schema(schema).parquet(f"{self.path}/{revision}/{part}").where(in_months(of))
            out = out.unionByName(rows) if nth else rows
        return out

    def folders(self) -> list[tuple[str, str]]:
        """Each folder of fact rows in use, with the SQL condition for those that count."""
        held: dict[str, list] = {}
        for month, revision in self.revisions().items():
            held.setdefault(revision, []).append("order_month IS NULL" if month is None else f"order_month = {month}")
        return [(f"{self.path}/{revision}/rows", " OR ".join(months)) for revision, months in sorted(held.items())]

    def rows(self, months: set | None = None) -> DataFrame:
        """Fact rows with their ``order_month``, of all months or of some."""
        return self._read("rows", MONTHLY_FACT, months)

    def orders(self, months: set | None = None) -> DataFrame:
        """The index, of all months or of some."""
        return self._read("orders", ORDER_INDEX, months)

    def replace_orders(self, stored: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of the orders with the index rows ``stored``.

        Orders that only ``rows`` has are added; those it lacks go.  If no order
        differs, nothing is written.
        """
        checkpoint_root(self.spark)
        rows = with_index(rows.select(*schemas.FACT_COLUMNS, facts.order_month().alias("order_month"))).checkpoint()
        fresh = rows.where("index is not null").select("index.*").persist()
        changed = differing_orders(stored, fresh).persist()
        try:
            months = {r.order_month for r in changed.select("order_month").distinct().collect()}
            if months:
                self._write(months, changed, fresh, rows.drop("index"))
        finally:
            changed.unpersist()
            fresh.unpersist()

    def _write(self, months: set, changed: DataFrame, fresh: DataFrame, rows: DataFrame) -> None:
        """Write ``months`` anew, with the index rows and fact rows of changed and rebuilt orders taken from ``fresh`` and ``rows``."""
        # A rebuilt order that did not change has the same rows on both sides: taking the new ones spares a join.
        replaced = changed.unionByName(fresh.where(in_months(months)).select(*changed.columns)).select("order_number")

        def merged(old: DataFrame, new: DataFrame) -> DataFrame:
            return without_keys(old, replaced, "order_number").unionByName(new.where(F.col("order_number").isNotNull() & in_months(months)))

        target = f"{self.path}/rev-{uuid.uuid4().hex[:12]}"
        merged(self.orders(months), fresh).write.parquet(f"{target}/orders")
        index = self.spark.read.schema(ORDER_INDEX).parquet(f"{target}/orders")
        sizes = {r.order_month: r.n for r in index.groupBy("order_month").agg(F.sum("fact_rows").alias("n")).collect()}
        files = max(sizes.values(), default=0) // FILE_ROWS + 1
        dealt = merged(self.rows(months), rows).repartition("order_month", F.pmod(F.xxhash64("order_number"), F.lit(files)))
        dealt.write.partitionBy("order_month").parquet(f"{target}/rows")
        kept = {m: r for m, r in self.revisions().items() if m not in months} | dict.fromkeys(sizes, target.rsplit("/", 1)[1])
        manifest = pa.table({"order_month": pa.array(kept.keys(), pa.int32()), "revision": pa.array(kept.values(), pa.string())})
        self._manifest.replace("_manifest", self.spark.createDataFrame(manifest))

    def refresh(self, source: Source, payment_lag: str = "payment") -> None:
        """Add new orders and rebuild open ones; an open order gone from the source loses its rows."""
        index = self.orders()
        per_order = index.groupBy("order_number").agg(F.bool_or("is_open").alias("is_open"))
        wanted = new_rows(source.orders, per_order.where("not is_open"), "order_number")
        stored = with_keys(index, per_order.where("is_open"), "order_number")
        self.replace_orders(stored, facts.snapshot_of(source, wanted, payment_lag))

    def add_new_orders(self, source: Source, payment_lag: str = "payment") -> None:
        """Add the orders that the fact lacks; all others stay as they are."""
        wanted = new_rows(source.orders, self.orders(), "order_number")
        self.replace_orders(self.orders(set()), facts.snapshot_of(source, wanted, payment_lag))

    def sync_open_orders(self, source: Source, payment_lag: str = "payment") -> None:
        """Rebuild the orders that have an open row; add none."""
        index = self.orders()
        waiting = index.where("is_open").select("order_number").distinct()
        wanted = with_keys(source.orders, waiting, "order_number")
        self.replace_orders(with_keys(index, waiting, "order_number"), facts.snapshot_of(source, wanted, payment_lag))

    def delete_orders(self, order_numbers: DataFrame) -> None:
        """Remove all rows of some orders; NULL and unknown numbers remove nothing, repeated ones no more."""
        self.replace_orders(with_keys(self.orders(), order_numbers, "order_number"), self.rows(set()))

    def repair(self, source: Source, payment_lag: str = "payment") -> DataFrame:
        """Bring every order up to date, closed ones too, and report what was wrong.

        One row per differing order: ``stored_rows`` and ``true_rows`` before and
        after, ``stale_rows`` that had to go and ``missing_rows`` that had to come.
        """
        before, index = self.rows(), self.orders()
        self.replace_orders(index, facts.order_snapshot(source, payment_lag))
        changed = differing_orders(index, self.orders()).checkpoint()
        months = {r.order_month for r in changed.select("order_month").distinct().collect()}
        sides = [with_keys(df.where(in_months(months)), changed, "order_number").select(*schemas.FACT_COLUMNS) for df in (before, self.rows(months))]
        return facts.row_differences(*sides, "order_number").select(
            "order_number", F.col("old_rows").alias("stored_rows"), F.col("new_rows").alias("true_rows"),
            F.col("removed").alias("stale_rows"), F.col("added").alias("missing_rows"))


def in_months(months: set | list) -> Column:
    """Whether a row's month, which may be NULL, is one of ``months``."""
    dated = F.col("order_month").isin([m for m in months if m is not None])
    return F.coalesce(dated, F.lit(False)) | F.col("order_month").isNull() if None in months else dated

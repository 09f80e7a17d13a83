"""Structured Streaming loaders for the warehouse and the review feed.

Each job reads Parquet files arriving in a landing folder (oldest first, as many
per micro-batch as make up ``BYTES_PER_BATCH``), keeps its progress in a
checkpoint folder and writes a versioned table.  Restarting a job with the
same checkpoint resumes after the last committed batch.

Two patterns are used:

* **State-store aggregation** (line totals, latest customer state, payments
  per day, daily review ratings, review ingest, orders awaiting an invoice, the fact): Spark keeps per-key state across batches
  and emits only keys changed by a batch (``update`` mode); ``foreachBatch``
  records those rows in a :class:`KeyedLog`, one write-once folder per batch
  id, so a batch costs O(changed keys) to write and a replay writes nothing new.
* **Landing** (quarantined reviews, new customers): each batch is written once under its
  batch id, so a replay adds nothing.

Rows may arrive in any order: a document that comes before the order it belongs to
waits in the state store and counts once the order is there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from kolam import schemas
from kolam.functions.dates import recorded_after, utc_day
from kolam.operators import facts
from kolam.operators import reviews as rv
from kolam.sources.storage import TableStore, write_once
from kolam.streaming.keyed_log import KeyedLog, read_batches


#: What a micro-batch takes from a landing folder, unless told a number of files.  Every batch
#: opens and commits the whole state store, so many small files must not mean many batches.
BYTES_PER_BATCH = 256 << 20

#: Every batch opens and commits each part of the state, however little has arrived for it.  As a
#: batch is bounded, more input makes more batches and does not ask for more parts.
STATE_PARTS_PER_CORE = 2


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing``, oldest first."""
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(landing)
    )


#: How a new stream keeps its state: on the executors' disks, as it outgrows their heaps, and with a
#: bound on the memory of all parts together.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_to_end(spark: SparkSession, streams: dict[str, DataStreamWriter]) -> None:
    """Process everything available now, in as many batches as needed, then stop.

    ``streams`` has each stream by its checkpoint folder; they run side by side, so none may
    read what another writes.  If one fails, the others are stopped and resume when restarted.

    A new stream splits its state into ``STATE_PARTS_PER_CORE`` parts for each core, if
    the session's shuffles have no fewer, and keeps it as ``STATE_STORE`` says; when it is
    restarted, its parts and its kind of store stay.
    """
    split = "spark.sql.shuffle.partitions"
    parts = min(int(spark.conf.get(split)), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = {split: str(parts), **STATE_STORE}
    own = {key: spark.conf.get(key, None) for key in settings}
    queries = []
    try:
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            # A query takes over the session's settings as they are when it starts.
            for checkpoint, writer in streams.items():
                queries.append(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        finally:
            for key, value in own.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
    finally:
        for query in queries:
            query.stop()


def log_batches(log: KeyedLog) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function recording each batch's rows as their keys' new contents."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    return write


# --- state-store aggregations -------------------------------------------------

LINE_TOTALS = T.StructType([
    T.StructField("order_number", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("total_quantity", T.LongType()), T.StructField("total_usd_amount", schemas.TOTAL_MONEY),
    T.StructField("max_line_number", T.IntegerType()),
])


def stream_order_line_totals(spark: SparkSession, landing: str, root: str, checkpoint: str,
                             files_per_batch: int | None = None) -> KeyedLog:
    """Running lines, quantity, value and last line number per order as lines arrive."""
    log = KeyedLog(spark, f"{root}/order_line_totals", ["order_number"], LINE_TOTALS)
    lines = read_landing(spark, landing, schemas.ORDER_LINES, files_per_batch)
    totals = facts.order_line_totals(lines)
    run_to_end(spark, {checkpoint: totals.writeStream.outputMode("update").foreachBatch(log_batches(log))})
    return log


LATEST_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("deleted", T.BooleanType()), T.StructField("last_changed_at", T.TimestampType()),
    T.StructField("changes", T.LongType()),
])


def stream_customer_latest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           files_per_batch: int | None = None) -> KeyedLog:
    """Current customer state from the change feed; a late change never overwrites a newer one.

    Repeated change ids are dropped by the stream's de-duplication state; the
    latest change per customer is the maximum of (changed_at, change_id), kept
    in the aggregation state, so arrival order does not matter.
    """
    log = KeyedLog(spark, f"{root}/customer_latest", ["customer_id"], LATEST_CUSTOMER)
    changes = read_landing(spark, landing, schemas.CUSTOMER_UPDATES, files_per_batch).dropDuplicates(["change_id"])
    latest = changes.groupBy("customer_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", "name")).alias("_last"),
        F.count(F.lit(1)).alias("changes"),
    ).select(
        "customer_id", F.col("_last.name").alias("name"), (F.col("_last.op") == "D").alias("deleted"),
        F.col("_last.changed_at").alias("last_changed_at"), F.col("changes").cast("bigint"),
    )
    run_to_end(spark, {checkpoint: latest.writeStream.outputMode("update").foreachBatch(log_batches(log))})
    return log


PAYMENTS_DAILY = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("payments", T.LongType()),
    T.StructField("invoices", T.LongType()), T.StructField("recorded_late", T.LongType()),
])
_PAY_COUNTS = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("payments", T.LongType()),
    T.StructField("recorded_late", T.LongType()),
])
_PAY_INVOICES = T.StructType([T.StructField("date", T.DateType()), T.StructField("invoices", T.LongType())])


def stream_payments_daily(spark: SparkSession, landing: str, root: str, checkpoint: str,
                          files_per_batch: int | None = None) -> tuple[KeyedLog, KeyedLog]:
    """Payments, distinct invoices and late-recorded payments per payment date.

    Two state-store queries, side by side, feed one log each: counts per date, and
    distinct (date, invoice) pairs counted per date.  Late rows update the
    earlier dates they belong to; nothing is dropped for lateness.
    """
    counts_log = KeyedLog(spark, f"{root}/payments_counts", ["date"], _PAY_COUNTS)
    invoices_log = KeyedLog(spark, f"{root}/payments_invoices", ["date"], _PAY_INVOICES)
    pays = read_landing(spark, landing, schemas.PAYMENTS, files_per_batch).where(F.col("date").isNotNull())
    late = recorded_after("date", "created_at", 1)
    counts = pays.groupBy("date").agg(
        F.count(F.lit(1)).alias("payments"), F.count(F.when(late, 1)).alias("recorded_late"))
    invoices = pays.dropDuplicates(["date", "invoice_number"]).groupBy("date").agg(
        F.count(F.lit(1)).alias("invoices"))
    run_to_end(spark, {
        f"{checkpoint}/counts": counts.writeStream.outputMode("update").foreachBatch(log_batches(counts_log)),
        f"{checkpoint}/invoices": invoices.writeStream.outputMode("update").foreachBatch(log_batches(invoices_log))})
    return counts_log, invoices_log


def payments_daily_table(logs: tuple[KeyedLog, KeyedLog]) -> DataFrame:
    counts, invoices = logs[0].read(), logs[1].read()
    return counts.join(invoices, "date", "left").select(
        "date", "payments", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"), "recorded_late")


REVIEW_DAYS = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("rating", T.IntegerType()),
])


def _first_valid_copies(records: DataFrame) -> DataFrame:
    """Streaming state per valid record id: its first copy by (received_at, payload).

    Emitted (update mode) when a record first appears or a copy received
    earlier arrives later, so the result does not depend on arrival order.
    """
    valid = rv.classify_records(records).where(F.col("reason").isNull() & F.col("record_id").isNotNull())
    return valid.groupBy("record_id").agg(F.min(F.struct("received_at", "payload")).alias("w")).select(
        "record_id", F.col("w.received_at").alias("received_at"), F.col("w.payload").alias("payload"))


def stream_daily_review_ratings(spark: SparkSession, landing: str, root: str, checkpoint: str,
                                files_per_batch: int | None = None) -> KeyedLog:
    """Daily review volume and rating by review time, late records included.

    Each valid record counts once, in its first copy by (received_at,
    payload); the per-record day and rating are kept in a keyed log and
    :func:`daily_ratings_table` sums them per UTC day.
    """
    log = KeyedLog(spark, f"{root}/review_days", ["record_id"], REVIEW_DAYS)
    firsts = _first_valid_copies(read_landing(spark, landing, schemas.REVIEW_RECORDS, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        j = F.from_json("payload", rv.PAYLOAD_SCHEMA)
        rows = batch.select("record_id", j.alias("j")).select(
            "record_id", utc_day(rv.payload_time(F.col("j.created_at"))).alias("day"),
            rv.rating_value(F.col("j.rating")).alias("rating"))
        log.write(rows, batch_id)

    run_to_end(spark, {checkpoint: firsts.writeStream.outputMode("update").foreachBatch(write)})
    return log


def daily_ratings_table(log: KeyedLog) -> DataFrame:
    """Reviews, rated reviews and mean rating per UTC day of review time."""
    return log.read().where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.count("rating").cast("bigint").alias("rated"),
        F.avg("rating").cast("double").alias("avg_rating"))


def stream_dim_customer_append(spark: SparkSession, landing: str, root: str, checkpoint: str,
                               files_per_batch: int | None = None) -> TableStore:
    """Insert-only customer dimension fed from arriving customer rows.

    Each batch appends ids not yet in the stored dimension; a replayed batch
    finds its ids already there and appends nothing.
    """
    store = TableStore(spark, root)
    store.ensure("dim_customer", schemas.DIM_CUSTOMER)

    def write(batch: DataFrame, batch_id: int) -> None:
        dim = store.read("dim_customer", schemas.DIM_CUSTOMER)
        fresh = (batch.select("id", "name").where(F.col("id").isNotNull()).dropDuplicates(["id"])
                 .join(dim.select("id"), "id", "left_anti"))
        store.append("dim_customer", fresh, schemas.DIM_CUSTOMER)

    customers = read_landing(spark, landing, schemas.CUSTOMERS, files_per_batch)
    run_to_end(spark, {checkpoint: customers.writeStream.foreachBatch(write)})
    return store


# --- landed batches and the fact ----------------------------------------------

class Landed:
    """Micro-batches written once under ``root/<table>/batch_id=<n>``; readers see
    complete attempts only, and a replayed batch that has one writes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def land(self, table: str, df: DataFrame, batch_id: int) -> None:
        write_once(df, f"{self.root}/{table}/batch_id={batch_id}")

    def read(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        found = read_batches(self.spark, f"{self.root}/{table}", schema, lambda n: before is None or n < before)
        return self.spark.createDataFrame([], schema) if found is None else found.drop("batch_id")


FACT_TABLES = {
    "customers": schemas.CUSTOMERS,
    "customer_orders": schemas.CUSTOMER_ORDERS,
    "order_lines": schemas.ORDER_LINES,
    "invoices": schemas.INVOICES,
    "payments": schemas.PAYMENTS,
}


ORDER_PARTS = {
    "header": "struct<known:boolean,date:date>", "customer_id": "bigint", "quantity": "bigint", "amount": schemas.TOTAL_MONEY.simpleString(),
    "invoice": "struct<invoice_number:string,invoice_date:date>", "payment": "struct<invoice_number:string,payment_number:string,payment_date:date>",
}


def order_part(df: DataFrame, **parts: Column) -> DataFrame:
    """What the rows of one table tell of their orders, in the layout that all tables share."""
    return df.where(F.col("order_number").isNotNull()).select(
        "order_number", *[parts.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in ORDER_PARTS.items()])


def stream_fact_upsert(spark: SparkSession, landings: dict[str, str], root: str, checkpoint: str,
                       files_per_batch: int | None = None) -> KeyedLog:
    """Keep the accumulating fact current as the five source tables arrive.

    ``landings`` maps each source table name to its landing folder.  Payments name an
    invoice and customers are named by orders, so two stream-stream joins first find
    the order that each belongs to; they write to folders of their own.  The state
    store then keeps all that is known of each order, and every batch emits the
    orders it touched, whose fact rows replace those in the log.  The work of a batch
    depends on the keys in it, not on what has arrived before.
    """
    log = KeyedLog(spark, f"{root}/fact_order_accumulating", ["order_number"], schemas.FACT_ORDER)

    def arriving(table: str) -> DataFrame:
        return read_landing(spark, landings[table], FACT_TABLES[table], files_per_batch)

    routed = {
        "payments": arriving("payments").select("payment_number", "invoice_number", F.col("date").alias("payment_date")).join(
            arriving("invoices").select("invoice_number", "order_number"), "invoice_number"),
        "customers": arriving("customer_orders").select("order_number", "customer_id").join(
            arriving("customers").select(F.col("id").alias("customer_id")), "customer_id"),
    }
    run_to_end(spark, {f"{checkpoint}/{name}": joined.writeStream.format("parquet").option("path", f"{root}/_routed/{name}")
                       for name, joined in routed.items()})

    def of_orders(name: str) -> DataFrame:
        return read_landing(spark, f"{root}/_routed/{name}", routed[name].schema, files_per_batch and files_per_batch * 8)

    known = [
        order_part(arriving("customer_orders"), header=F.struct(F.lit(True), "date")),
        order_part(of_orders("customers"), customer_id=F.col("customer_id")),
        order_part(arriving("order_lines"), quantity=F.col("quantity"), amount=facts.line_amount()),
        order_part(arriving("invoices"), invoice=F.struct("invoice_number", "date")),
        order_part(of_orders("payments"), payment=F.struct("invoice_number", "payment_number", "payment_date")),
    ]
    state = reduce(DataFrame.unionByName, known).groupBy("order_number").agg(
        F.max("header").alias("header"), F.max("customer_id").alias("customer_id"), F.sum("quantity").alias("total_quantity"),
        F.sum("amount").alias("total_usd_amount"), F.collect_list("invoice").alias("invoices"), F.collect_list("payment").alias("payments"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # An order once known stays so: one that is not has no rows yet that could go.
        orders = batch.where("header.known").withColumn("order_date", F.col("header.date"))
        invoiced = orders.select("*", F.explode_outer("invoices").alias("i")).select("*", "i.*")
        paid = invoiced.select("*", F.explode_outer(F.filter("payments", lambda p: p["invoice_number"] == F.col("i.invoice_number"))).alias("p"))
        log.write(facts.fact_rows(paid.select("*", "p.payment_number", "p.payment_date")), batch_id)

    run_to_end(spark, {f"{checkpoint}/orders": state.writeStream.outputMode("update").foreachBatch(write)})
    return log


AWAITING = T.StructType([
    T.StructField("order_number", T.StringType()), T.StructField("customer_id", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("days_waiting", T.IntegerType()),
])


def stream_orders_awaiting_invoice(spark: SparkSession, orders_landing: str, invoices_landing: str, root: str,
                                   checkpoint: str, as_of: dt.date, wait_days: int = 30,
                                   files_per_batch: int | None = None) -> KeyedLog:
    """Orders still without an invoice ``wait_days`` after ordering, kept current as rows arrive.

    Orders and invoices are merged into one stream keyed by order number; the
    state store keeps, per order, its header and whether any invoice named it,
    and each batch emits only the orders it touched.  An invoice arriving
    before its order still counts, and an order leaves the list as soon as its
    invoice arrives (a tombstone in the output log).
    """
    log = KeyedLog(spark, f"{root}/orders_awaiting_invoice", ["order_number"], AWAITING)
    orders = read_landing(spark, orders_landing, schemas.CUSTOMER_ORDERS, files_per_batch).select(
        "order_number", F.struct(F.lit(True).alias("known"), "customer_id", "date").alias("header"),
        F.lit(False).alias("invoiced"))
    invoices = read_landing(spark, invoices_landing, schemas.INVOICES, files_per_batch).select(
        "order_number", F.lit(None).cast("struct<known:boolean,customer_id:bigint,date:date>").alias("header"),
        F.lit(True).alias("invoiced"))
    state = orders.unionByName(invoices).where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.max("header").alias("header"), F.max("invoiced").alias("invoiced"))
    cut = F.lit(as_of - dt.timedelta(days=wait_days))

    def write(batch: DataFrame, batch_id: int) -> None:
        # An order once known stays so: one that is not was never on the list.
        waits = ~F.col("invoiced") & F.coalesce(F.col("header.date") <= cut, F.lit(False))
        known = batch.where("header.known").select(
            "order_number", F.col("header.customer_id").alias("customer_id"), F.col("header.date").alias("date"),
            F.datediff(F.lit(as_of), F.col("header.date")).cast("int").alias("days_waiting"), (~waits).alias("off_list"))
        log.write(known, batch_id, gone="off_list")

    run_to_end(spark, {checkpoint: state.writeStream.outputMode("update").foreachBatch(write)})
    return log


def stream_review_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                         files_per_batch: int | None = None) -> KeyedLog:
    """Continuously clean the raw review feed; quarantine bad payloads with a reason.

    Two queries read the landing folder: a stateless one lands invalid rows
    in the quarantine, batch by batch; the other keeps each valid record's
    first copy by (received_at, payload) in the state store and records the
    cleaned row in a keyed log, once per record id, replaced only if a copy
    received earlier turns up later.
    """
    landed = Landed(spark, root)
    log = KeyedLog(spark, f"{root}/reviews_clean", ["record_id"], _CLEAN)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        landed.land("review_quarantine", rv.quarantined(rv.classify_records(batch)), batch_id)

    def clean(batch: DataFrame, batch_id: int) -> None:
        log.write(rv.with_clean_text(rv.typed_reviews(batch)).select(*rv.CLEAN_COLUMNS), batch_id)

    records = read_landing(spark, landing, schemas.REVIEW_RECORDS, files_per_batch)
    run_to_end(spark, {
        f"{checkpoint}/quarantine": records.writeStream.foreachBatch(quarantine),
        f"{checkpoint}/clean": _first_valid_copies(records).writeStream.outputMode("update").foreachBatch(clean)})
    return log


def quarantined_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).read("review_quarantine", QUARANTINE)


QUARANTINE = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("reason", T.StringType()),
])
_CLEAN = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("clean", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("content_tokens", T.ArrayType(T.StringType())),
])

"""Warehouse jobs over a source folder: build, load and refresh the star schema.

Each job takes a session and the folder holding the operational tables, runs
on Spark, writes its table(s) under the shared work folder and returns the
written result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam import schemas
from kolam.functions import dates
from kolam.operators import dimensions, facts
from kolam.sources.fact_store import FactStore
from kolam.sources.storage import TableStore
from kolam.sources.tables import SOURCE_TABLES, Source, as_of, read_source, read_table
from kolam.session import checkpoint_root, work_dir

FACT = "fact_order_accumulating"
DIM_CUSTOMER = "dim_customer"
DIM_DATE = "dim_date"


def _written(spark: SparkSession, name: str, df: DataFrame, schema) -> DataFrame:
    store = TableStore(spark, work_dir(spark, name))
    store.replace(name, df)
    return store.read(name, schema)


def build_fact_order_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Build the accumulating fact from the whole source and store it."""
    fact = facts.order_snapshot(read_source(spark, base))
    return _written(spark, FACT, fact, schemas.FACT_ORDER)


def order_line_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lines, quantity, value and last line number per order, from order lines."""
    return facts.order_line_totals(read_table(spark, base, "order_lines"))


def product_sales(spark: SparkSession, base: str) -> DataFrame:
    """Quantity and value sold per product, from lines."""
    return facts.product_sales(read_table(spark, base, "order_lines"), read_table(spark, base, "products"))


def refresh_warehouse(spark: SparkSession, source: Source, root: str, as_of_day: dt.date | str,
                      payment_lag: str = "payment") -> TableStore:
    """One daily load of the warehouse under ``root``.

    1. create the dimensions if absent;
    2. append customers with unseen ids to ``dim_customer`` (never update);
    3. append the missing days of ``as_of_day``'s year to ``dim_date``;
    4. append new orders and rebuild open orders in the fact, fused into one
       pass over the source; only order months whose rows change are written.

    Each step is idempotent, so a stopped run is completed by running it again
    without duplicating rows, and a third run on the same source changes nothing.
    """
    store = TableStore(spark, root)
    for name in (DIM_CUSTOMER, DIM_DATE):
        store.ensure(name, schemas.WAREHOUSE_SCHEMAS[name])

    dim = store.read(DIM_CUSTOMER, schemas.DIM_CUSTOMER)
    added = dimensions.new_dimension_rows(dim, source.customers.select("id", "name"), "id")
    store.append(DIM_CUSTOMER, added, schemas.DIM_CUSTOMER)

    first, last = dates.year_bounds(as_of_day)
    cal = store.read(DIM_DATE, schemas.DIM_DATE)
    store.append(DIM_DATE, dimensions.missing_calendar_days(spark, cal, first, last), schemas.DIM_DATE)

    refresh_partitioned_fact(spark, source, store.path(FACT), payment_lag)
    return store


def two_run_refresh(spark: SparkSession, base: str, first_day: str, second_as_of: str,
                    second_cut: str | None = None) -> tuple[TableStore, DataFrame]:
    """Load an empty warehouse from the source as of ``first_day``, then refresh
    it from the source cut at ``second_cut`` (the whole source when None) with
    as_of ``second_as_of``.

    Returns the store and the fact as the first run left it.
    """
    root = work_dir(spark, "warehouse")
    source = read_source(spark, base)
    store = refresh_warehouse(spark, as_of(source, first_day), root, first_day)
    run1 = fact_of_store(store)
    second_source = source if second_cut is None else as_of(source, second_cut)
    refresh_warehouse(spark, second_source, root, second_as_of)
    return store, run1


def fact_of_store(store: TableStore) -> DataFrame:
    """The fact as it is now; a later refresh does not change what is returned."""
    return read_partitioned_fact(store.spark, store.path(FACT)).select(*schemas.FACT_COLUMNS)


def dim_date_full_range(spark: SparkSession, base: str) -> DataFrame:
    """Calendar from 1 January of the earliest to 31 December of the latest year
    in which any order, invoice or payment is dated."""
    src = read_source(spark, base)
    years = (
        src.orders.select("date")
        .unionByName(src.invoices.select("date"))
        .unionByName(src.payments.select("date"))
        .agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    )
    return dimensions.calendar_between(spark, years)


def _fact_from(spark: SparkSession, base: str) -> DataFrame:
    return facts.order_snapshot(read_source(spark, base))


def open_order_keys(spark: SparkSession, base: str) -> DataFrame:
    """Orders of the full-source fact still waiting for an invoice or payment date."""
    fact = _fact_from(spark, base)
    return (
        fact.groupBy("order_number")
        .agg(F.count(F.when(facts.is_open(), 1)).alias("open_rows"), F.count(F.lit(1)).alias("fact_rows"))
        .where(F.col("open_rows") > 0)
        .select("order_number", F.col("open_rows").cast("bigint"), F.col("fact_rows").cast("bigint"))
    )


def open_orders_aging(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open orders of the fact by age bucket on ``as_of``, with the value they hold."""
    from kolam.operators.orders import aging_bucket

    fact = _fact_from(spark, base)
    per_order = fact.groupBy("order_number").agg(
        F.max(facts.is_open().cast("int")).alias("open"),
        F.first("order_date_id").alias("order_date_id"),
        F.first("total_order_usd_amount").alias("amount"),
    ).where(F.col("open") == 1)
    order_date = F.to_date(F.col("order_date_id").cast("string"), "yyyyMMdd")
    return per_order.groupBy(aging_bucket(F.datediff(F.lit(as_of), order_date)).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("amount").cast(schemas.TOTAL_MONEY).alias("usd_amount"),
    )


def fact_month_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per order month of the fact: rows, and the number and value of open and closed orders."""
    per_order = _fact_from(spark, base).groupBy("order_number").agg(
        F.first(facts.order_month()).alias("order_month"), F.count(F.lit(1)).alias("rows"),
        F.max(facts.is_open()).alias("open"), F.first("total_order_usd_amount").alias("amount"))
    value = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast(schemas.TOTAL_MONEY)
    return per_order.groupBy("order_month").agg(
        F.sum("rows").alias("fact_rows"), F.count_if("open").alias("open_orders"), F.count_if(~F.col("open")).alias("closed_orders"),
        value(F.col("open")).alias("open_usd_amount"), value(~F.col("open")).alias("closed_usd_amount"))


def fact_line_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Fact totals against order lines, and the overcount from summing the fact naively."""
    src = read_source(spark, base)
    fact = facts.order_snapshot(src)
    per_order = fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_order_quantity").alias("naive"),
        F.first("total_order_quantity").alias("qty"),
    )
    fact_side = per_order.agg(
        F.sum("rows").cast("bigint").alias("fact_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("naive"), F.lit(0)).cast("bigint").alias("naive_quantity"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("order_quantity"),
    )
    lines = src.order_lines.join(src.orders.select("order_number"), "order_number", "left_semi").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("line_quantity")
    )
    return _one_row(fact_side, lines)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two single-row aggregates side by side, without a join: the rows are
    stacked (missing columns NULL) and collapsed by one aggregate."""
    stacked = a.unionByName(b, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in a.columns + b.columns])


def read_partitioned_fact(spark: SparkSession, path: str) -> DataFrame:
    """The current month-partitioned fact, with its ``order_month``."""
    return FactStore(spark, path).rows()


def refresh_partitioned_fact(spark: SparkSession, source: Source, path: str, payment_lag: str = "payment") -> None:
    """Add new orders and rebuild open ones, rewriting only the months in which rows change."""
    FactStore(spark, path).refresh(source, payment_lag)


def partition_report(spark: SparkSession, path: str) -> DataFrame:
    """Fact rows and distinct orders per stored order month, from the index alone."""
    return FactStore(spark, path).orders().groupBy("order_month").agg(
        F.sum("fact_rows").alias("fact_rows"), F.count("*").alias("orders"))


EXTRACT_DAY = dt.date(2023, 6, 30)


EXTRACT_LIST = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("version", T.StringType())])


def write_extract(spark: SparkSession, source: Source, root: str) -> Source:
    """Write the five source tables under ``root`` and return them read back.

    The list of the versions that belong together is written last.  Readers go by
    it, so they see the tables of one extract, never some of a stopped one.
    """
    store = TableStore(spark, root)
    written = [(SOURCE_TABLES[field], store.replace(SOURCE_TABLES[field], df).rsplit("/", 1)[1]) for field, df in source.items()]
    store.replace("_extract", spark.createDataFrame(written, EXTRACT_LIST))
    return read_extract(spark, root)


def read_extract(spark: SparkSession, root: str) -> Source:
    """The newest complete extract under ``root``."""
    store = TableStore(spark, root)
    versions = {r.table_name: r.version for r in store.read("_extract", EXTRACT_LIST).collect()}
    if not versions:
        raise FileNotFoundError(f"no complete extract under {root}")
    return Source(**{
        field: spark.read.schema(schemas.SOURCE_SCHEMAS[table]).parquet(f"{store.path(table)}/{versions[table]}")
        for field, table in SOURCE_TABLES.items()
    })


def source_extract_as_of(spark: SparkSession, base: str, day: dt.date = EXTRACT_DAY) -> DataFrame:
    """Extract the five operational tables as they stood on ``day``; report rows per table."""
    from kolam.sources.tables import extract_counts

    extract = write_extract(spark, as_of(read_source(spark, base), day), work_dir(spark, "extract"))
    return extract_counts(extract)


def latest_order_day(spark: SparkSession, base: str) -> dt.date | None:
    """The latest order date in the source (one aggregated value)."""
    return read_table(spark, base, "customer_orders").agg(F.max("date")).first()[0]


def dim_date_build(spark: SparkSession, base: str) -> DataFrame:
    """The calendar of the load year: every day of the year of the latest order date."""
    day = latest_order_day(spark, base)
    if day is None:
        return spark.createDataFrame([], schemas.DIM_DATE)
    first, last = dates.year_bounds(day)
    return dates.calendar(spark, first, last)

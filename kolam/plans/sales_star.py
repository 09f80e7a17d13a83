"""The sales star: what each order sold of each product, to the customer as known at the time.

Tables: ``dim_customer_version`` (every version of a customer's name, and one row for
the customer as such, without dates, for orders no version covers), ``dim_product``,
``dim_date`` and ``fact_sales``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam import schemas
from kolam.functions.dates import date_key, utc_midnight
from kolam.operators.dimensions import calendar_between, scd2_from_changes, version_as_of
from kolam.operators.facts import known_customer_ids, line_amount
from kolam.session import checkpoint_root, work_dir
from kolam.sources.storage import TableStore
from kolam.sources.tables import read_table

FACT_SALES = T.StructType([
    T.StructField("order_number", T.StringType()), T.StructField("product_id", T.LongType()), T.StructField("date_id", T.IntegerType()),
    T.StructField("customer_id", T.LongType()), T.StructField("customer_valid_from", T.TimestampType()), T.StructField("customer_sk", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("usd_amount", schemas.TOTAL_MONEY)])


def undated_key(customer_id: str) -> Column:
    """The surrogate key of a customer's row without dates."""
    return F.sha2(F.concat(F.lit("base:"), F.col(customer_id).cast("string")), 256)


def customer_versions(history: DataFrame, customers: DataFrame) -> DataFrame:
    """All dated versions, and a row without dates for each customer."""
    undated = customers.where("id is not null").dropDuplicates(["id"]).select(undated_key("id").alias("customer_sk"), F.col("id").alias("customer_id"), "name")
    return history.select("customer_sk", "customer_id", "name", "valid_from", "valid_to").unionByName(undated, allowMissingColumns=True)


def sales_fact(orders: DataFrame, order_lines: DataFrame, products: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """One row per order and product sold in it; products that are not known share the NULL key.

    Lines are summed before they meet anything else but the product ids, so a best
    seller or a long order is a matter of partial sums.
    """
    ids = products.select(F.col("id").alias("known_product")).where("known_product is not null").distinct()
    sold = order_lines.join(ids, F.col("product_id") == F.col("known_product"), "left").groupBy("order_number", F.col("known_product").alias("product_id")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(line_amount()), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("usd_amount"))
    dated = orders.select("order_number", F.col("customer_id").alias("buyer"), "date", utc_midnight("date").alias("order_time"))
    dated = version_as_of(history, dated, "buyer", "order_time").join(known_customer_ids(customers), F.col("buyer") == F.col("known_id"), "left")
    headers = dated.select(
        "order_number", date_key("date").alias("date_id"), F.coalesce("version.customer_id", "known_id").alias("customer_id"),
        F.col("version.valid_from").alias("customer_valid_from"), F.coalesce("version.customer_sk", undated_key("known_id")).alias("customer_sk"))
    return sold.join(headers, "order_number").select(*FACT_SALES.names)


def check_keys(fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str]]) -> None:
    """Raise ValueError unless every key of ``fact`` occurs exactly once in its dimension.

    ``dimensions`` maps a column of the fact to its table and that table's key; NULL refers to nothing.
    """
    for column, (table, key) in dimensions.items():
        used = fact.select(F.col(column).alias("key")).where("key is not null").distinct()
        held = table.groupBy(F.col(key).alias("key")).count()
        wrong = used.join(held, "key", "left").where("coalesce(count, 0) <> 1").limit(5).collect()
        if wrong:
            raise ValueError(f"{column} does not occur once in its dimension: {[r.key for r in wrong]}")


def load_sales_star(spark: SparkSession, base: str, root: str) -> TableStore:
    """Write the dimensions, then the fact once its keys have been checked against them."""
    orders, lines, products, customers, changes = (
        read_table(spark, base, t) for t in ("customer_orders", "order_lines", "products", "customers", "customer_updates"))
    store = TableStore(spark, root)
    checkpoint_root(spark)
    history = scd2_from_changes(changes).checkpoint()
    bounds = orders.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    written = {name: spark.read.parquet(store.replace(name, df)) for name, df in {
        "dim_customer_version": customer_versions(history, customers),
        "dim_product": products.select("id", "name", "category"), "dim_date": calendar_between(spark, bounds)}.items()}
    fact = sales_fact(orders, lines, products, customers, history).checkpoint()
    check_keys(fact, {"customer_sk": (written["dim_customer_version"], "customer_sk"), "product_id": (written["dim_product"], "id"), "date_id": (written["dim_date"], "id")})
    store.replace("fact_sales", fact)
    return store


def sales_star_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the sales star and return its fact."""
    return load_sales_star(spark, base, work_dir(spark, "sales_star")).read("fact_sales", FACT_SALES)

"""Data-quality checks on the operational source.

Every check is a join or an aggregation over whole tables; reference checks
are anti-joins, which Spark runs as shuffled or broadcast hash joins depending
on the measured size of the parent key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam.functions.dates import days_since_day_start, lag_days
from kolam.functions.text import name_key
from kolam.llm.frames import shuffle_partitions
from kolam.sources.storage import TableStore
from kolam.sources.tables import read_table
from kolam.session import work_dir
from kolam import schemas

LINE_COLUMNS = ["order_number", "line_number", "product_id", "quantity", "usd_amount"]
QUARANTINED_LINE = T.StructType(schemas.ORDER_LINES.fields + [T.StructField("reason", T.StringType())])


def _t(spark, base, name):
    return read_table(spark, base, name)


def _keys(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Referenced keys missing from their parent table, with the child rows carrying them."""
    orders = _t(spark, base, "customer_orders").select(F.col("order_number").alias("k"))
    invoices = _t(spark, base, "invoices").select(F.col("invoice_number").alias("k"))

    def missing(child: DataFrame, name: str, col: str, parent: DataFrame) -> DataFrame:
        # Known keys go first: only the missing ones are ever grouped.
        refs = child.select(F.col(col).alias("k")).where(F.col("k").isNotNull())
        return (
            refs.join(parent, "k", "left_anti").groupBy("k").agg(F.count(F.lit(1)).alias("child_rows"))
            .select(F.lit(name).alias("child_table"), F.col("k").alias("missing_key"),
                    F.col("child_rows").cast("bigint"))
        )

    return (
        missing(_t(spark, base, "order_lines"), "order_lines", "order_number", orders)
        .unionByName(missing(_t(spark, base, "invoices"), "invoices", "order_number", orders))
        .unionByName(missing(_t(spark, base, "payments"), "payments", "invoice_number", invoices))
    )


def classify_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with the first rule each breaks (NULL ``reason`` when clean)."""
    lines = _t(spark, base, "order_lines")
    orders = _keys(_t(spark, base, "customer_orders"), "order_number", "_o").withColumn("_has_order", F.lit(True))
    products = _keys(_t(spark, base, "products"), "id", "_p").withColumn("_has_product", F.lit(True))
    joined = (
        lines.join(orders, F.col("order_number") == F.col("_o"), "left")
        .join(products, F.col("product_id") == F.col("_p"), "left")
    )
    reason = (
        F.when(F.col("_has_order").isNull(), "orphan_order")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_has_product").isNull(), "unknown_product")
        .when(F.col("quantity").isNull(), "null_quantity")
        .when(F.col("usd_amount").isNull(), "null_amount")
    )
    return joined.select(*LINE_COLUMNS, reason.alias("reason"))


def order_lines_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Split order lines into a clean table and a quarantine with the reason.

    Both tables are written (one pass over the classified lines, stored once);
    the quarantine is returned.
    """
    store = TableStore(spark, work_dir(spark, "order_lines_split"))
    classified = store.replace("classified", classify_lines(spark, base))
    staged = spark.read.parquet(classified)
    store.replace("order_lines_clean", staged.where(F.col("reason").isNull()).select(*LINE_COLUMNS))
    store.replace("order_lines_quarantine", staged.where(F.col("reason").isNotNull()))
    return store.read("order_lines_quarantine", QUARANTINED_LINE)


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Groups of identical order-line rows (NULL equal to NULL) with more than one copy."""
    return (
        _t(spark, base, "order_lines")
        .groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def negative_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """Invoices dated before their order and payments dated before their invoice."""
    orders = _t(spark, base, "customer_orders").select("order_number", F.col("date").alias("parent_date"))
    invoices = _t(spark, base, "invoices")
    inv = invoices.select("invoice_number", "order_number", "date").join(orders, "order_number").where(
        F.col("date") < F.col("parent_date")
    ).select(F.lit("invoice").alias("kind"), F.col("invoice_number").alias("document"),
             F.col("order_number").alias("parent"), lag_days("parent_date", "date").alias("lag_days"))
    inv_dates = invoices.select("invoice_number", F.col("date").alias("parent_date"))
    pay = _t(spark, base, "payments").select("payment_number", "invoice_number", "date").join(
        inv_dates, "invoice_number"
    ).where(F.col("date") < F.col("parent_date")).select(
        F.lit("payment").alias("kind"), F.col("payment_number").alias("document"),
        F.col("invoice_number").alias("parent"), lag_days("parent_date", "date").alias("lag_days"))
    return inv.unionByName(pay)


def late_recorded_rows(spark: SparkSession, base: str, min_days: int = 7) -> DataFrame:
    """Rows recorded more than ``min_days`` whole days after the start of their business date."""
    parts = []
    for table, key in (("customer_orders", "order_number"), ("invoices", "invoice_number"),
                       ("payments", "payment_number")):
        df = _t(spark, base, table).where(F.col("date").isNotNull())
        parts.append(df.select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "date", "created_at",
            days_since_day_start("date", "created_at").alias("delay_days"),
        ).where(F.col("delay_days") > min_days))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orders_without_lines(spark: SparkSession, base: str) -> DataFrame:
    """Orders with no order lines, and whether any invoice names them."""
    orders = _t(spark, base, "customer_orders")
    lines = _keys(_t(spark, base, "order_lines"), "order_number", "order_number")
    invoiced = _keys(_t(spark, base, "invoices"), "order_number", "order_number").withColumn("_inv", F.lit(True))
    return (
        orders.join(lines, "order_number", "left_anti")
        .join(invoiced, "order_number", "left")
        .select("order_number", "customer_id", "date", F.coalesce("_inv", F.lit(False)).alias("invoiced"))
    )


def source_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Violation counts per table and check, zero counts included.

    Each table is scanned once: its checks are conditional counts in one
    aggregation; reference checks add one anti-join flag each.
    """
    customers = _t(spark, base, "customers")
    orders = _t(spark, base, "customer_orders")
    invoices = _t(spark, base, "invoices")
    payments = _t(spark, base, "payments")
    # Rows are placed by their key first, in as many parts as the session asks for: a task
    # then groups its share of the keys, not those of a whole file or of several parts.
    parts = shuffle_partitions(spark)
    known_c = _keys(customers.repartition(parts, "id"), "id", "_c").withColumn("_kc", F.lit(True))
    order_dates = orders.select("order_number", "date").where(F.col("order_number").isNotNull()).repartition(parts, "order_number").groupBy("order_number").agg(
        F.min("date").alias("_odate"), F.lit(True).alias("_ko"))
    inv_dates = invoices.select("invoice_number", "date").where(F.col("invoice_number").isNotNull()).repartition(parts, "invoice_number").groupBy("invoice_number").agg(
        F.min("date").alias("_idate"), F.lit(True).alias("_ki"))

    def cnt(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    def rows(table: str, df: DataFrame, checks: dict) -> DataFrame:
        agg = df.agg(*[cnt(c).alias(k) for k, c in checks.items()])
        stack = ", ".join(f"'{k}', `{k}`" for k in checks)
        return agg.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, violations)").select(
            F.lit(table).alias("table_name"), "check_name", F.col("violations").cast("bigint"))

    c = rows("customers", customers, {"null_name": F.col("name").isNull()})
    o = rows("customer_orders", orders.join(known_c, F.col("customer_id") == F.col("_c"), "left"), {
        "null_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_kc").isNull(),
        "null_date": F.col("date").isNull(),
    })
    lines = _t(spark, base, "order_lines")
    products = _keys(_t(spark, base, "products"), "id", "_p").withColumn("_kp", F.lit(True))
    # Rows placed by order number serve both the grouping and the join with the orders.
    grouped = lines.repartition(parts, "order_number").groupBy(*LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
    )
    line_checks = (
        grouped.join(order_dates.select("order_number", "_ko"), "order_number", "left")
        .join(products, F.col("product_id") == F.col("_p"), "left")
    )
    n = F.col("_n")

    def wsum(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    ol = line_checks.agg(
        wsum(F.col("_ko").isNull()).alias("orphan_order"),
        wsum(F.col("product_id").isNull()).alias("null_product"),
        wsum(F.col("product_id").isNotNull() & F.col("_kp").isNull()).alias("unknown_product"),
        wsum(F.col("quantity").isNull()).alias("null_quantity"),
        wsum(F.col("quantity") <= 0).alias("nonpositive_quantity"),
        wsum(F.col("usd_amount").isNull()).alias("null_amount"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    names = ["orphan_order", "null_product", "unknown_product", "null_quantity", "nonpositive_quantity",
             "null_amount", "repeated_row"]
    ol = ol.selectExpr(f"stack({len(names)}, " + ", ".join(f"'{k}', `{k}`" for k in names)
                       + ") as (check_name, violations)").select(
        F.lit("order_lines").alias("table_name"), "check_name", F.col("violations").cast("bigint"))
    i = rows("invoices", invoices.join(order_dates, "order_number", "left"), {
        "orphan_order": F.col("_ko").isNull(),
        "null_date": F.col("date").isNull(),
        "before_order": F.col("date") < F.col("_odate"),
    })
    p = rows("payments", payments.join(inv_dates, "invoice_number", "left"), {
        "orphan_invoice": F.col("_ki").isNull(),
        "null_date": F.col("date").isNull(),
        "before_invoice": F.col("date") < F.col("_idate"),
    })
    return c.unionByName(o).unionByName(ol).unionByName(i).unionByName(p)


def customer_name_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each customer with a matching key robust to case, spacing and punctuation."""
    return _t(spark, base, "customers").select("id", "name", name_key("name").alias("name_key"))


def customer_duplicate_names(spark: SparkSession, base: str) -> DataFrame:
    """Name keys shared by two or more customer ids: candidate duplicate customers."""
    keyed = customer_name_normalize(spark, base).where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.countDistinct("name").alias("spellings"),
        )
        .where(F.col("customers") >= 2)
        .select("name_key", F.col("customers").cast("bigint"), "min_id", "max_id",
                F.col("spellings").cast("bigint"))
    )

"""Sales, customer and payment reports over the operational source.

Totals always come from order lines summed per order, never from the fact,
whose order totals repeat on every invoice and payment row.  Per-customer
aggregates use partial (map-side) aggregation, so a distributor placing a
large share of all orders adds one pre-summed row per task to the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kolam import schemas
from kolam.functions.dates import is_weekend, lag_days, month_key
from kolam.llm.frames import shuffle_partitions
from kolam.operators.orders import aging_bucket, first_payments, invoices_of_known_orders, order_values
from kolam.operators.ranking import global_positions, running_sums
from kolam.sources.tables import read_source, read_table

RFM_AS_OF = dt.date(2024, 12, 31)
AGING_AS_OF = dt.date(2024, 12, 31)
STATUS_AS_OF = dt.date(2024, 6, 30)


def _t(spark, base, name):
    return read_table(spark, base, name)


def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    """Sales by month, quarter, year and all time, per product category and over all categories.

    Lines are summed per order and category first, and each order's first row in
    every kind of subtotal is marked.  One grouping-sets aggregation then adds up sums
    and marks, so it never holds order numbers.
    """
    orders = _t(spark, base, "customer_orders").where(F.col("date").isNotNull()).select("order_number", "date")
    products = _t(spark, base, "products").select(F.col("id").alias("product_id"), "category")
    placed = _t(spark, base, "order_lines").join(products, "product_id", "left").repartition(shuffle_partitions(spark), "order_number")
    lines = placed.groupBy("order_number", "category").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("usd_amount")).alias("usd_amount"))
    dated = lines.join(orders, "order_number").select(
        "order_number", "category", "quantity", "usd_amount", F.year("date").alias("year"), F.quarter("date").alias("quarter_of_year"), F.month("date").alias("month"))
    periods = [[], ["year"], ["year", "quarter_of_year"], ["year", "quarter_of_year", "month"]]
    columns = ["year", "quarter_of_year", "month", "category"]
    sets = [p + more for p in periods for more in ([], ["category"])]
    marked = dated.select("*", *[(F.row_number().over(Window.partitionBy("order_number", *kept).orderBy("order_number")) == 1).alias(f"first_{i}")
                                 for i, kept in enumerate(sets)])
    # The grouping id has a one bit for each column that a subtotal spans.
    spans = [sum(8 >> at for at, c in enumerate(columns) if c not in kept) for kept in sets]
    orders_of = F.coalesce(*[F.when(F.grouping_id() == span, F.count_if(f"first_{i}")) for i, span in enumerate(spans)])
    return marked.groupingSets([[F.col(c) for c in kept] for kept in sets], *columns).agg(
        (F.grouping("category") == 1).alias("all_categories"), orders_of.alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("usd_amount"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("usd_amount"),
    ).select("year", "quarter_of_year", "month", "all_categories", "category", "orders", "quantity", "usd_amount")


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per customer: orders, first and last order date, units, value."""
    orders = order_values(_t(spark, base, "customer_orders"), _t(spark, base, "order_lines"))
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("date").alias("first_order_date"),
        F.max("date").alias("last_order_date"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("usd_amount"),
    )
    customers = _t(spark, base, "customers").select(F.col("id").alias("customer_id"))
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_order_date",
        "last_order_date",
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("usd_amount", F.lit(0)).cast(schemas.TOTAL_MONEY).alias("usd_amount"),
    )


def customer_revenue_top(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The ``top`` customers by sales value (ties by id), for account management.

    The limit is the report itself; Spark takes it as a distributed top-k
    (each task keeps its best ``top`` rows).
    """
    orders = order_values(_t(spark, base, "customer_orders"), _t(spark, base, "order_lines"))
    customers = _t(spark, base, "customers").select(F.col("id").alias("customer_id"), "name")
    per_customer = (
        orders.join(customers.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("usd_amount"))
    )
    best = per_customer.orderBy(F.col("usd_amount").desc(), F.col("customer_id").asc()).limit(top)
    ranked = best.join(customers, "customer_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("usd_amount").desc(), F.col("customer_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"), "customer_id", "name", F.col("orders").cast("bigint"),
        F.col("usd_amount").cast(schemas.TOTAL_MONEY),
    )


def _dated_customer_orders(spark, base) -> DataFrame:
    return _t(spark, base, "customer_orders").where(
        F.col("customer_id").isNotNull() & F.col("date").isNotNull()
    )


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Active customers per cohort (month of first order) and months since."""
    orders = _dated_customer_orders(spark, base).select(
        "customer_id", (F.year("date") * 12 + F.month("date") - 1).alias("m")
    )
    active = orders.distinct()
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("cm"))
    sizes = cohort.groupBy("cm").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohort, "customer_id")
        .groupBy("cm", (F.col("m") - F.col("cm")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    yyyymm = (F.floor(F.col("cm") / 12) * 100 + F.col("cm") % 12 + 1).cast("int")
    return counts.join(sizes, "cm").select(
        yyyymm.alias("cohort_month"), F.col("months_since").cast("int"),
        F.col("active").cast("bigint"), F.col("cohort_size").cast("bigint"),
    )


def rfm_features(spark: SparkSession, base: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Per customer with a dated order: recency in days, frequency, monetary value."""
    orders = order_values(_dated_customer_orders(spark, base), _t(spark, base, "order_lines"))
    return orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("value").cast(schemas.TOTAL_MONEY).alias("monetary"),
    )


def _score(feats: DataFrame, value: F.Column, n: int) -> F.Column:
    """Score 1-5 by position in order of (``value``, customer id).

    Only the four rows at which a score begins are fetched; every row then
    gets its score by comparing it with them.
    """
    narrow = feats.select(value.alias("value"), "customer_id")
    ranked = global_positions(narrow, [F.col("value").asc(), F.col("customer_id").asc()], "position")
    begins = [-(-n * s // 5) + 1 for s in range(1, 5)]
    rows = {r.position: r for r in ranked.where(F.col("position").isin(begins)).collect()}
    kind, own = narrow.schema["value"].dataType, F.struct(value.alias("value"), "customer_id")
    passed = [own >= F.struct(F.lit(rows[b].value).cast(kind).alias("value"), F.lit(rows[b].customer_id).cast("long").alias("customer_id"))
              for b in begins if b in rows]
    return sum((p.cast("int") for p in passed), F.lit(1))


def customer_rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) from global positions."""
    feats = rfm_features(spark, base).checkpoint()
    n = feats.count()
    return feats.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score(feats, -F.col("recency_days"), n).alias("r_score"),
        _score(feats, F.col("frequency"), n).alias("f_score"),
        _score(feats, F.col("monetary"), n).alias("m_score"),
    )


def customer_payment_behaviour(spark: SparkSession, base: str) -> DataFrame:
    """Invoices, paid invoices, mean days to first payment and late share per customer."""
    inv = invoices_of_known_orders(
        _t(spark, base, "invoices").where(F.col("date").isNotNull()), _t(spark, base, "customer_orders")
    ).where(F.col("customer_id").isNotNull())
    paid = first_payments(_t(spark, base, "payments").where(F.col("date").isNotNull()))
    days = lag_days("date", "first_payment")
    return (
        inv.join(paid, "invoice_number", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count("first_payment").alias("paid"),
            F.avg(days).cast("double").alias("avg_days_to_pay"),
            F.try_divide(F.sum(F.when(days > 30, 1).when(days.isNotNull(), 0)), F.count("first_payment"))
            .cast("double").alias("late_share"),
        )
        .select("customer_id", F.col("invoices").cast("bigint"), F.col("paid").cast("bigint"),
                "avg_days_to_pay", "late_share")
    )


def customer_running_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's cumulative spend order by order (by date, then order number).

    Orders are range-partitioned on (customer, date, order number); totals run
    within each chunk and add the customer's earlier chunks, so a very large
    customer is spread over many tasks rather than one.
    """
    orders = order_values(_dated_customer_orders(spark, base), _t(spark, base, "order_lines"))
    out = running_sums(
        orders, "customer_id", [F.col("date"), F.col("order_number")],
        {"cumulative_value": "value"}, count="order_seq",
    )
    return out.select(
        "order_number", "customer_id", "date", F.col("order_seq").cast("int"),
        F.col("value").cast(schemas.TOTAL_MONEY).alias("order_value"),
        F.col("cumulative_value").cast(schemas.TOTAL_MONEY),
    )


def repeat_purchase_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of customers with orders on at least two dates, by first order year."""
    per_customer = _dated_customer_orders(spark, base).groupBy("customer_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    return per_customer.groupBy(F.year("first").cast("int").alias("first_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum((F.col("last") > F.col("first")).cast("int")).cast("bigint").alias("repeaters"),
    ).withColumn("repeat_share", (F.col("repeaters") / F.col("customers")).cast("double"))


def unknown_customer_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose customer is NULL or not in the customer table."""
    orders = _t(spark, base, "customer_orders")
    known = _t(spark, base, "customers").select(F.col("id").alias("customer_id"))
    null_rows = orders.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("null_customer"))
    unknown = (
        orders.where(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .withColumn("reason", F.lit("unknown_customer"))
    )
    return null_rows.unionByName(unknown).select("order_number", "customer_id", "date", "reason")


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines, units and value per order month, from lines."""
    orders = order_values(
        _t(spark, base, "customer_orders").where(F.col("date").isNotNull()), _t(spark, base, "order_lines")
    )
    return orders.groupBy(month_key("date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("value").cast(schemas.TOTAL_MONEY).alias("usd_amount"),
    )


def quarterly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, weekend orders and value per calendar year and quarter."""
    orders = order_values(
        _t(spark, base, "customer_orders").where(F.col("date").isNotNull()), _t(spark, base, "order_lines")
    )
    return orders.groupBy(
        F.year("date").cast("int").alias("year"), F.quarter("date").cast("int").alias("quarter_of_year")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum(is_weekend("date").cast("int")).cast("bigint").alias("weekend_orders"),
        F.sum("value").cast(schemas.TOTAL_MONEY).alias("usd_amount"),
    )


def _invoice_lags(spark, base) -> DataFrame:
    orders = _t(spark, base, "customer_orders").select("order_number", F.col("date").alias("order_date"))
    return _t(spark, base, "invoices").select("invoice_number", "order_number", "date").join(
        orders, "order_number"
    )


def monthly_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Order-to-invoice and invoice-to-payment lag statistics per order month."""
    inv = _invoice_lags(spark, base)
    inv_lag = inv.where(F.col("date").isNotNull() & F.col("order_date").isNotNull()).select(
        month_key("order_date").alias("month"), lag_days("order_date", "date").alias("lag"), F.lit("i").alias("kind")
    )
    pay = _t(spark, base, "payments").select("invoice_number", F.col("date").alias("pay_date"))
    pay_lag = (
        pay.join(inv.select("invoice_number", F.col("date").alias("inv_date"), "order_date"), "invoice_number")
        .where(F.col("pay_date").isNotNull() & F.col("inv_date").isNotNull() & F.col("order_date").isNotNull())
        .select(month_key("order_date").alias("month"), lag_days("inv_date", "pay_date").alias("lag"),
                F.lit("p").alias("kind"))
    )
    lags = inv_lag.unionByName(pay_lag)
    is_i, is_p = F.col("kind") == "i", F.col("kind") == "p"
    return lags.groupBy("month").agg(
        F.count(F.when(is_i, 1)).cast("bigint").alias("invoices"),
        F.avg(F.when(is_i, F.col("lag"))).cast("double").alias("avg_invoice_lag"),
        F.max(F.when(is_i, F.col("lag"))).cast("int").alias("max_invoice_lag"),
        F.count(F.when(is_p, 1)).cast("bigint").alias("payments"),
        F.avg(F.when(is_p, F.col("lag"))).cast("double").alias("avg_payment_lag"),
        F.max(F.when(is_p, F.col("lag"))).cast("int").alias("max_payment_lag"),
    )


def payment_lags(spark: SparkSession, base: str) -> DataFrame:
    """Per payment of an existing invoice, both dates known: payment date, lag in days."""
    inv = _t(spark, base, "invoices").select("invoice_number", F.col("date").alias("inv_date"))
    return (
        _t(spark, base, "payments").select("payment_number", "invoice_number", "date")
        .join(inv, "invoice_number")
        .where(F.col("date").isNotNull() & F.col("inv_date").isNotNull())
        .select("payment_number", "invoice_number", "date", lag_days("inv_date", "date").alias("lag_days"))
    )


def payment_lag_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Payments per lag value and the cumulative share up to it.

    The running share is a window over the histogram itself, which has one
    row per distinct lag value, not per payment.
    """
    hist = payment_lags(spark, base).groupBy("lag_days").agg(F.count(F.lit(1)).alias("payments"))
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return hist.select(
        F.col("lag_days").cast("int"), F.col("payments").cast("bigint"),
        (F.sum("payments").over(upto) / F.sum("payments").over(everything)).cast("double").alias("cumulative_share"),
    )


def receivables_aging(spark: SparkSession, base: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    """Outstanding invoices on ``as_of`` by age bucket, with distinct customers."""
    cut = F.lit(as_of)
    invoices = _t(spark, base, "invoices").where(F.col("date") <= cut)
    paid = _t(spark, base, "payments").where(F.col("date") <= cut).select("invoice_number")
    outstanding = invoices.join(paid, "invoice_number", "left_anti")
    orders = _t(spark, base, "customer_orders").select("order_number", "customer_id")
    return (
        outstanding.join(orders, "order_number", "left")
        .groupBy(aging_bucket(F.datediff(cut, F.col("date"))).alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"),
             F.countDistinct("customer_id").cast("bigint").alias("customers"))
    )


def order_status_as_of(spark: SparkSession, base: str, as_of: dt.date = STATUS_AS_OF) -> DataFrame:
    """Where each order stands on ``as_of``: not invoiced, unpaid, partly paid or paid."""
    cut = F.lit(as_of)
    orders = _t(spark, base, "customer_orders").where(F.col("date") <= cut)
    paid = _t(spark, base, "payments").where(F.col("date") <= cut).select("invoice_number").distinct()
    invoices = (
        _t(spark, base, "invoices").where(F.col("date") <= cut).select("invoice_number", "order_number")
        .join(paid.withColumn("_paid", F.lit(1)), "invoice_number", "left")
        .groupBy("order_number")
        .agg(F.count(F.lit(1)).alias("invoices"), F.count("_paid").alias("paid_invoices"))
    )
    out = orders.join(invoices, "order_number", "left").select(
        "order_number", "date",
        F.coalesce("invoices", F.lit(0)).cast("int").alias("invoices"),
        F.coalesce("paid_invoices", F.lit(0)).cast("int").alias("paid_invoices"),
    )
    status = (
        F.when(F.col("invoices") == 0, "not_invoiced")
        .when(F.col("paid_invoices") == 0, "unpaid")
        .when(F.col("paid_invoices") < F.col("invoices"), "partly_paid")
        .otherwise("paid")
    )
    return out.select("order_number", status.alias("status"), "invoices", "paid_invoices",
                      F.datediff(cut, F.col("date")).cast("int").alias("days_open"))


def product_sales_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and value per product and order month (lines of dated, existing orders)."""
    orders = _t(spark, base, "customer_orders").where(F.col("date").isNotNull()).select("order_number", "date")
    lines = _t(spark, base, "order_lines").where(F.col("product_id").isNotNull())
    per_order_product = lines.groupBy("order_number", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("usd_amount")).alias("usd_amount"),
    )
    return (
        per_order_product.join(orders, "order_number")
        .groupBy("product_id", month_key("date").alias("month"))
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce(F.sum("usd_amount"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("usd_amount"),
        )
    )


def milestone_fanout_report(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose invoices and payments give them more than one fact row."""
    orders = _t(spark, base, "customer_orders").select("order_number")
    invoices = _t(spark, base, "invoices").select("invoice_number", "order_number").join(orders, "order_number", "left_semi")
    pays = _t(spark, base, "payments").groupBy("invoice_number").agg(F.count(F.lit(1)).alias("n"))
    per_invoice = invoices.join(pays, "invoice_number", "left").select(
        "order_number", F.coalesce("n", F.lit(0)).alias("n")
    )
    per_order = per_invoice.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("n").alias("payments"),
        F.sum(F.greatest(F.col("n"), F.lit(1))).alias("fact_rows"),
    )
    return per_order.where(F.col("fact_rows") > 1).select(
        "order_number", F.col("invoices").cast("int"), F.col("payments").cast("int"), F.col("fact_rows").cast("int")
    )


def product_co_purchase_pairs(spark: SparkSession, base: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought in the same order at least ``min_orders`` times, with lift.

    A basket is the set of distinct products of one order.  A pair can reach
    ``min_orders`` baskets only if both products do, so baskets are first cut
    to frequent products (the product set is a small, bounded table); the
    pair expansion then runs inside each basket, whose size is bounded by its
    order's lines, and pair counts aggregate partially before the shuffle.
    """
    baskets = (
        _t(spark, base, "order_lines").where(F.col("product_id").isNotNull())
        .select("order_number", "product_id").distinct()
    ).checkpoint()
    n_baskets = baskets.select("order_number").distinct().count()
    item_counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.where(F.col("n") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_number", F.col("product_id").alias("product_a"))
    b = kept.select("order_number", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_number").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    ca = item_counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    cb = item_counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    return pairs.join(ca, "product_a").join(cb, "product_b").select(
        "product_a", "product_b", F.col("orders").cast("bigint"), F.col("orders_a").cast("bigint"),
        F.col("orders_b").cast("bigint"),
        (F.col("orders") * F.lit(n_baskets) / (F.col("orders_a") * F.col("orders_b"))).cast("double").alias("lift"),
    )


def order_process_paths(spark: SparkSession, base: str) -> DataFrame:
    """Each sequence of dated documents that orders go through (O order, I invoice, P payment): how many do, and how long it takes.

    On one date the order comes before invoices, and those before payments.
    """
    source = read_source(spark, base)
    invoices = source.invoices.select("invoice_number", "order_number", "date")
    payments = source.payments.select("invoice_number", "date").join(invoices.drop("date"), "invoice_number")
    stages = [(source.orders, 0), (invoices, 1), (payments, 2)]
    documents = reduce(DataFrame.unionByName, [df.select("order_number", F.struct("date", F.lit(stage).alias("stage")).alias("document")) for df, stage in stages])
    dated = F.filter(F.array_sort(F.collect_list("document")), lambda d: d["date"].isNotNull())
    per_order = documents.groupBy("order_number").agg(dated.alias("seen"), F.count_if(F.col("document.stage") == 0).alias("known")).where("known > 0")
    letters = F.array_join(F.transform("seen", lambda d: F.substring(F.lit("OIP"), d["stage"] + 1, F.lit(1))), "")
    days = F.datediff(F.array_max("seen")["date"], F.array_min("seen")["date"])
    return per_order.select(letters.alias("path"), days.alias("days")).groupBy("path").agg(
        F.count("*").alias("orders"), F.median("days").alias("median_days"), F.max("days").alias("max_days"))

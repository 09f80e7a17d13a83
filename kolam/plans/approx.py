"""Approximate dashboards and samples: sketches that merge across tasks.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna style
summary behind ``percentile_approx``; both aggregate partially on every task,
so memory per group stays fixed however many rows a month or year holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kolam.functions.dates import month_key
from kolam.operators.orders import order_values
from kolam.plans.reports import payment_lags
from kolam.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99]
# Rank error of percentile_approx is at most n / ACCURACY.
ACCURACY = 1000


def approx_distinct_customers_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ordering customers per month (about 1% standard error) and exact orders."""
    orders = read_table(spark, base, "customer_orders").where(
        F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    return orders.groupBy(month_key("date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per order year."""
    orders = order_values(
        read_table(spark, base, "customer_orders").where(F.col("date").isNotNull()),
        read_table(spark, base, "order_lines"))
    per_year = orders.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.percentile_approx("value", QUANTILES, ACCURACY).alias("values"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return per_year.select(
        "year", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"), "orders"
    ).select("year", F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("decimal(38,2)").alias("value"),
             "orders")


def approx_payment_lag_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of days to pay, per payment month."""
    lags = payment_lags(spark, base)
    return lags.groupBy(month_key("date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.percentile_approx("lag_days", [0.5, 0.9], ACCURACY).alias("p"),
    ).select("month", "payments", F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p90"))


#: Values that the sketch of frequent ones keeps; its counts are off by less than 3.5 / TRACKED of all rows.
TRACKED = 10_000


def frequent_values(df: DataFrame, column: str, share: float, slack: float) -> DataFrame:
    """(``column``, ``lines``): the values on at least ``share`` of all rows, and none on less than ``share - slack``.

    One pass with bounded memory; the counts are estimates.  NULL is no value, but its rows count.
    """
    if slack < 7 / TRACKED:
        raise ValueError(f"slack must be {7 / TRACKED} at least")
    most = int(1 / (share - slack)) + 1
    top = F.expr(f"approx_top_k(`{column}`, {most}, {TRACKED}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(F.count("*").alias("rows"), top.alias("top")).select("rows", F.inline("top"))
    return found.where(F.col("count") >= F.lit(share - slack / 2) * F.col("rows")).select(F.col("item").alias(column), F.col("count").alias("lines"))


def approx_heavy_products(spark: SparkSession, base: str) -> DataFrame:
    """Products on at least 1% of order lines, from one bounded-memory pass."""
    return frequent_values(read_table(spark, base, "order_lines"), "product_id", share=0.01, slack=0.001)


def stratified_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Each ``key`` kept with probability ``fraction`` by a seeded hash, so the same seed
    gives the same rows however the input is split.  Every stratum is therefore
    sampled at the same rate, without grouping or counting the strata."""
    return df.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) < F.lit(fraction * 1_000_000))


def orders_stratified_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible 1% sample of orders, at the same rate in every order year."""
    return stratified_sample(read_table(spark, base, "customer_orders"), "order_number", fraction, seed)

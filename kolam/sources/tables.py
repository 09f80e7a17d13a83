"""Reading the operational source with declared schemas.

A source folder holds one Parquet dataset per table (``<name>.parquet``).
Reads select and cast exactly the declared columns, so Parquet scans prune
every other column and predicates on them push down to the files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, cast to their declared types."""
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    schema = schema or schemas.SOURCE_SCHEMAS[name]
    return conform(spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet"), schema)


@dataclass(frozen=True)
class Source:
    """The five operational tables a warehouse load reads."""

    customers: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    invoices: DataFrame
    payments: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


# Source table names, in the order of the Source fields.
SOURCE_TABLES = {
    "customers": "customers",
    "orders": "customer_orders",
    "order_lines": "order_lines",
    "invoices": "invoices",
    "payments": "payments",
}


def read_source(spark: SparkSession, base: str) -> Source:
    """The five operational tables under ``base``."""
    return Source(**{field: read_table(spark, base, table) for field, table in SOURCE_TABLES.items()})


def _as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def as_of(source: Source, day: dt.date | str) -> Source:
    """The source as it stood on ``day``.

    Orders, invoices and payments dated after ``day`` (or undated) are not yet
    there; order lines and customers carry no business date and are kept whole.
    The filters are plain column predicates, so they push down to the scans.
    """
    cut = _as_date(day)
    return replace(
        source,
        orders=source.orders.where(F.col("date") <= cut),
        invoices=source.invoices.where(F.col("date") <= cut),
        payments=source.payments.where(F.col("date") <= cut),
    )


def extract_counts(source: Source) -> DataFrame:
    """Rows per table of a source, as one small DataFrame built by Spark."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(SOURCE_TABLES[field]).alias("table_name"), "row_count"
        )
        for field, df in source.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""The daily warehouse load into named catalog tables.

The tables' files are written first, each in one atomic step; then each name is
pointed to the new state by one catalog change.  A load that stops on the way leaves
every name as it was, and the next one completes it without repeating rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam import schemas
from kolam.operators.facts import row_differences
from kolam.plans.warehouse import FACT, refresh_warehouse
from kolam.session import work_dir
from kolam.sources.catalog import publish
from kolam.sources.fact_store import FactStore, in_months
from kolam.sources.storage import TableStore
from kolam.sources.tables import Source, as_of, read_source

CHANGES = T.StructType([
    T.StructField("run", T.IntegerType()), T.StructField("table_name", T.StringType()), T.StructField("rows_added", T.LongType()),
    T.StructField("rows_removed", T.LongType()), T.StructField("total_rows", T.LongType())])


def publish_warehouse(store: TableStore, database: str, only_absent: bool = False) -> None:
    """Let the names of the three warehouse tables in ``database`` stand for their present state."""
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        if not (only_absent and spark.catalog.tableExists(f"{database}.{name}")):
            files = FactStore(spark, store.path(FACT)).folders() if name == FACT else [(folder, "true") for folder in store.folders(name)]
            publish(spark, f"{database}.{name}", schema, files)


def load_catalog_warehouse(spark: SparkSession, source: Source, root: str, database: str, as_of_day: dt.date | str) -> DataFrame:
    """One daily load; returns ``table_name``, ``rows_added``, ``rows_removed`` and ``total_rows`` of the three tables.

    Names that do not exist yet are created, empty, before the load begins.
    """
    store = TableStore(spark, root)
    publish_warehouse(store, database, only_absent=True)
    fact = FactStore(spark, store.path(FACT))
    before = {name: spark.table(f"{database}.{name}") for name in schemas.WAREHOUSE_SCHEMAS}
    held, old_rows = fact.revisions(), fact.rows()
    refresh_warehouse(spark, source, root, as_of_day)
    publish_warehouse(store, database)

    # Months that the load left alone are neither read nor compared; those it began have only new rows, which the index counts.
    now = fact.revisions()
    months = {m for m in held if held[m] != now.get(m)}
    total_and_begun = [F.coalesce(F.sum(n), F.lit(0)) for n in (F.col("fact_rows"), F.when(in_months(now.keys() - held.keys()), F.col("fact_rows")))]
    counted, begun = fact.orders().agg(*total_and_begun).first() if now else (0, 0)
    report = []
    for name, old in before.items():
        new = spark.table(f"{database}.{name}")
        if name == FACT:
            old, new = (df.where(in_months(months)).select(*schemas.FACT_COLUMNS) for df in (old_rows, fact.rows(months)))
        total = F.lit(counted) if name == FACT else F.col("new_rows")
        added = F.col("added") + F.lit(begun if name == FACT else 0)
        report.append(row_differences(old, new).select(F.lit(name).alias("table_name"), added.cast("long").alias("rows_added"),
                                                       F.col("removed").alias("rows_removed"), total.cast("long").alias("total_rows")))
    return report[0].unionByName(report[1]).unionByName(report[2])


LOAD_DAYS = ("2023-12-31", "2024-06-30", "2024-12-31", "2024-12-31")


def warehouse_catalog_load(spark: SparkSession, base: str, days: tuple[str, ...] = LOAD_DAYS, database: str | None = None) -> DataFrame:
    """Load a new warehouse on several days in turn, each from the source as it stood; report what each run changed."""
    root = work_dir(spark, "catalog")
    database, source = database or "warehouse_" + root.rsplit("-", 1)[1], read_source(spark, base)
    out = spark.createDataFrame([], CHANGES)
    for run, day in enumerate(days, 1):
        changes = load_catalog_warehouse(spark, as_of(source, day), root, database, day)
        out = out.unionByName(changes.withColumn("run", F.lit(run)))
    return out

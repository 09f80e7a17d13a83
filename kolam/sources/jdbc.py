"""Reading from and appending to a relational database over JDBC.

Reads are split into parallel queries, by ranges of a number, date or timestamp or
by a bucket expression for text keys, so each task pulls one slice of the table;
a subquery may be pushed to the database
(``"(SELECT ...) q"``).  Appends go through Spark's batched JDBC writer, one
connection per partition.  There is no keyed delete over JDBC, so database
targets are append-only; replacing rows is done on the Parquet warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kolam import schemas
from kolam.sources.tables import SOURCE_TABLES, Source, conform


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType | None = None,
              partition_column: str | None = None, partitions: int = 1,
              properties: dict[str, str] | None = None, quote: str = '"', bucket: str | None = None) -> DataFrame:
    """Read ``table`` (a name or ``"(query) alias"``) in ``partitions`` parallel slices.

    The slice bounds come from the column's minimum and maximum, asked of the
    database itself, so no rows pass through the driver.  With ``schema`` the
    result is cast to the declared types and columns are named from it.
    ``quote`` quotes the column in the bounds query (ANSI double quotes by default).

    Without a column to slice by, ``bucket`` is an SQL expression of the database that
    gives each row a whole number, such as ``hashtext(order_number)``; its remainder by
    ``partitions`` says which slice the row is in.
    """
    props = dict(properties or {})
    if bucket and partitions > 1:
        df = spark.read.jdbc(url, table, predicates=bucket_slices(bucket, partitions), properties=props)
        return _declared(df, schema)
    reader = spark.read.format("jdbc").option("url", url).options(**props)
    if partition_column and partitions > 1:
        col = f"{quote}{partition_column}{quote}"
        bounds = reader.option("dbtable", f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) b").load().first()
        if bounds is not None and bounds[0] is not None:
            low, high = range_bounds(*bounds)
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", low).option("upperBound", high)
                      .option("numPartitions", partitions))
    return _declared(reader.option("dbtable", table).load(), schema)


def range_bounds(low, high) -> tuple[str, str]:
    """The ends of the sliced range as Spark takes them; rows outside still go to the outer slices."""
    if isinstance(low, dt.date):
        return str(low), str(high + dt.timedelta(days=1))
    return str(int(low)), str(int(high) + 1)


def bucket_slices(bucket: str, partitions: int) -> list[str]:
    """One condition per slice; each row meets exactly one, rows without a bucket the first."""
    slices = [f"ABS(MOD({bucket}, {partitions})) = {i}" for i in range(partitions)]
    return [f"({slices[0]} OR ({bucket}) IS NULL)", *slices[1:]]


def read_jdbc_source(spark: SparkSession, url: str, slices: dict[str, dict] | None = None,
                     properties: dict[str, str] | None = None) -> Source:
    """The tables of a warehouse refresh, read from a database.

    ``slices`` says how a table is read in parallel, as arguments of ``read_jdbc``:
    ``{"customer_orders": {"partition_column": "date", "partitions": 32}}``.
    """
    return Source(**{
        field: read_jdbc(spark, url, table, schemas.SOURCE_SCHEMAS[table], properties=properties, **(slices or {}).get(table, {}))
        for field, table in SOURCE_TABLES.items()
    })


def _declared(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    if schema is not None:
        df = df.toDF(*[c.lower() for c in df.columns])
        df = conform(df, schema)
    return df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append all rows to a database table, matching columns by name; nothing is de-duplicated."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("batchsize", batch_size).options(**dict(properties or {}))
       .mode("append").save())

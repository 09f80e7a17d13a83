"""Warehouse tables by name, in the session catalog.

Two ways to keep a warehouse in a metastore:

* ``publish`` gives a name to the present state of a table whose files a load has
  finished.  It is one catalog change, so readers by that name see the state
  before a load or after it, never a part of it; what they have opened stays.
* ``ensure_catalog_tables`` creates plain tables if absent (an existing one is left
  alone), and loads append to them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kolam import schemas


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_catalog_tables(spark: SparkSession, database: str, location: str | None = None) -> list[str]:
    """Create ``database`` and the warehouse tables in it if absent; return their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        where = f" LOCATION '{location.rstrip('/')}/{name}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet{where}")
        names.append(f"{database}.{name}")
    return names


def publish(spark: SparkSession, name: str, schema: T.StructType, files: list[tuple[str, str]]) -> None:
    """Let ``name`` (``database.table``) stand for the rows of some Parquet folders from now on.

    ``files`` pairs a folder with the SQL condition for the rows that count, e.g.
    ``("/wh/dim_date/v00000001", "true")``; none at all make an empty table.
    """
    def quoted(word: str) -> str:
        return "`" + word.replace("`", "``") + "`"

    columns = ", ".join(quoted(f.name) for f in schema.fields)
    parts = [f"SELECT {columns} FROM parquet.{quoted(folder)} WHERE {condition}" for folder, condition in files]
    empty = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema.fields) + " WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {'.'.join(map(quoted, name.split('.')))} AS " + (" UNION ALL ".join(parts) or empty))


def append_to_catalog(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name; an empty frame adds nothing."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=False)

"""Warehouse tables stored as Parquet, replaced atomically.

Parquet has no DELETE or MERGE, and overwriting a folder that the same plan
reads destroys the input.  So every table is a folder of numbered versions:

    <root>/<table>/v00000001/part-*.parquet + _SUCCESS
    <root>/<table>/v00000002/...

A replace writes the whole new contents into the next version folder.  Spark's
commit protocol writes ``_SUCCESS`` only after every task has committed, so a
version is visible to readers only once it is complete; a stopped or failed
write leaves the previous version current.  An append writes a folder of its own
beside the version it adds to, ``v00000001-a00000001``, which counts only once it
is complete too, so a stopped append leaves no rows behind.  Old versions are
kept; pruning them is an operator's decision.

Nothing written is ever modified or deleted: a replace adds a version, an
append adds a folder.  (The month-partitioned fact in ``kolam.plans.warehouse``
follows the same rule with revision folders and a versioned month manifest.)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def _versions(spark: SparkSession, table_path: str) -> list[str]:
    return [d for d in list_dirs(spark, table_path) if d.startswith(VERSION_PREFIX) and d[1:].isdigit()]


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    for name in reversed(_versions(spark, table_path)):
        if path_exists(spark, f"{table_path}/{name}/_SUCCESS"):
            return f"{table_path}/{name}"
    return None


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The one attempt under ``folder`` that readers use: the first by name that is complete."""
    done = (a for a in list_dirs(spark, folder) if path_exists(spark, f"{folder}/{a}/_SUCCESS"))
    return next((f"{folder}/{a}" for a in done), None)


def write_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the contents of ``folder`` unless an earlier attempt was completed.

    Every attempt has a folder of its own, so what a stopped one left is never read."""
    if complete_attempt(df.sparkSession, folder) is None:
        df.write.parquet(f"{folder}/attempt-{uuid.uuid4().hex}")


class TableStore:
    """A set of versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return current_version(self.spark, self.path(name)) is not None

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty table if none exists; leave an existing one alone."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Current contents; an absent table reads as empty."""
        folders = self.folders(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def folders(self, name: str) -> list[str]:
        """The folders that hold the table's current contents."""
        version = current_version(self.spark, self.path(name))
        return [version, *self._appends(version, complete=True)] if version else []

    def _appends(self, version: str, complete: bool = False) -> list[str]:
        table, name = version.rsplit("/", 1)
        found = [f"{table}/{d}" for d in list_dirs(self.spark, table) if d.startswith(f"{name}-a")]
        return [p for p in found if not complete or path_exists(self.spark, f"{p}/_SUCCESS")]

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the table's next version and return its path."""
        versions = _versions(self.spark, self.path(name))
        number = int(versions[-1][1:]) + 1 if versions else 1
        target = f"{self.path(name)}/{VERSION_PREFIX}{number:08d}"
        df.write.mode("errorifexists").parquet(target)
        return target

    def append(self, name: str, df: DataFrame, schema: T.StructType) -> None:
        """Add ``df``'s rows to the current version (creating the table if needed)."""
        version = current_version(self.spark, self.path(name))
        if version is None:
            self.replace(name, df)
            return
        number = int((self._appends(version) or ["-a0"])[-1].rsplit("-a", 1)[1]) + 1
        df.select(*[f.name for f in schema.fields]).write.parquet(f"{version}-a{number:08d}")

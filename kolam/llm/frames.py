"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until no column of ``df`` has it (in any case)."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with spare names for its columns called ``names``, which a job is going to add, and their own names by the spare ones."""
    own = [c for c in df.columns if c.lower() in names]
    spare = dict(zip(own, spare_names(df, *own), strict=True))
    return df.select(*[column(c).alias(spare.get(c, c)) for c in df.columns]), {s: c for c, s in spare.items()}


def given_back(df: DataFrame, names: dict[str, str]) -> list[Column]:
    """The columns of what ``set_aside`` returned, under their own names."""
    return [column(c).alias(names.get(c, c)) for c in df.columns]


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns that a result will replace."""
    names = {n.lower() for n in names}
    return df.select(*[column(c) for c in df.columns if c.lower() not in names])


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_fields(df: DataFrame, fields: str) -> T.StructType:
    """The schema of ``df`` followed by the fields of a DDL string."""
    return T.StructType([*df.schema.fields, *T._parse_datatype_string(fields).fields])


def shuffle_partitions(spark: SparkSession) -> int:
    """How many ways the session splits a shuffle; set it so that a part fits a task's memory."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

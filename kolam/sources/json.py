"""Reading JSON documents as tables.

Three layouts are accepted:

* JSON Lines (one object per line): split across tasks like any text file;
* an array of objects spread over lines (``multi_line=True``): each file is
  read whole by one task, so large inputs should come as many files;
* column-keyed objects, ``{"col": {"0": v0, "1": v1, ...}, ...}``, as written
  by pandas: read as maps, whose cells are gathered into rows by label.

``read_json_files`` tells the layout of each file by how it begins.  Pass a schema
wherever one is known; inference reads the data twice.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multi_line: bool = False) -> DataFrame:
    """Rows of a JSON Lines file or of a JSON array spread over lines."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_column_keyed_json(spark: SparkSession, path: str | list[str], schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Rows of files that each hold one column-keyed JSON object (``{"col": {"row": value}}``).

    A file's rows are all labels that any of its columns has; a column without a label
    is NULL there.  Labels mean nothing beyond their file.  One object is one JSON
    value, so it is parsed by one task; split large data into many files.
    """
    maps = T.StructType([T.StructField(f.name, T.MapType(T.StringType(), f.dataType)) for f in schema.fields])
    files = spark.read.schema(maps).json(path, multiLine=True, mode=mode)

    def cells(of: T.StructField) -> Column:
        """One column's cells, each with its label and NULL in the place of the other columns."""
        return F.transform(F.map_entries(F.col(of.name)), lambda e: F.struct(
            e["key"].alias("label"), F.struct(*[(e["value"] if f is of else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]).alias("row")))

    columns = F.concat(*[F.coalesce(cells(f), F.array()) for f in schema.fields])
    found = files.select(F.col("_metadata.file_path").alias("file"), F.explode(columns).alias("cell"))
    rows = found.groupBy("file", "cell.label").agg(F.struct(*[F.first(F.col("cell.row")[f.name], True).alias(f.name) for f in schema.fields]).alias("row"))
    return rows.select("row.*")


def json_layouts(spark: SparkSession, path: str) -> DataFrame:
    """(file, layout) of the JSON files under ``path``: ``array``, ``lines`` or ``columns``.

    The first line that is not blank decides: a list is an array; an object whose first
    value is not an object itself is one of many lines; any other is keyed by column.
    """
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S")).select(
        F.col("_metadata.file_path").alias("file"), F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"),
        F.regexp_extract("value", r"^\s*(.{0,1000})", 1).alias("begin"))
    first = lines.groupBy("file").agg(F.min_by("begin", "at").alias("begin"))
    layout = F.when(F.col("begin").startswith("["), "array").when(F.col("begin").rlike(r'^\{\s*"(?:[^"\\]|\\.)*"\s*:\s*[^{\s]'), "lines").otherwise("columns")
    return first.select("file", layout.alias("layout"))


def read_json_files(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """The rows of all JSON files under ``path``, whichever of the three layouts each has.

    Only the files' names come to the driver.  By default a file that does not fit
    its layout or ``schema`` stops the read, so no row is lost unseen.
    """
    files: dict[str, list[str]] = {}
    for row in json_layouts(spark, path).collect():
        files.setdefault(row.layout, []).append(unquote(row.file))
    out = spark.createDataFrame([], schema)
    for layout, names in sorted(files.items()):
        if layout == "columns":
            rows = read_column_keyed_json(spark, names, schema, mode)
        else:
            rows = spark.read.schema(schema).json(names, multiLine=layout == "array", mode=mode)
        out = out.unionByName(rows)
    return out

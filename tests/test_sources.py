"""Source and sink round trips: JDBC on embedded Derby, JSON layouts, versioned tables."""

import os

import pytest
from pyspark.sql import functions as F

from kolam import schemas
from kolam.sources import jdbc, json as kjson
from kolam.sources.storage import TableStore, current_version
from kolam.sources.tables import SOURCE_TABLES, read_source, read_table

from .helpers import bag

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_round_trip(spark, sf001, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    customers = read_table(spark, sf001, "customers").select("id", "name")
    jdbc.append_jdbc(customers, url, "customers", DERBY)
    back = jdbc.read_jdbc(spark, url, "customers", schemas.DIM_CUSTOMER, partition_column="id", partitions=4,
                          properties=DERBY)
    assert back.rdd.getNumPartitions() == 4
    assert bag(back.collect()) == bag(customers.collect())
    new_only = jdbc.read_jdbc(spark, url, '(SELECT "id", "name" FROM customers WHERE MOD("id", 3) = 0) q',
                              schemas.DIM_CUSTOMER, properties=DERBY)
    assert new_only.count() == customers.where(F.col("id") % 3 == 0).count()


def test_jdbc_source_in_slices(spark, sf001, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    source = read_source(spark, sf001)
    for field, df in source.items():
        jdbc.append_jdbc(df.limit(300), url, SOURCE_TABLES[field], DERBY)
    got = jdbc.read_jdbc_source(spark, url, {
        "customer_orders": {"partition_column": "date", "partitions": 4},
        "order_lines": {"bucket": 'LENGTH("order_number") + "quantity"', "partitions": 3},
    }, DERBY)
    assert got.orders.rdd.getNumPartitions() == 4 and got.order_lines.rdd.getNumPartitions() == 3
    for field, df in got.items():
        whole = jdbc.read_jdbc(spark, url, SOURCE_TABLES[field], df.schema, properties=DERBY)
        assert bag(df.collect()) == bag(whole.collect()) and df.count() == min(300, getattr(source, field).count())


def test_json_layouts(spark, tmp_path):
    array_file = tmp_path / "array.json"
    array_file.write_text('[\n {"id": 1, "t": "a"},\n {"id": 2, "t": "b"}\n]\n')
    keyed_file = tmp_path / "keyed.json"
    keyed_file.write_text('{"id": {"0": 1, "1": 2}, "t": {"0": "a", "1": "b"}}')
    lines_file = tmp_path / "lines.json"
    lines_file.write_text('{"id": 1, "t": "a"}\n{"id": 2, "t": "b"}\n')
    schema = "id long, t string"
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    expected = {(1, "a"), (2, "b")}
    assert {tuple(r) for r in kjson.read_json(spark, str(array_file), st, multi_line=True).collect()} == expected
    assert {tuple(r) for r in kjson.read_column_keyed_json(spark, str(keyed_file), st).collect()} == expected
    assert {tuple(r) for r in kjson.read_json(spark, str(lines_file), st).collect()} == expected


def test_files_of_any_layout(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string("id long, t string, tags array<string>")
    folder = tmp_path / "a folder"
    folder.mkdir()
    files = {
        "array": '\n [\n {"id": 1, "t": "a\\n{b"},\n {"id": 2, "tags": []}\n]\n', "empty_array": "[]", "empty": "",
        # Columns with different labels: a row exists if any column has its label.
        "columns": '{"id": {"0": 3, "1": 4}, "t": {"2": "only text", "1": null, "0": "c"}, "tags": {"0": ["x", "x"]}}',
        "columns_over_lines": '{\n "id": {\n  "0": 5\n },\n "t": {"0": "d"}\n}', "other_columns": '{"t": {"0": "e"}}',
        "lines": '{"id": 6, "t": "f"}\n\n{"tags": ["y"], "id": 7}\n', "one_line": '{"t": null, "id": 8}',
    }
    for name, text in files.items():
        (folder / f"{name}.json").write_text(text)
    expected = [(1, "a\n{b", None), (2, None, []), (3, "c", ["x", "x"]), (4, None, None), (None, "only text", None), (5, "d", None),
                (None, "e", None), (6, "f", None), (7, None, ["y"]), (8, None, None)]
    assert bag(kjson.read_json_files(spark, str(folder), schema).collect()) == bag(expected)
    (folder / "wrong.json").write_text('{"id": {"0": "no number"}}')
    with pytest.raises(Exception, match="[Mm]alformed"):
        kjson.read_json_files(spark, str(folder), schema).collect()


def test_documents_json_round_trip(spark, data_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    docs.write.json(str(tmp_path / "docs"))
    back = kjson.read_json(spark, str(tmp_path / "docs"), docs.schema)
    assert bag(back.collect()) == bag(docs.collect())


def test_versioned_table_survives_failed_write(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a")], "id long, name string")
    store.replace("dim", first)
    bad = spark.range(3).select(F.col("id"), F.when(F.col("id") == 2, F.raise_error("stop")).cast("string").alias("name"))
    with pytest.raises(Exception):
        store.replace("dim", bad)
    assert [tuple(r) for r in store.read("dim", schemas.DIM_CUSTOMER).collect()] == [(1, "a")]
    store.replace("dim", spark.createDataFrame([(2, "b")], "id long, name string"))
    assert current_version(spark, store.path("dim")).endswith("v00000003")
    assert [tuple(r) for r in store.read("dim", schemas.DIM_CUSTOMER).collect()] == [(2, "b")]


def test_catalog_tables_created_once(spark, tmp_path):
    from kolam.sources.catalog import append_to_catalog, ensure_catalog_tables

    names = ensure_catalog_tables(spark, "kolam_test_wh", str(tmp_path / "wh"))
    assert names == ["kolam_test_wh.dim_customer", "kolam_test_wh.dim_date", "kolam_test_wh.fact_order_accumulating"]
    append_to_catalog(spark.createDataFrame([("x", 7)], "name string, id long"), "kolam_test_wh.dim_customer")
    ensure_catalog_tables(spark, "kolam_test_wh", str(tmp_path / "wh"))
    assert [tuple(r) for r in spark.table("kolam_test_wh.dim_customer").collect()] == [(7, "x")]
    assert spark.table("kolam_test_wh.fact_order_accumulating").schema == schemas.FACT_ORDER

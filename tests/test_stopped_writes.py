"""Writes that were stopped midway leave no rows behind, and a rerun adds each row once."""

from kolam import schemas
from kolam.plans import approx, warehouse
from kolam.sources.storage import TableStore
from kolam.sources.tables import as_of, read_source


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _people(spark, *rows):
    return spark.createDataFrame(rows, schemas.DIM_CUSTOMER)


def test_stopped_append(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("people", _people(spark, (1, "a")))
    store.append("people", _people(spark, (2, "b")), schemas.DIM_CUSTOMER)
    # A stopped write: data files without the marker that ends a complete one.
    left = tmp_path / "people" / "v00000001-a00000002"
    _people(spark, (3, "half")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(left))
    assert _rows(store.read("people", schemas.DIM_CUSTOMER)) == [(1, "a"), (2, "b")]
    store.append("people", _people(spark, (3, "c")), schemas.DIM_CUSTOMER)
    assert _rows(store.read("people", schemas.DIM_CUSTOMER)) == [(1, "a"), (2, "b"), (3, "c")]
    store.replace("people", _people(spark, (9, "z")))
    assert _rows(store.read("people", schemas.DIM_CUSTOMER)) == [(9, "z")]


def test_only_changed_months_are_rewritten(spark, sf001, tmp_path):
    source = read_source(spark, sf001)
    revisions = lambda: sorted(p.name for p in tmp_path.glob("rev-*"))
    warehouse.refresh_partitioned_fact(spark, as_of(source, "2024-06-30"), str(tmp_path))
    warehouse.refresh_partitioned_fact(spark, source, str(tmp_path))
    assert len(revisions()) == 2
    warehouse.refresh_partitioned_fact(spark, source, str(tmp_path))
    assert len(revisions()) == 2


def test_sample_ignores_partitioning(spark, sf001):
    orders = read_source(spark, sf001).orders
    sample = lambda df: _rows(approx.stratified_sample(df, "order_number", 0.02, 7).select("order_number"))
    assert sample(orders) == sample(orders.repartition(7))


def test_stopped_extract(spark, sf001, tmp_path):
    source = read_source(spark, sf001)
    first = warehouse.write_extract(spark, as_of(source, "2023-06-30"), str(tmp_path)).orders.count()
    # A later extract that stopped after its first table.
    TableStore(spark, str(tmp_path)).replace("customer_orders", source.orders)
    assert warehouse.read_extract(spark, str(tmp_path)).orders.count() == first < source.orders.count()

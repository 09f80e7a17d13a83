"""Streaming outputs: the keyed log and a restarted stream against its batch result."""

import datetime as dt
import threading
from decimal import Decimal

from pyspark.sql import functions as F

from kolam import schemas
from kolam.operators import reviews as rv
from kolam.operators.facts import order_line_totals
from kolam.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_restarted_stream_equals_batch(spark, tmp_path):
    # Made-up order lines, including a repeated row and NULL values.
    lines = [("SO-1", 1, 1, 2, Decimal("1.50")), ("SO-1", 2, 2, None, Decimal("3.00")),
             ("SO-2", 1, 1, 5, None), ("SO-1", 3, 1, 1, Decimal("2.00")), ("SO-1", 3, 1, 1, Decimal("2.00")),
             ("SO-3", 1, None, -1, Decimal("4.00")), ("SO-2", 2, 3, 0, Decimal("9.99"))]
    df = spark.createDataFrame(lines, schemas.ORDER_LINES)
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for chunk in (lines[:3], lines[3:5]):
        spark.createDataFrame(chunk, schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_order_line_totals(spark, landing, out, ckpt)
    spark.createDataFrame(lines[5:], schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
    log = jobs.stream_order_line_totals(spark, landing, out, ckpt)       # restart from the checkpoint
    assert _rows(log.read()) == _rows(order_line_totals(df))


def test_many_small_files_make_one_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), tmp_path / "out"
    lines = [(f"SO-{i}", 1, i, 2, Decimal("1.50")) for i in range(48)]
    spark.createDataFrame(lines, schemas.ORDER_LINES).repartition(12).write.parquet(landing)
    log = jobs.stream_order_line_totals(spark, landing, str(out), str(tmp_path / "ckpt"))
    assert [d.name for d in (out / "order_line_totals").iterdir()] == ["batch_id=0"]
    assert log.read().count() == 48


def test_state_has_a_few_parts_for_each_core(spark, tmp_path):
    landing, split = str(tmp_path / "landing"), "spark.sql.shuffle.partitions"
    lines = [(f"SO-{i}", 1, i, 2, Decimal("1.50")) for i in range(48)]
    spark.createDataFrame(lines, schemas.ORDER_LINES).write.parquet(landing)
    own, most = spark.conf.get(split), 2 * spark.sparkContext.defaultParallelism
    for nth, (asked, parts) in enumerate([(most + 20, most), (3, 3)]):
        spark.conf.set(split, asked)
        try:
            log = jobs.stream_order_line_totals(spark, landing, str(tmp_path / f"out{nth}"), str(tmp_path / f"ckpt{nth}"))
            assert spark.conf.get(split) == str(asked)
        finally:
            spark.conf.set(split, own)
        assert len([d for d in (tmp_path / f"ckpt{nth}/state/0").iterdir() if d.name.isdigit()]) == parts
        assert log.read().count() == 48


def test_an_order_leaves_the_waiting_list_with_its_invoice(spark, tmp_path):
    at, orders, invoices = dt.datetime(2024, 1, 1), str(tmp_path / "orders"), str(tmp_path / "invoices")

    def land(schema, path, rows):
        named = spark.createDataFrame(rows, "order_number string, invoice_number string, date date, created_at timestamp")
        named.select(*[F.col(f.name).cast(f.dataType) if f.name in named.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields]).coalesce(1).write.mode("append").parquet(path)

    run = lambda: jobs.stream_orders_awaiting_invoice(
        spark, orders, invoices, str(tmp_path / "out"), str(tmp_path / "ckpt"), dt.date(2024, 12, 31)).read()
    land(schemas.CUSTOMER_ORDERS, orders, [(f"SO-{i}", None, at.date(), at) for i in range(4)])
    land(schemas.INVOICES, invoices, [("SO-0", "I-0", at.date(), at), ("SO-9", "I-9", at.date(), at)])
    assert {r.order_number for r in run().collect()} == {"SO-1", "SO-2", "SO-3"}
    land(schemas.INVOICES, invoices, [("SO-2", "I-2", at.date(), at)])
    land(schemas.CUSTOMER_ORDERS, orders, [("SO-9", None, at.date(), at)])
    assert {r.order_number for r in run().collect()} == {"SO-1", "SO-3"}


def test_fact_stream_takes_documents_in_any_order(spark, tmp_path):
    from kolam.operators.facts import order_snapshot
    from kolam.sources.tables import SOURCE_TABLES

    from .test_fact_golden import _source

    source = _source(spark)
    landings = {table: str(tmp_path / table) for table in SOURCE_TABLES.values()}
    run = lambda: jobs.stream_fact_upsert(spark, landings, str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=1)
    # Payments and order lines arrive before most of the orders and invoices that they belong to.
    for part in (0, 1):
        for field, df in source.items():
            early = {"payments": 0.9, "order_lines": 0.9}.get(field, 0.3)
            first, rest = df.coalesce(1).randomSplit([early, 1 - early], seed=4)
            (first, rest)[part].write.mode("append").parquet(landings[SOURCE_TABLES[field]])
        log = run()
    assert _rows(log.read()) == _rows(order_snapshot(source))
    assert _rows(run().read()) == _rows(order_snapshot(source))


def test_streams_run_side_by_side(spark, tmp_path):
    landing, both = str(tmp_path / "landing"), threading.Barrier(2, timeout=60)
    spark.createDataFrame([("SO-1", 1, 1, 2, Decimal("1.50"))], schemas.ORDER_LINES).write.parquet(landing)
    lines = jobs.read_landing(spark, landing, schemas.ORDER_LINES)
    # Each batch waits until the other stream's batch has begun too.
    jobs.run_to_end(spark, {str(tmp_path / name): lines.writeStream.foreachBatch(lambda *_: both.wait() and None) for name in "ab"})
    assert not both.broken


def test_state_is_kept_on_disk_whatever_the_session_says(spark, tmp_path):
    landing, kind = str(tmp_path / "landing"), "spark.sql.streaming.stateStore.providerClass"
    spark.createDataFrame([("SO-1", 1, 1, 2, Decimal("1.50"))], schemas.ORDER_LINES).write.parquet(landing)
    own, heap = spark.conf.get(kind), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(kind, heap)
    try:
        log = jobs.stream_order_line_totals(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        assert spark.conf.get(kind) == heap
    finally:
        spark.conf.set(kind, own)
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt/offsets/0").read_text()
    assert log.read().count() == 1


def test_valid_reviews_are_typed_where_they_lie(spark):
    at = dt.datetime(2024, 1, 1)
    # Made-up review payloads.
    records = spark.createDataFrame([(1, at, '{"review_id": 1, "rating": 4, "text": "Good"}'), (2, at, '{"review_id": 2, "rating": "x"}')],
                                    "record_id long, received_at timestamp, payload string")
    typed = rv.typed_reviews(records)
    assert _rows(typed.select("record_id", "rating", "text")) == [(1, 4, "Good"), (2, None, None)]
    assert "Exchange" not in typed._jdf.queryExecution().executedPlan().toString()

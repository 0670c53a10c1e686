"""Streams must count messages that land late or out of order, and each of them once."""

import json
from datetime import datetime, timedelta

from tidemark import work_dir
from tidemark.schemas import ENVELOPE
from tidemark.sources.topic import read_topic_stream
from tidemark.streaming import live

NOON = datetime(2026, 5, 4, 12)


def _land(spark, folder, *messages):
    """One file of made-up PLACED orders, given as (offset, record time)."""
    value = json.dumps({"order_id": "o", "product_id": "p", "price": 2.0, "status": "PLACED"}).encode()
    rows = [(b"k", value, "orders", 0, offset, at) for offset, at in messages]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark):
    folder = work_dir(spark, "landed")
    _land(spark, folder, (10, NOON))
    _land(spark, folder, (5, NOON), (10, NOON))
    _land(spark, folder, (11, NOON - timedelta(days=3)))
    return read_topic_stream(spark, folder, max_files_per_trigger=1)


def test_placed_counts(spark):
    root = work_dir(spark, "placed")
    live.start_placed_counts(_stream(spark), root, available_now=True).awaitTermination()
    assert {r.minute_start.day: r.placed for r in live.read_placed_counts(spark, root).collect()} == {4: 2, 1: 1}


def test_dedupe_keeps_late_originals(spark):
    root = work_dir(spark, "dedupe")
    live.start_dedupe(_stream(spark), root, available_now=True).awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(f"{root}/out").collect()) == [5, 10, 11]


def test_ingest_side_tables(spark):
    """A bad message that lands twice is quarantined once, and a redelivery moves no position back."""
    from tidemark.streaming.ingest import IngestPaths, start_ingest

    folder, paths = work_dir(spark, "landed"), IngestPaths.under(work_dir(spark, "ingest"))
    for offsets in ((1, 2), (1,)):
        rows = [(b"k", b"not json", "orders", 0, offset, NOON) for offset in offsets]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    source = read_topic_stream(spark, folder, max_files_per_trigger=1)
    start_ingest(source, "orders", "orders", paths, available_now=True).awaitTermination()
    assert sorted(r.kafka_offset for r in spark.read.parquet(paths.rejects).collect()) == [1, 2]
    saved = spark.read.parquet(paths.offsets).orderBy("_batch_id").collect()
    assert [r.next_offset for r in saved] == [3, 3]

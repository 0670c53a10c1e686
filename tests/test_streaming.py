"""Streaming jobs: restart and replay of the ingest, and streams that equal their batch forms."""

import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.decode import decoded_orders, table_rows
from tidemark.schemas import ENVELOPE, TABLE_COLUMNS
from tidemark.sources.tables import load_topic
from tidemark.sources.topic import read_topic_stream
from tidemark.streaming import ingest


def _land_in_parts(spark, data_dir, parts, copies=True):
    """Re-land the topic as ``parts`` files in offset order, some messages landed twice."""
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    topic = load_topic(spark, data_dir)
    if copies:
        # Every 7th message lands again in a later file, as a redelivery would.
        again = topic.filter(F.col("offset") % 7 == 0).withColumn("_part", F.lit(parts - 1))
    # Each file holds the next slice of every partition, in offset order, as a lander writes them.
    share = F.percent_rank().over(Window.partitionBy("topic", "partition").orderBy("offset"))
    staged = topic.withColumn("_part", F.least(F.floor(share * parts), F.lit(parts - 1)).cast("int"))
    if copies:
        staged = staged.unionByName(again)
    rows = staged.collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r["_part"], []).append(tuple(r[c] for c in ENVELOPE.fieldNames()))
    for i in range(parts):
        df = spark.createDataFrame(by_part.get(i, []), ENVELOPE)
        df.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def _key(df):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return Counter(tuple(norm(v) for v in r) for r in df.select(*TABLE_COLUMNS).collect())


def test_ingest_restart_and_replay_equal_batch(spark, sf001):
    src = _land_in_parts(spark, sf001, 4)
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    paths = ingest.IngestPaths.under(root)
    stream = read_topic_stream(spark, src + "/*", max_files_per_trigger=1)
    q = ingest.start_ingest(stream, "order_events", "order-events", paths, available_now=True)
    q.awaitTermination()
    table = ingest.read_table(spark, paths)
    expected = _key(table_rows(load_topic(spark, sf001), "order-events"))
    assert _key(table) == expected
    assert table.select("_batch_id").distinct().count() == 4

    # Restart on the same checkpoint: nothing new, nothing repeated.
    q = ingest.start_ingest(read_topic_stream(spark, src + "/*", max_files_per_trigger=1), "order_events", "order-events", paths, available_now=True)
    q.awaitTermination()
    assert _key(ingest.read_table(spark, paths)) == expected

    # Replaying a batch (as after a crash before progress was saved) replaces it.
    batch = spark.read.parquet(f"{src}/part-002")
    ingest.BatchWriter("order_events", "order-events", paths)(batch, 2)
    assert _key(ingest.read_table(spark, paths)) == expected

    counters = ingest.read_counters(spark, paths).orderBy("batch_id").collect()
    assert [c.batch_id for c in counters] == [0, 1, 2, 3]
    assert counters[-1].total_written == len(expected)
    offsets = spark.read.parquet(paths.offsets)
    assert offsets.count() > 0


def test_ingest_refuses_table_without_checkpoint(spark, sf001):
    src = _land_in_parts(spark, sf001, 2, copies=False)
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    paths = ingest.IngestPaths.under(root)
    q = ingest.start_ingest(read_topic_stream(spark, src + "/*"), "t", "order-events", paths, available_now=True)
    q.awaitTermination()
    other = ingest.IngestPaths(paths.table, paths.rejects, paths.offsets, paths.counters, root + "/fresh-checkpoint")
    with pytest.raises(RuntimeError):
        ingest.start_ingest(read_topic_stream(spark, src + "/*"), "t", "order-events", other, available_now=True)


def test_order_state_stream_equals_batch(spark, sf001):
    from tidemark.operators.order_state import latest_per_order
    from tidemark.streaming.order_state import order_states, start_order_state

    src = _land_in_parts(spark, sf001, 3)
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    source = read_topic_stream(spark, src + "/*", max_files_per_trigger=1)
    start_order_state(source, "order-events", root, available_now=True).awaitTermination()
    state = order_states(root).read(spark)
    assert spark.read.parquet(f"{root}/state/buckets").select("_batch_id").distinct().count() == 3
    batch = latest_per_order(decoded_orders(load_topic(spark, sf001), "order-events"), ["order_id"])
    cols = ["order_id", "kafka_partition", "kafka_offset", "status", "messages"]
    assert Counter(tuple(r) for r in state.select(*cols).collect()) == Counter(tuple(r) for r in batch.select(*cols).collect())


def test_registered_ingest_equals_batch(spark, odd):
    from tidemark.plans.materialize import registered_table_rows
    from tidemark.sources.tables import load, table_path
    from tidemark.streaming.files import stream_source_path
    from tidemark.streaming.registry import read_registered, start_registered

    root = tempfile.mkdtemp(prefix="registered-", dir="/tmp")
    path = stream_source_path(spark, table_path(odd, "order_topic"))
    queries = start_registered(
        load(spark, odd, "table_registry"), lambda topic: read_topic_stream(spark, path), root, available_now=True
    )
    for q in queries.values():
        q.awaitTermination()
    got = read_registered(spark, root, sorted(queries)).select("table_name", "kafka_partition", "kafka_offset")
    want = registered_table_rows(load_topic(spark, odd), load(spark, odd, "table_registry"))
    want = want.select("table_name", "kafka_partition", "kafka_offset")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_forwarded_stream_equals_batch(spark, sf001):
    from tidemark import jobs
    from tidemark.streaming.live import start_forward

    src = _land_in_parts(spark, sf001, 3)
    root = tempfile.mkdtemp(prefix="forward-", dir="/tmp")
    source = read_topic_stream(spark, src + "/*", max_files_per_trigger=1)
    start_forward(source, "order-events", root, available_now=True).awaitTermination()
    got = spark.read.parquet(root + "/topic").select("kafka_partition", "kafka_offset", "key", F.col("value").cast("string"))
    want = jobs.forward_placed_orders(spark, sf001)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_continuous_ingest_then_drain(spark, sf001):
    import shutil

    landed = _land_in_parts(spark, sf001, 4)
    folder = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    for i in range(2):
        shutil.copytree(f"{landed}/part-{i:03d}", f"{folder}/part-{i:03d}")
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    paths = ingest.IngestPaths.under(root)

    def source():
        return read_topic_stream(spark, folder + "/*", max_files_per_trigger=1)

    q = ingest.start_ingest(source(), "order_events", "order-events", paths, trigger_seconds=1)
    q.processAllAvailable()
    first = ingest.read_table(spark, paths).count()
    assert first > 0
    for i in range(2, 4):
        shutil.copytree(f"{landed}/part-{i:03d}", f"{folder}/part-{i:03d}")
    ingest.drain(q, source(), "order_events", "order-events", paths)
    assert not q.isActive
    table = ingest.read_table(spark, paths)
    assert table.count() > first
    assert _key(table) == _key(table_rows(load_topic(spark, sf001), "order-events"))

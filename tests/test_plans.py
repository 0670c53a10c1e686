"""Physical plans: filters and columns reach the scan, aggregates combine map-side, and
Python runs only where a job needs it."""

import re

from tidemark import jobs
from tidemark.operators import lateness
from tidemark.operators.decode import decoded_orders
from tidemark.sources.tables import load_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf01):
    plan = _plan(jobs.windowed_revenue(spark, sf01))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,order-events)]" in plan
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("key" not in r for r in read)


def test_revenue_aggregates_partially_before_the_shuffle(spark, sf01):
    plan = _plan(jobs.windowed_revenue(spark, sf01))
    assert re.search(r"HashAggregate\(keys=\[product_id.*window_start.*functions=\[partial_sum", plan)


def test_only_the_census_uses_python(spark, sf01):
    for name in ["decode_orders", "windowed_revenue", "product_revenue_stream", "order_state_upsert", "hot_keys"]:
        assert "ArrowEvalPython" not in _plan(getattr(jobs, name)(spark, sf01)), name
    assert "ArrowEvalPython" in _plan(jobs.payload_field_census(spark, sf01))


def test_running_clock_windows_are_chunked(spark, sf01):
    decoded = decoded_orders(load_topic(spark, sf01), "order-events")
    plan = _plan(lateness.late_rows(lateness.with_clock(decoded)))
    windows = re.findall(r"Window \[.*?windowspecdefinition\(([^,]*), ([^,]*),", plan)
    assert windows
    assert any("_chunk" in " ".join(w) for w in windows)


def test_kafka_style_batches_write_without_a_shuffle(spark, sf001):
    from pyspark.sql import functions as F

    from tidemark.operators.decode import classify
    from tidemark.streaming.ingest import BatchWriter, IngestPaths
    from tidemark.streaming.positions import SEEN, unseen

    batch = spark.read.parquet(f"{sf001}/order_topic.parquet").filter(F.col("topic") == "order-events")
    paths = IngestPaths.under("/nonexistent")
    kafka = BatchWriter("orders", "order-events", paths, dedupe_across_batches=False)
    assert "Exchange" not in _plan(kafka.table_rows(classify(batch, carry=("value",))))
    # Landed files may repeat messages, which takes a shuffle to find.
    fresh, _ = unseen(batch, spark.createDataFrame([], SEEN))
    assert "Exchange" in _plan(kafka.table_rows(classify(fresh, carry=("value",))))


def test_hot_keys_reads_the_topic_once(spark, sf01):
    plan = jobs.hot_keys(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_revenue_shuffles_only_what_it_needs(spark, sf01):
    plan = _plan(jobs.windowed_revenue(spark, sf01))
    copies = re.search(r"Exchange hashpartitioning\(([^)]*kafka_offset[^)]*)\)", plan).group(1)
    names = {c.split("#")[0].strip() for c in copies.split(",")[:-2]}
    assert names <= {"topic", "kafka_partition", "kafka_offset", "record_time", "product_id", "price"}

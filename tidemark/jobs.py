"""Named jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding ``order_topic.parquet``,
``landed_orders.parquet``, ``offset_log.parquet`` and ``table_registry.parquet``, plus its
own parameters, and returns a DataFrame. Nothing is collected; callers decide how to act.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time_buckets import MICROS_PER_MINUTE, bucket_start
from tidemark.operators import audit, baskets, keys, lateness, maintenance, offsets, order_state, revenue, sketches, topic_stats
from tidemark.operators.decode import DECODED_COLUMNS, decoded_orders, table_rows
from tidemark.plans.materialize import registrations
from tidemark.schemas import DEFAULT_TOPIC, LANDED_COLUMNS, TABLE_COLUMNS
from tidemark.session import configure_session, stored, work_dir
from tidemark.sources import offsets as saved
from tidemark.sources.tables import load, load_topic
from tidemark.sources.topic import distinct_positions
from tidemark.sources.topic import topic_scan as scan_topic
from tidemark.sources.versioned_table import VersionedTable

DEFAULT_AS_OF = "2026-05-05 00:00:00+00:00"
DEFAULT_TO = "2026-05-05 06:00:00+00:00"


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return load_topic(spark, data_dir)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return load(spark, data_dir, "landed_orders")


def _decoded(
    spark: SparkSession, data_dir: str, topic: str | None, columns: list[str] | None = None, extra: list[str] | None = None
) -> DataFrame:
    return decoded_orders(_topic(spark, data_dir), topic, extra, columns=columns)


# What the revenue jobs need of a message besides its position.
REVENUE = ["record_time", "product_id", "price"]


# ---- topic reads and decoding -------------------------------------------------------------


def topic_scan(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every message of one topic once, from the earliest offset."""
    return scan_topic(_topic(spark, data_dir), topic)


def decode_orders(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded order messages of one topic with their position and record time."""
    return _decoded(spark, data_dir, topic).select(*DECODED_COLUMNS)


def materialize_orders(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The order table of one topic, written by its ingest with quarantine, saved positions and checkpoint."""
    return incremental_ingest(spark, data_dir, topic).drop("_batch_id")


def ingest_rejects(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The quarantine that the ingest keeps beside the order table: raw bytes and the first reason."""
    from tidemark.streaming.ingest import read_rejects

    return read_rejects(spark, _ingest_once(_topic_stream(spark, data_dir), topic))


def materialize_registered_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the ingest of every active registration wrote, labelled with the target table name."""
    from tidemark.streaming.registry import read_registered, start_registered

    root = work_dir(spark, "registered")
    registry = load(spark, data_dir, "table_registry")
    queries = start_registered(registry, lambda topic: _topic_stream(spark, data_dir), root, available_now=True)
    for query in queries.values():
        query.awaitTermination()
    return read_registered(spark, root, list(queries))


def registry_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registration's resolved target table name."""
    configure_session(spark)
    return registrations(load(spark, data_dir, "table_registry"))


# ---- revenue --------------------------------------------------------------------------------


def windowed_revenue(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue per product per minute of record time, late messages included."""
    return revenue.per_minute(revenue.revenue_rows(_decoded(spark, data_dir, topic, REVENUE)))


def product_revenue_stream(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Final per-product minute revenue of the live stream, which publishes each total as it changes."""
    from tidemark.streaming.revenue import final_values

    final = final_values(revenue_changelog(spark, data_dir, topic), ["product_id", "window_start"])
    return final.filter("orders > 0").select("product_id", "window_start", "window_end", "revenue_usd", "orders")


def late_rows(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The late-data table: messages the zero-grace rule drops."""
    return stored(lateness.late_rows(lateness.with_clock(_decoded(spark, data_dir, topic, REVENUE))), "late-rows")


def late_revenue_impact(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Late messages and revenue per product and hour."""
    return lateness.late_revenue_by_hour(lateness.with_clock(_decoded(spark, data_dir, topic, REVENUE)))


def product_revenue_messages(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Final per-product minute revenue, as the JSON messages that the live stream published last."""
    from tidemark.streaming.live_revenue import latest_messages, read_changes
    from tidemark.streaming.revenue import final_values
    from tidemark.streaming.topic_writer import read_topic

    root = _live_revenue([_topic_stream(spark, data_dir)], topic)
    window = ["product_id", "window_start"]
    counted = final_values(read_changes(spark, root), window).filter("orders > 0")
    return latest_messages(read_topic(spark, f"{root}/topic")).join(counted, window, "left_semi").select("key", "value")


def revenue_spikes(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, history: int = 20, threshold: float = 3.5
) -> DataFrame:
    """Minutes in which a product's revenue is far above its recent level."""
    return revenue.spikes(windowed_revenue(spark, data_dir, topic), history, threshold)


def revenue_by_event_time(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per-product minute revenue on the payload's event time."""
    return revenue.by_event_time(_decoded(spark, data_dir, topic, ["event_time", "product_id", "price"]))


def daily_product_revenue(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue and messages per product per UTC day."""
    return revenue.per_day(revenue.revenue_rows(_decoded(spark, data_dir, topic, REVENUE)))


def top_products_hourly(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue in each hour."""
    return revenue.top_products_hourly(revenue.revenue_rows(_decoded(spark, data_dir, topic, REVENUE)), k)


def customer_revenue(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct orders, messages and revenue per customer."""
    return revenue.per_customer(_decoded(spark, data_dir, topic, ["customer_id", "order_id", "price"]))


def nonpositive_price_orders(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Zero, negative and NaN priced messages per product and day."""
    return revenue.nonpositive_prices(_decoded(spark, data_dir, topic, REVENUE))


def forward_placed_orders(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """PLACED orders published from the stream to the placed-orders topic, key unchanged."""
    messages = spark.read.parquet(_forward(spark, [_topic_stream(spark, data_dir)], topic))
    return messages.select("kafka_partition", "kafka_offset", "key", F.col("value").cast("string").alias("value"))


def placed_orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLACED orders per topic per minute of record time (batch form of the streaming count)."""
    decoded = _decoded(spark, data_dir, None, ["record_time", "status"]).filter(F.col("status") == F.lit("PLACED"))
    rows = decoded.select("topic", bucket_start(F.col("record_time"), MICROS_PER_MINUTE).alias("minute_start"))
    return rows.groupBy("topic", "minute_start").agg(F.count(F.lit(1)).alias("placed"))


def distinct_customers_approx(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Estimated distinct customers per product per hour."""
    return sketches.distinct_customers(_decoded(spark, data_dir, topic, ["record_time", "product_id", "customer_id"]))


def price_quantiles_approx(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Approximate p50/p90/p99 price per product."""
    return sketches.price_quantiles(revenue.revenue_rows(_decoded(spark, data_dir, topic, ["product_id", "price"])))


# ---- order state ----------------------------------------------------------------------------


def order_state_upsert(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The current state of each order, merged from the stream into a state table."""
    from tidemark.streaming.order_state import order_states, start_order_state

    root = work_dir(spark, "order-state")
    start_order_state(_topic_stream(spark, data_dir), topic, root, available_now=True).awaitTermination()
    return order_states(root).read(spark)


def order_history(spark: SparkSession, data_dir: str, topic: str = "orders") -> DataFrame:
    """Every state each order has had and when, from a topic that lands in parts with a restart at each."""
    from tidemark.streaming.order_state import order_periods, start_order_history

    root = work_dir(spark, "order-history")
    for source in _landings(spark, data_dir):
        start_order_history(source, topic, root, available_now=True).awaitTermination()
    return order_periods(root).read(spark)


def net_revenue_daily(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """What each product earned per day, every order counted once and cancelled ones apart."""
    return order_state.net_revenue(_decoded(spark, data_dir, topic))


def merge_order_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order table of all topics that holds each event once."""
    return stored(order_state.merged_events(_decoded(spark, data_dir, None)), "merged-orders")


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by current status per topic."""
    return order_state.status_funnel(_decoded(spark, data_dir, None))


def repeated_order_events(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """(order, status) pairs sent at more than one position."""
    return order_state.repeated_order_events(_decoded(spark, data_dir, topic, ["order_id", "status"]))


def cross_topic_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders present in more than one topic."""
    return order_state.cross_topic_orders(_decoded(spark, data_dir, None, ["order_id"]))


# ---- topic health ---------------------------------------------------------------------------


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per topic, partition and reason."""
    return topic_stats.reject_summary(_topic(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per top-level payload field and JSON type."""
    return topic_stats.payload_field_census(spark, _topic(spark, data_dir))


def event_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages per topic by event-time outcome."""
    return topic_stats.event_time_quality(_decoded(spark, data_dir, None, ["event_time"]))


def event_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of record time minus event time per topic."""
    return topic_stats.event_lag_quantiles(_decoded(spark, data_dir, None, ["record_time", "event_time"]))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-order record times per topic partition."""
    return topic_stats.late_arrival_report(_topic(spark, data_dir))


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and tombstones per topic partition per minute."""
    return topic_stats.partition_throughput(_topic(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` keys per topic with their share of the topic."""
    return keys.hot_keys(scan_all(spark, data_dir), k)


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found in more than one partition of a topic."""
    return keys.key_partition_spread(scan_all(spark, data_dir))


def key_payload_mismatch(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages whose key differs from the payload's customer id."""
    return keys.key_payload_mismatch(_decoded(spark, data_dir, topic, ["customer_id"], extra=["key"]))


def scan_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages of every topic, key and partition only."""
    topic = _topic(spark, data_dir).select("topic", "partition", "offset", "key")
    return distinct_positions(topic, ["topic", "partition", "offset"])


# ---- offsets --------------------------------------------------------------------------------


def saved_offsets_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest saved position per table, topic and partition."""
    configure_session(spark)
    return saved.latest_saves(load(spark, data_dir, "offset_log"))


def offset_resume(
    spark: SparkSession, data_dir: str, table_name: str = "orders", topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Messages a restarted consumer of ``table_name`` reads from ``topic``."""
    return saved.offset_resume(_topic(spark, data_dir), load(spark, data_dir, "offset_log"), table_name, topic)


def resume_ingest_from_offsets(
    spark: SparkSession, data_dir: str, table_name: str = "orders", topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Table rows written when the ingest of ``table_name`` resumes from its saved positions."""
    from tidemark.streaming.ingest import read_table

    points = saved.resume_points(load(spark, data_dir, "offset_log"), table_name, topic)
    paths = _ingest_once(saved.seek(_topic_stream(spark, data_dir), points), topic, table_name)
    return read_table(spark, paths).select(*TABLE_COLUMNS)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of each saved position behind its partition's end."""
    return offsets.consumer_lag(load(spark, data_dir, "offset_log"), _topic(spark, data_dir))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved positions that moved backwards."""
    configure_session(spark)
    return offsets.offset_rewinds(load(spark, data_dir, "offset_log"))


# ---- the landed order table -----------------------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows in the order table."""
    return audit.row_count(_landed(spark, data_dir))


def preview_table(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The latest ``n`` rows and the total row count."""
    return audit.preview(_landed(spark, data_dir), n)


def table_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The table as it stood after the last commit at or before ``as_of``."""
    return audit.as_of(_landed(spark, data_dir), as_of).select(*LANDED_COLUMNS)


def table_changes_between(
    spark: SparkSession, data_dir: str, from_ts: str = DEFAULT_AS_OF, to_ts: str = DEFAULT_TO
) -> DataFrame:
    """Rows appended by commits in (from_ts, to_ts]."""
    return audit.changes_between(_landed(spark, data_dir), from_ts, to_ts).select(*LANDED_COLUMNS)


def offset_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset per partition implied by the table."""
    return saved.high_water(_landed(spark, data_dir))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit and partition: rows, offset range, commit rows and running total."""
    return audit.batch_audit(_landed(spark, data_dir))


def column_stats_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit and column: NULL count, min and max."""
    return audit.column_stats(_landed(spark, data_dir))


def dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table without rows rewritten by replayed commits."""
    return audit.dedupe_replays(_landed(spark, data_dir))


def replayed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that rewrote positions of earlier commits."""
    return audit.replayed_commits(_landed(spark, data_dir)).select(
        "snapshot_id", "committed_at", "commit_rows", "repeated_rows"
    )


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table with event_time as a UTC timestamp."""
    return audit.normalize_event_time(_landed(spark, data_dir))


def offset_gaps_in_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset runs per partition of the table."""
    return audit.offset_gaps(_landed(spark, data_dir))


def topic_table_reconcile(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Positions the topic's table should hold against those the landed table holds."""
    expected = table_rows(_topic(spark, data_dir), topic)
    return audit.reconcile(expected, _landed(spark, data_dir))


def table_columns() -> list[str]:
    return list(TABLE_COLUMNS)


# ---- streaming jobs, run to completion over what has landed ---------------------------------
#
# Each run reads the landed topic as a file stream from the earliest message, processes
# everything available (``availableNow``) and stops. Outputs and checkpoints go to a new
# folder below ``spark.checkpoint.dir``; the returned DataFrame reads them back.


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.sources.tables import table_path
    from tidemark.sources.topic import read_topic_stream
    from tidemark.streaming.files import stream_source_path

    configure_session(spark)
    return read_topic_stream(spark, stream_source_path(spark, table_path(data_dir, "order_topic")))


def _landings(spark: SparkSession, data_dir: str):
    """A topic that lands as three files: a stream of the first, then of two, then of all."""
    from tidemark.sources.topic import read_topic_stream

    configure_session(spark)
    for last in (1, 2, 3):
        yield read_topic_stream(spark, f"{data_dir}/order_landing_[1-{last}].parquet")


def _ingest_once(source: DataFrame, topic: str, table_name: str | None = None, paths=None):
    from tidemark.functions.naming import table_name_for_topic
    from tidemark.streaming.ingest import IngestPaths, start_ingest

    paths = paths or IngestPaths.under(work_dir(source.sparkSession, "ingest"))
    start_ingest(source, table_name or table_name_for_topic(topic), topic, paths, available_now=True).awaitTermination()
    return paths


def _forward(spark: SparkSession, sources, topic: str) -> str:
    """Publish the placed orders of some streams, one after another with the same checkpoint."""
    from tidemark.streaming.live import start_forward

    root = work_dir(spark, "placed-orders")
    for source in sources:
        start_forward(source, topic, root, available_now=True).awaitTermination()
    return f"{root}/topic"


def placed_orders_forward_stream(spark: SparkSession, data_dir: str, topic: str = "orders") -> DataFrame:
    """Placed orders of a topic that lands in parts, forwarded with a restart at each part and read back."""
    from tidemark.streaming.live import read_orders

    return read_orders(spark, _forward(spark, _landings(spark, data_dir), topic))


def ingest_offsets_roundtrip(spark: SparkSession, data_dir: str, topic: str = "orders") -> DataFrame:
    """Positions that an ingest saved, beside those that its table and quarantine hold, per partition.

    The topic lands in parts; the ingest stops after each and resumes with the next.
    """
    from tidemark.streaming.ingest import positions_held_and_saved

    paths = None
    for source in _landings(spark, data_dir):
        paths = _ingest_once(source, topic, paths=paths)
    return positions_held_and_saved(spark, paths)


def incremental_ingest(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The order table built by the streaming ingest job, with the micro-batch that wrote each row."""
    from tidemark.streaming.ingest import read_table

    paths = _ingest_once(_topic_stream(spark, data_dir), topic)
    return read_table(spark, paths).select(*TABLE_COLUMNS, "_batch_id")


def live_ingest_counters(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per micro-batch counters of the streaming ingest: rows read, written, rejected and running total."""
    from tidemark.streaming.ingest import read_counters

    return read_counters(spark, _ingest_once(_topic_stream(spark, data_dir), topic))


def _changelog_once(spark: SparkSession, updates: DataFrame, name: str) -> DataFrame:
    from tidemark.streaming.revenue import read_changelog, start_changelog

    root = work_dir(spark, name)
    query = start_changelog(updates, f"{root}/changelog", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_changelog(spark, f"{root}/changelog")


def _live_revenue(sources, topic: str | None) -> str:
    """Run the live revenue over some streams, one after another with the same state; returns its folder."""
    from tidemark.streaming.live_revenue import start_live_revenue

    root = None
    for source in sources:
        root = root or work_dir(source.sparkSession, "live-revenue")
        start_live_revenue(source, topic, root, available_now=True).awaitTermination()
    return root


def revenue_changelog(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue per product and minute under the zero-grace rule, one row whenever a total changed."""
    from tidemark.streaming.live_revenue import read_changes

    return read_changes(spark, _live_revenue([_topic_stream(spark, data_dir)], topic))


def live_revenue_messages(spark: SparkSession, data_dir: str, topic: str = "orders") -> DataFrame:
    """Final totals read back from the metrics topic of a live stream, which lands in parts and restarts at each."""
    from tidemark.streaming.live_revenue import latest_messages
    from tidemark.streaming.topic_writer import read_topic

    root = _live_revenue(_landings(spark, data_dir), topic)
    final = latest_messages(read_topic(spark, f"{root}/topic"))
    return final.filter("revenue_usd <> 0").select("product_id", "window_start", "revenue_usd")


def stream_windowed_revenue_watermark(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Final per-product minute revenue of the stream with a zero-second watermark."""
    from tidemark.streaming.revenue import decode_stream, final_values, watermark_revenue

    decoded = decode_stream(_topic_stream(spark, data_dir), topic)
    changelog = _changelog_once(spark, watermark_revenue(decoded), "revenue-watermark")
    return final_values(changelog, ["product_id", "window_start"]).select(
        "product_id", "window_start", "window_end", "revenue_usd", "orders"
    )


def stream_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the live stream, each source position once."""
    from tidemark.streaming.live import start_dedupe

    root = work_dir(spark, "stream-dedupe")
    start_dedupe(_topic_stream(spark, data_dir), root, available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/out").drop("_batch_id")


def placed_orders_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLACED messages per topic per minute, counted batch by batch from the stream."""
    from tidemark.streaming.live import read_placed_counts, start_placed_counts

    root = work_dir(spark, "placed-per-minute")
    start_placed_counts(_topic_stream(spark, data_dir), root, available_now=True).awaitTermination()
    return read_placed_counts(spark, root)


def repartition_topic(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, partitions: int = 12) -> DataFrame:
    """Every message of a topic moved to a new one with other partitions; equal keys stay together and in order."""
    from tidemark.operators.scan import offset_chunk
    from tidemark.streaming import topic_writer
    from tidemark.streaming.positions import CHUNK_SPAN

    source = {"partition": "source_partition", "offset": "source_offset"}
    messages = topic_scan(spark, data_dir, topic).withColumnsRenamed(source).drop("topic")
    chunk = F.struct("source_partition", offset_chunk(F.col("source_offset"), CHUNK_SPAN))
    path = f"{work_dir(spark, 'repartitioned')}/topic"
    topic_writer.publish(topic_writer.numbered(messages, partitions, list(source.values()), chunk), path, topic, 0)
    return spark.read.parquet(path).select(*source.values(), "partition", "offset", "key", "value", "timestamp")


# ---- table writes ---------------------------------------------------------------------------

COMPACT_TARGET_FILE_BYTES = 256 * 1024 * 1024


def append_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each commit of the landed table, in commit order, to a new table; one atomic commit each.

    The returned report (snapshot_id, batch_seq, rows_written, total_rows) is computed from the
    written table.
    """
    from tidemark.operators.scan import running_sum
    from tidemark.sources import parquet_table

    landed = _landed(spark, data_dir)
    order = audit.commit_report(landed).select("snapshot_id", F.col("batch_seq").alias(parquet_table.BATCH_COL))
    path = f"{work_dir(spark, 'append-commits')}/table"
    for _ in parquet_table.commit_batches(landed.join(order, on="snapshot_id"), path):
        pass

    written = parquet_table.read(spark, path)
    per_batch = written.groupBy(parquet_table.BATCH_COL, "snapshot_id").agg(F.count(F.lit(1)).alias("rows_written"))
    chunk = F.floor(F.col(parquet_table.BATCH_COL) / F.lit(1 << 16))
    report = running_sum(per_batch, [], [parquet_table.BATCH_COL], F.col("rows_written"), chunk, "total_rows")
    return report.select(
        "snapshot_id",
        F.col(parquet_table.BATCH_COL).cast("long").alias("batch_seq"),
        "rows_written",
        F.col("total_rows").cast("long"),
    )


def _order_table(spark: SparkSession, data_dir: str, path: str | None) -> VersionedTable:
    """The order table at ``path``, or a new one with the landed rows, which are left as they are."""
    if path:
        return VersionedTable(spark, path)
    table = VersionedTable(spark, f"{work_dir(spark, 'orders')}/table")
    table.rewrite(_landed(spark, data_dir).select(*LANDED_COLUMNS))
    return table


def compact_table(
    spark: SparkSession, data_dir: str, target_file_bytes: int = COMPACT_TARGET_FILE_BYTES, table: str | None = None
) -> DataFrame:
    """The order table rewritten into few large files as one new version. Rows keep their commits."""
    from tidemark.sources import parquet_table

    orders = _order_table(spark, data_dir, table)
    files = -(-parquet_table.total_bytes(spark, orders.folder()) // target_file_bytes)
    orders.rewrite(orders.read().coalesce(max(1, files)))
    return orders.read().select(*TABLE_COLUMNS)


def repair_missing_rows(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, table: str | None = None) -> DataFrame:
    """Append a row for every message of its topic that the order table lacks, as one commit; returns these rows."""
    orders = _order_table(spark, data_dir, table)
    missing = maintenance.missing_rows(_topic(spark, data_dir), orders.read(), topic)
    commit = {"snapshot_id": F.lit(uuid.uuid4().int >> 65), "committed_at": F.current_timestamp()}
    added = orders.append(missing.withColumns(commit))
    return (orders.read().limit(0) if added is None else added).select(*TABLE_COLUMNS)


def erase_customer(spark: SparkSession, data_dir: str, customer_id: str = "c-0000000042", table: str | None = None) -> DataFrame:
    """The order table without one customer's rows. Versions that hold them can't be read any more."""
    orders = _order_table(spark, data_dir, table)
    kept = maintenance.without_customer(orders.read(), customer_id)
    if not orders.read().filter(F.col("customer_id") == customer_id).isEmpty():
        orders.rewrite(kept, forget=True)
    return orders.read().select(*TABLE_COLUMNS)


def evolve_order_table(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, fields: tuple[str, ...] = ("channel", "note"), table: str | None = None
) -> DataFrame:
    """The order table with new payload fields as columns, filled from the messages its rows came from.

    Fields that the table has already stay as they are. Later batches may hold the new ones or not.
    """
    orders = _order_table(spark, data_dir, table)
    new = [name for name in fields if name not in orders.read().columns]
    if new:
        orders.rewrite(maintenance.with_payload_fields(orders.read(), _topic(spark, data_dir), topic, new))
    return orders.read()


def reprocess_commits(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, from_ts: str = DEFAULT_AS_OF, to_ts: str = "2026-05-06 00:00:00+00:00", table: str | None = None
) -> DataFrame:
    """The order table after the rows of a range of commits were read anew from their messages, with what became of each.

    Messages whose rows had to go are in the quarantine beside the table, with the reason.
    """
    orders = _order_table(spark, data_dir, table)
    columns = orders.read().columns
    judged = stored(maintenance.reprocessed(orders.read(), _topic(spark, data_dir), topic, from_ts, to_ts), "reprocessed")
    refused = judged.filter("outcome = 'rejected'").select("kafka_partition", "kafka_offset", "value", "reject_reason").distinct()
    version = orders.versions()[-1] + 1
    refused.write.mode("overwrite").parquet(f"{orders.path}-rejects/version={version}")
    kept = judged.filter("outcome <> 'rejected'")
    orders.rewrite(kept.select(columns))
    return kept.select(*TABLE_COLUMNS, "outcome")


def ingest_latency(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per commit of the order table: delay from each message's record time to the commit that wrote it."""
    messages = _topic(spark, data_dir).filter(F.col("topic") == F.lit(topic))
    return audit.ingest_latency(_landed(spark, data_dir), messages)


def order_status_times(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per order: first event time of each status and seconds from placement to delivery."""
    return order_state.status_times(_decoded(spark, data_dir, topic, ["record_time", "order_id", "status", "event_time"]))


def channel_revenue(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue and messages per sales channel (the payload's channel field), product and UTC day."""
    decoded = decoded_orders(_topic(spark, data_dir), topic, extra_fields=["channel"], columns=REVENUE)
    return revenue.per_channel_day(revenue.revenue_rows(decoded))


def products_bought_together(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, k: int = 10) -> DataFrame:
    """For each product, the k products that most of its customers also ordered."""
    return baskets.bought_together(baskets.purchases(_topic(spark, data_dir), topic), k)

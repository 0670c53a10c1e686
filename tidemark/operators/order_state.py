"""Per-order state from status messages: latest message per order, funnels, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.event_time import to_utc_timestamp, utc_sql
from tidemark.functions.time_buckets import MICROS_PER_HOUR, bucket_start, utc_day
from tidemark.operators.decode import DECODED_ALL_CTE, DECODED_ORDERS_CTE, ORDER_LANDINGS_CTE, table_event_time
from tidemark.operators.revenue import adds_revenue
from tidemark.operators.scan import max_before, running_sum

STATE_FIELDS = ["customer_id", "product_id", "quantity", "price", "status", "event_time", "record_time", "kafka_partition", "kafka_offset"]


def recency_key(prefix: str = ""):
    """Struct that orders messages of one order from oldest to newest.

    Greatest event time wins (NULL counts as earliest), then greater record time, then
    greater partition, then greater offset.
    """
    et = F.col(f"{prefix}event_time")
    return F.struct(
        et.isNotNull().alias("_has_event_time"),
        et.alias("_et"),
        F.col(f"{prefix}record_time").alias("_rt"),
        F.col(f"{prefix}kafka_partition").alias("_p"),
        F.col(f"{prefix}kafka_offset").alias("_o"),
    )


def with_table_event_time(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("event_time", table_event_time(F.col("event_time"), F.col("record_time")))


def latest_per_order(decoded: DataFrame, group_cols: list[str]) -> DataFrame:
    """Latest message per ``group_cols`` (which include order_id) and the group's message count.

    ``max(struct(recency, fields))`` is an ordinary aggregate, so an order with many
    messages is reduced map-side; no group is ever gathered in one place.
    """
    rows = with_table_event_time(decoded.filter(F.col("order_id").isNotNull()))
    latest = F.max(F.struct(recency_key().alias("_k"), *[F.col(c) for c in STATE_FIELDS]))
    agg = rows.groupBy(*group_cols).agg(latest.alias("_latest"), F.count(F.lit(1)).alias("messages"))
    return agg.select(*group_cols, *[F.col(f"_latest.{c}").alias(c) for c in STATE_FIELDS], "messages")


def status_funnel(decoded: DataFrame) -> DataFrame:
    """Orders per (topic, current status); the current status comes from the latest message."""
    latest = latest_per_order(decoded, ["topic", "order_id"])
    return latest.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("orders"))


def repeated_order_events(decoded: DataFrame) -> DataFrame:
    """(order_id, status) pairs sent at two or more positions, with the least position."""
    rows = decoded.filter(F.col("order_id").isNotNull())
    agg = rows.groupBy("order_id", "status").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min(F.struct("kafka_partition", "kafka_offset")).alias("_first"),
    )
    return agg.filter(F.col("positions") >= 2).select(
        "order_id",
        "status",
        "positions",
        F.col("_first.kafka_partition").alias("first_offset_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
    )


def cross_topic_orders(decoded: DataFrame) -> DataFrame:
    """(order_id, topic) rows for orders present in two or more topics.

    Messages are counted per (order_id, topic) with a partial aggregate (so a hot order id
    such as "" is combined map-side); the topics of one order are then counted over that
    small result, which holds at most one row per topic for each order.
    """
    rows = decoded.filter(F.col("order_id").isNotNull()).select("order_id", "topic")
    per_topic = rows.groupBy("order_id", "topic").agg(F.count(F.lit(1)).alias("messages"))
    topics = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    counted = per_topic.withColumn("topics", topics)
    return counted.filter(F.col("topics") >= 2).select("order_id", "topic", "messages", "topics")


STATUS_MILESTONES = ["PLACED", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]


def status_times(decoded: DataFrame) -> DataFrame:
    """Per order: the first event time of each status, and seconds from placement to delivery.

    Event times are those of the order table (zoned text in UTC, the record time when
    absent; unparseable ones are left out). Status text must match exactly. One aggregate
    keyed by order_id, combined map-side.
    """
    rows = with_table_event_time(decoded.filter(F.col("order_id").isNotNull()))
    firsts = [
        F.min(F.when(F.col("status") == F.lit(s), F.col("event_time"))).alias(f"{s.lower()}_at") for s in STATUS_MILESTONES
    ]
    agg = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("messages"), *firsts)
    seconds = (F.unix_micros("delivered_at") - F.unix_micros("placed_at")) / F.lit(1e6)
    return agg.select(
        "order_id", "messages", *[f"{s.lower()}_at" for s in STATUS_MILESTONES], seconds.alias("placed_to_delivered_seconds")
    )


STATES = ["customer_id", "product_id", "quantity", "price", "status"]


def state_periods(events: DataFrame) -> DataFrame:
    """The states of each order in turn, with the period in which each was valid.

    An order's messages are taken by record time, partition and offset. One that differs from the
    message before it starts a new version, also if that state has been there earlier.
    """
    order, hour = ["record_time", "kafka_partition", "kafka_offset"], bucket_start(F.col("record_time"), MICROS_PER_HOUR)
    here = F.struct(*order, F.struct(*STATES).alias("state"))
    before = max_before(events, ["order_id"], order, here, hour, "_before")
    starts = F.when(F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.struct(*STATES)), 1).otherwise(0)
    numbered = running_sum(before.withColumn("_starts", starts).drop("_before"), ["order_id"], order, F.col("_starts"), hour, "version").drop("_starts")
    periods = numbered.groupBy("order_id", "version", *STATES).agg(F.min("record_time").alias("valid_from"), F.count("*").alias("messages"))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("version"))
    return periods.select("order_id", F.col("version").cast("long").alias("version"), *STATES, "valid_from", following.alias("valid_to"), "messages")


def net_revenue(decoded: DataFrame) -> DataFrame:
    """Revenue per product and UTC day of each order's first message, every order once; cancelled ones apart.

    Product, price and status are those of the order's latest message. Orders without a product or a
    positive price are left out.
    """
    rows = with_table_event_time(decoded.filter(F.col("order_id").isNotNull()))
    latest = F.max(F.struct(recency_key().alias("_k"), "product_id", "price", "status")).alias("latest")
    orders = rows.groupBy("order_id").agg(latest, F.min("record_time").alias("first")).select("latest.*", utc_day(F.col("first")).alias("day"))
    earning = orders.filter(adds_revenue(F.col("price"), F.col("product_id")))
    cancelled = F.coalesce(F.col("status") == "CANCELLED", F.lit(False))
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("price"))), F.lit(0.0))
    return earning.groupBy("product_id", "day").agg(
        F.count_if(~cancelled).alias("orders"),
        total(~cancelled).alias("net_revenue_usd"),
        F.count_if(cancelled).alias("cancelled_orders"),
        total(cancelled).alias("cancelled_usd"),
    )


EVENT_FIELDS = ["order_id", *STATES, "event_time"]


def merged_events(decoded: DataFrame) -> DataFrame:
    """Each event once, however often and on whatever topic it was sent, with its first copy's position.

    Messages with the same order fields are copies; event times compare as instants.
    """
    rows = decoded.filter(F.col("order_id").isNotNull()).withColumn("event_time", to_utc_timestamp(F.col("event_time")))
    first = F.min(F.struct("record_time", "topic", "kafka_partition", "kafka_offset")).alias("first")
    events = rows.groupBy(*EVENT_FIELDS).agg(first, F.count("*").alias("copies"))
    return events.select(*EVENT_FIELDS, "first.topic", "first.kafka_partition", "first.kafka_offset", "copies")


# DuckDB SQL restating the order-state jobs over the landed topic, used to test them.
def _latest_sql(decoded_cte: str, group: str) -> str:
    return (
        "WITH " + decoded_cte + ", timed AS (SELECT *, CASE WHEN event_time IS NULL THEN record_time ELSE "
        + utc_sql("event_time") + " END AS et FROM decoded WHERE order_id IS NOT NULL),"
        " ranked AS (SELECT *, row_number() OVER (PARTITION BY " + group + " ORDER BY et DESC NULLS LAST,"
        " record_time DESC, kafka_partition DESC, kafka_offset DESC) AS rn,"
        " count(*) OVER (PARTITION BY " + group + ") AS messages FROM timed)\n"
    )


ORDER_STATE_UPSERT_SQL = _latest_sql(DECODED_ORDERS_CTE, "order_id") + (
    "SELECT order_id, customer_id, product_id, quantity, price, status, et AS event_time, record_time,"
    " kafka_partition, kafka_offset, messages FROM ranked WHERE rn = 1"
)

STATUS_FUNNEL_SQL = _latest_sql(DECODED_ALL_CTE, "topic, order_id") + (
    "SELECT topic, status, count(*) AS orders FROM ranked WHERE rn = 1 GROUP BY topic, status"
)

REPEATED_ORDER_EVENTS_SQL = (
    "WITH " + DECODED_ORDERS_CTE + "\n"
    "SELECT order_id, status, count(*) AS positions,"
    " arg_min(kafka_partition, (kafka_partition, kafka_offset)) AS first_offset_partition,"
    " arg_min(kafka_offset, (kafka_partition, kafka_offset)) AS first_offset"
    " FROM decoded WHERE order_id IS NOT NULL GROUP BY order_id, status HAVING count(*) >= 2"
)

CROSS_TOPIC_DUPLICATE_ORDERS_SQL = (
    "WITH " + DECODED_ALL_CTE + ", per_topic AS (SELECT order_id, topic, count(*) AS messages FROM decoded"
    " WHERE order_id IS NOT NULL GROUP BY order_id, topic), counted AS (SELECT *, count(*) OVER"
    " (PARTITION BY order_id) AS topics FROM per_topic)\n"
    "SELECT order_id, topic, messages, topics FROM counted WHERE topics >= 2"
)

ORDER_STATUS_TIMES_SQL = (
    "WITH " + DECODED_ORDERS_CTE + ", timed AS (SELECT *, CASE WHEN event_time IS NULL THEN record_time ELSE "
    + utc_sql("event_time") + " END AS et FROM decoded WHERE order_id IS NOT NULL), firsts AS ("
    " SELECT order_id, count(*) AS messages,"
    " min(et) FILTER (WHERE status = 'PLACED') AS placed_at,"
    " min(et) FILTER (WHERE status = 'CONFIRMED') AS confirmed_at,"
    " min(et) FILTER (WHERE status = 'SHIPPED') AS shipped_at,"
    " min(et) FILTER (WHERE status = 'DELIVERED') AS delivered_at,"
    " min(et) FILTER (WHERE status = 'CANCELLED') AS cancelled_at FROM timed GROUP BY order_id)\n"
    "SELECT *, (epoch_us(delivered_at) - epoch_us(placed_at)) / 1e6 AS placed_to_delivered_seconds FROM firsts"
)

ORDER_HISTORY_SQL = (
    "WITH " + ORDER_LANDINGS_CTE + ", " + DECODED_ALL_CTE + ", events AS (SELECT *, (customer_id, product_id, quantity, price, status) AS state"
    " FROM decoded WHERE order_id IS NOT NULL), compared AS (SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS starts"
    " FROM events WINDOW w AS (PARTITION BY order_id ORDER BY record_time, kafka_partition, kafka_offset)), numbered AS ("
    " SELECT *, sum(starts::int) OVER (PARTITION BY order_id ORDER BY record_time, kafka_partition, kafka_offset) AS version FROM compared),"
    " periods AS (SELECT order_id, version, customer_id, product_id, quantity, price, status, min(record_time) AS valid_from, count(*) AS messages"
    " FROM numbered GROUP BY ALL)\n"
    "SELECT order_id, CAST(version AS BIGINT) AS version, customer_id, product_id, quantity, price, status, valid_from,"
    " lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to, messages FROM periods"
)

NET_REVENUE_DAILY_SQL = _latest_sql(DECODED_ORDERS_CTE, "order_id").rstrip() + (
    ", orders AS (SELECT order_id, any_value(product_id) FILTER (WHERE rn = 1) AS product_id, any_value(price) FILTER (WHERE rn = 1) AS price,"
    " any_value(status) FILTER (WHERE rn = 1) AS status, CAST(min(record_time) AT TIME ZONE 'UTC' AS DATE) AS day FROM ranked GROUP BY order_id),"
    " marked AS (SELECT *, coalesce(status = 'CANCELLED', false) AS cancelled FROM orders WHERE product_id IS NOT NULL AND price > 0 AND NOT isnan(price))\n"
    "SELECT product_id, day, count(*) FILTER (WHERE NOT cancelled) AS orders, coalesce(sum(price) FILTER (WHERE NOT cancelled), 0) AS net_revenue_usd,"
    " count(*) FILTER (WHERE cancelled) AS cancelled_orders, coalesce(sum(price) FILTER (WHERE cancelled), 0) AS cancelled_usd"
    " FROM marked GROUP BY product_id, day"
)

MERGE_ORDER_TOPICS_SQL = (
    "WITH " + DECODED_ALL_CTE + ", events AS (SELECT * REPLACE (" + utc_sql("event_time") + " AS event_time) FROM decoded WHERE order_id IS NOT NULL),"
    " firsts AS (SELECT order_id, customer_id, product_id, quantity, price, status, event_time,"
    " min((record_time, topic, kafka_partition, kafka_offset)) AS first, count(*) AS copies FROM events GROUP BY ALL)\n"
    "SELECT order_id, customer_id, product_id, quantity, price, status, event_time, first[2] AS topic, first[3] AS kafka_partition,"
    " first[4] AS kafka_offset, copies FROM firsts"
)

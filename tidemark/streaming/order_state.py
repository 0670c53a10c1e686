"""Order tables kept from the stream: the current state of every order, and all states it has had."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.order_state import STATE_FIELDS, latest_per_order, recency_key, state_periods
from tidemark.streaming.keyed_state import KeyedState
from tidemark.streaming.positions import start_once
from tidemark.streaming.revenue import decode_stream

STATE = (
    "order_id string, customer_id string, product_id string, quantity int, price double, status string,"
    " event_time timestamp, record_time timestamp, kafka_partition int, kafka_offset bigint, messages bigint"
)
EVENTS = (
    "order_id string, customer_id string, product_id string, quantity int, price double, status string,"
    " record_time timestamp, kafka_partition int, kafka_offset bigint"
)


def _later(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Of every order the later state, whichever side has it, and the messages of both."""
    latest = F.max(F.struct(recency_key().alias("_k"), *STATE_FIELDS)).alias("_latest")
    merged = current.unionByName(changes).groupBy("order_id").agg(latest, F.sum("messages").alias("messages"))
    return merged.select("order_id", *[F.col(f"_latest.{c}").alias(c) for c in STATE_FIELDS], "messages")


def order_states(root: str) -> KeyedState:
    return KeyedState(f"{root}/state", STATE, "order_id")


def start_order_state(source: DataFrame, topic: str, root: str, available_now: bool = False):
    """Merge each batch into the state table below ``root``: one row per order, from its latest message."""

    def merge(rows: DataFrame, batch_id: int) -> None:
        changes = latest_per_order(decode_stream(rows, topic), ["order_id"])
        order_states(root).merge(changes, batch_id, _later)

    return start_once(source, root, merge, available_now=available_now)


def order_events(root: str) -> KeyedState:
    """The messages behind the history, which late ones may split anew."""
    return KeyedState(f"{root}/events", EVENTS, "order_id")


def order_periods(root: str) -> KeyedState:
    return KeyedState(f"{root}/history", PERIODS, "order_id")


PERIODS = (
    "order_id string, version bigint, customer_id string, product_id string, quantity int, price double, status string,"
    " valid_from timestamp, valid_to timestamp, messages bigint"
)


def start_order_history(source: DataFrame, topic: str, root: str, available_now: bool = False):
    """Merge each batch into the history table below ``root``: one row per state of an order and period."""

    def merge(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        columns = [part.split()[0] for part in EVENTS.split(", ")]
        changes = decode_stream(rows, topic).filter(F.col("order_id").isNotNull()).select(columns)
        events = order_events(root)
        events.merge(changes, batch_id, lambda current, new: current.unionByName(new))
        # All events of the orders in this batch, from which their periods follow anew.
        orders = spark.read.schema(changes.schema).parquet(f"{events.path}/changes/_batch_id={batch_id}").select("order_id").distinct()
        periods = state_periods(events.read(spark).join(orders, "order_id", "left_semi"))

        def replace(current: DataFrame, new: DataFrame) -> DataFrame:
            return current.join(new.select("order_id").distinct(), "order_id", "left_anti").unionByName(new)

        order_periods(root).merge(periods, batch_id, replace)

    return start_once(source, root, merge, available_now=available_now)

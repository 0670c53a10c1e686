"""Saved consumer positions: latest save per partition, and seeking a topic to them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ENVELOPE
from tidemark.sources.topic import distinct_positions, of_topic

SAVE_KEY = ["table_name", "topic", "partition"]


def latest_saves(offset_log: DataFrame) -> DataFrame:
    """Latest save per (table_name, topic, partition) and the number of distinct saves.

    Latest = greatest committed_at, ties broken by greater next_offset; exact repeated rows
    count once. One aggregate with a struct max, so map-side combining applies.
    """
    saves = offset_log.select(*SAVE_KEY, "next_offset", "committed_at").dropDuplicates()
    latest = F.max(F.struct("committed_at", "next_offset"))
    return saves.groupBy(*SAVE_KEY).agg(latest.alias("_l"), F.count(F.lit(1)).alias("saves")).select(
        *SAVE_KEY,
        F.col("_l.next_offset").alias("next_offset"),
        F.col("_l.committed_at").alias("committed_at"),
        "saves",
    )


def resume_points(offset_log: DataFrame, table_name: str, topic: str) -> DataFrame:
    """``partition, next_offset`` to resume ``table_name`` from on ``topic``: one row per saved partition."""
    saved = offset_log.filter((F.col("table_name") == table_name) & (F.col("topic") == topic))
    return latest_saves(saved).select("partition", "next_offset")


def seek(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Messages at or after their partition's resume point; unsaved partitions start at the beginning.

    ``points`` holds one row per partition of one topic, so the planner sees a small side to broadcast;
    the big side is filtered without a shuffle.
    """
    joined = messages.join(points, on="partition", how="left")
    kept = joined.filter(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    return kept.drop("next_offset")


def offset_resume(messages: DataFrame, offset_log: DataFrame, table_name: str, topic: str) -> DataFrame:
    """Distinct messages a restarted consumer of ``table_name`` reads from ``topic``."""
    topic_messages = of_topic(messages, topic)
    resumed = seek(topic_messages, resume_points(offset_log, table_name, topic)).select(*ENVELOPE.fieldNames())
    return distinct_positions(resumed, ["partition", "offset"])


def starting_offsets_json(points: DataFrame, topic: str) -> str:
    """Kafka source ``startingOffsets`` JSON for resume points (one small row per partition)."""
    rows = points.collect()
    return json.dumps({topic: {str(r["partition"]): int(r["next_offset"]) for r in rows}})


def high_water(table: DataFrame) -> DataFrame:
    """Next offset per partition implied by a table: highest written offset plus one, and row count."""
    return table.groupBy("kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("rows")
    )


# DuckDB SQL stating the same results over the landed tables, used to test the jobs above.

SAVED_OFFSETS_LATEST_SQL = """
WITH saves AS (SELECT DISTINCT table_name, topic, partition, next_offset, committed_at FROM offset_log)
SELECT table_name, topic, partition, next_offset, committed_at, saves FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, topic, partition
                               ORDER BY committed_at DESC, next_offset DESC) AS rn,
         count(*) OVER (PARTITION BY table_name, topic, partition) AS saves
  FROM saves
) WHERE rn = 1
"""

OFFSET_RESUME_SQL = """
WITH saves AS (SELECT DISTINCT partition, next_offset, committed_at FROM offset_log
               WHERE table_name = 'orders' AND topic = 'order-events'),
points AS (
  SELECT partition, next_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY partition ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM saves) WHERE rn = 1
),
msgs AS (SELECT DISTINCT key, value, topic, partition, "offset", "timestamp" FROM order_topic
         WHERE topic = 'order-events')
SELECT m.key, m.value, m.topic, m.partition, m."offset", m."timestamp"
FROM msgs m LEFT JOIN points p USING (partition)
WHERE p.next_offset IS NULL OR m."offset" >= p.next_offset
"""

def _materialize_sql() -> str:
    from tidemark.operators.decode import MATERIALIZE_ORDERS_SQL

    return MATERIALIZE_ORDERS_SQL


RESUME_INGEST_FROM_OFFSETS_SQL = (
    "WITH saves AS (SELECT DISTINCT partition, next_offset, committed_at FROM offset_log"
    " WHERE table_name = 'orders' AND topic = 'order-events'),"
    " points AS (SELECT partition, next_offset FROM (SELECT *, row_number() OVER (PARTITION BY partition"
    " ORDER BY committed_at DESC, next_offset DESC) AS rn FROM saves) WHERE rn = 1),"
    " rows AS (" + _materialize_sql() + ")\n"
    "SELECT r.* FROM rows r LEFT JOIN points p ON r.kafka_partition = p.partition"
    " WHERE p.next_offset IS NULL OR r.kafka_offset >= p.next_offset"
)

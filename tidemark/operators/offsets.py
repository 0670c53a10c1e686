"""Consumer-position reports: lag behind the end of each partition, and positions that moved back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time_buckets import MICROS_PER_HOUR, bucket_start
from tidemark.operators.scan import max_before
from tidemark.sources.offsets import SAVE_KEY, latest_saves


def partition_ends(messages: DataFrame) -> DataFrame:
    """End offset (greatest offset + 1) per (topic, partition)."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Latest save per (table, topic, partition), the partition's end offset and the lag behind it."""
    latest = latest_saves(offset_log)
    # Ends has one row per topic partition; AQE broadcasts it when it is small at runtime.
    joined = latest.join(partition_ends(messages), on=["topic", "partition"], how="left")
    return joined.select(
        *SAVE_KEY,
        "next_offset",
        "committed_at",
        "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("lag"),
    )


def offset_rewinds(offset_log: DataFrame) -> DataFrame:
    """Saves whose next_offset is below that of the save just before (order: committed_at, next_offset).

    "The save just before" is the greatest earlier (committed_at, next_offset), found with a
    chunked running max so a long save history is not sorted in one task.
    """
    saves = offset_log.select(*SAVE_KEY, "next_offset", "committed_at").dropDuplicates()
    with_prev = max_before(
        saves,
        SAVE_KEY,
        ["committed_at", "next_offset"],
        F.struct("committed_at", "next_offset"),
        bucket_start(F.col("committed_at"), MICROS_PER_HOUR),
        "_prev",
    )
    prev = F.col("_prev.next_offset")
    rewound = with_prev.filter(F.col("next_offset") < prev)
    return rewound.select(
        *SAVE_KEY,
        "committed_at",
        prev.alias("previous_next_offset"),
        "next_offset",
        (prev - F.col("next_offset")).alias("rewound"),
    )


# DuckDB SQL stating the same results over the landed tables, used to test the jobs above.

CONSUMER_LAG_SQL = """
WITH saves AS (SELECT DISTINCT table_name, topic, partition, next_offset, committed_at FROM offset_log),
latest AS (
  SELECT table_name, topic, partition, next_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, topic, partition
                                 ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM saves) WHERE rn = 1
),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM order_topic GROUP BY topic, partition)
SELECT l.table_name, l.topic, l.partition, l.next_offset, l.committed_at, e.end_offset,
       e.end_offset - l.next_offset AS lag
FROM latest l LEFT JOIN ends e USING (topic, partition)
"""

OFFSET_REWINDS_SQL = """
WITH saves AS (SELECT DISTINCT table_name, topic, partition, next_offset, committed_at FROM offset_log),
prev AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY table_name, topic, partition
                                   ORDER BY committed_at, next_offset) AS previous_next_offset
  FROM saves
)
SELECT table_name, topic, partition, committed_at, previous_next_offset, next_offset,
       previous_next_offset - next_offset AS rewound
FROM prev WHERE next_offset < previous_next_offset
"""

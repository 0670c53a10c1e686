"""Zero-grace lateness of the revenue stream, evaluated as a batch job.

Each topic partition carries a clock: the greatest record time among earlier kept
messages of that partition, in offset order. A kept message is late when its minute
window ends at or before the clock; late messages add nothing. The clock is a running max
computed with :func:`tidemark.operators.scan.max_before`, chunked by offset so a large
partition is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time_buckets import MICROS_PER_HOUR, MICROS_PER_MINUTE, bucket_start
from tidemark.operators.revenue import REVENUE_ROWS_CTE, revenue_rows, window_end
from tidemark.operators.scan import max_before, offset_chunk

# Offsets per chunk of the running clock; bounds the rows one window task sorts.
CLOCK_CHUNK_SPAN = 1 << 20


def with_clock(decoded: DataFrame, chunk_span: int = CLOCK_CHUNK_SPAN) -> DataFrame:
    """Revenue rows of one topic with window_start, window_end, clock_time and ``late``."""
    # The clock reads these rows twice. For the maxima of chunks, copies don't matter, so the planner
    # leaves their removal out there: that pass decodes again but shuffles only the maxima.
    rows = revenue_rows(decoded).select(
        "kafka_partition",
        "kafka_offset",
        "product_id",
        "record_time",
        "price",
        bucket_start(F.col("record_time"), MICROS_PER_MINUTE).alias("window_start"),
    )
    clocked = max_before(
        rows,
        ["kafka_partition"],
        ["kafka_offset"],
        F.col("record_time"),
        offset_chunk(F.col("kafka_offset"), chunk_span),
        "clock_time",
    )
    end = window_end(F.col("window_start"))
    late = F.coalesce(end <= F.col("clock_time"), F.lit(False))
    return clocked.withColumn("window_end", end).withColumn("late", late)


def on_time_revenue(clocked: DataFrame) -> DataFrame:
    """Final per-product minute revenue of messages that were not late."""
    kept = clocked.filter(~F.col("late"))
    return kept.groupBy("product_id", "window_start", "window_end").agg(
        F.sum("price").alias("revenue_usd"), F.count(F.lit(1)).alias("orders")
    ).select("product_id", "window_start", "window_end", "revenue_usd", "orders")


def late_rows(clocked: DataFrame) -> DataFrame:
    """The messages the zero-grace rule drops."""
    return clocked.filter(F.col("late")).select(
        "kafka_partition", "kafka_offset", "product_id", "record_time", "window_start", "clock_time", "price"
    )


def late_revenue_by_hour(clocked: DataFrame) -> DataFrame:
    """Late messages and their revenue per product and hour of record time."""
    late = late_rows(clocked).select(
        "product_id", bucket_start(F.col("record_time"), MICROS_PER_HOUR).alias("hour_start"), "price"
    )
    return late.groupBy("product_id", "hour_start").agg(
        F.count(F.lit(1)).alias("late_messages"), F.sum("price").alias("late_revenue_usd")
    )


# DuckDB SQL restating the zero-grace rule over the landed topic, used to test the jobs above.
ZERO_GRACE_CTE = (
    REVENUE_ROWS_CTE + ", clocked AS (SELECT *, max(record_time) OVER (PARTITION BY kafka_partition"
    " ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_time FROM revenue),"
    " flagged AS (SELECT *, coalesce(window_start + INTERVAL 1 MINUTE <= clock_time, false) AS late FROM clocked)"
)

PRODUCT_REVENUE_STREAM_SQL = (
    "WITH " + ZERO_GRACE_CTE + "\n"
    "SELECT product_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,"
    " sum(price) AS revenue_usd, count(*) AS orders FROM flagged WHERE NOT late GROUP BY product_id, window_start"
)

LATE_ROWS_SQL = (
    "WITH " + ZERO_GRACE_CTE + "\n"
    "SELECT kafka_partition, kafka_offset, product_id, record_time, window_start, clock_time, price"
    " FROM flagged WHERE late"
)

LATE_REVENUE_IMPACT_SQL = (
    "WITH " + ZERO_GRACE_CTE + "\n"
    "SELECT product_id, hour_start, count(*) AS late_messages, sum(price) AS late_revenue_usd"
    " FROM flagged WHERE late GROUP BY product_id, hour_start"
)

"""Reads and audits of a landed order table (one row per written row, with its commit).

Commits are ordered by (committed_at, snapshot_id). Running totals over commits use the
chunked running sum of :mod:`tidemark.operators.scan`, chunked by commit hour, so the
commit sequence is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.event_time import to_utc_timestamp
from tidemark.functions.time_buckets import MICROS_PER_HOUR, bucket_start
from tidemark.operators.decode import MATERIALIZE_ORDERS_SQL
from tidemark.operators.scan import max_before, offset_chunk, running_sum
from tidemark.schemas import LANDED_COLUMNS, TABLE_COLUMNS

POSITION = ["kafka_partition", "kafka_offset"]
COMMIT_ORDER = ["committed_at", "snapshot_id"]
OFFSET_CHUNK_SPAN = 1 << 20


def commit_chunk():
    return bucket_start(F.col("committed_at"), MICROS_PER_HOUR)


def row_count(table: DataFrame) -> DataFrame:
    """Total rows, repeats included; 0 for an empty table."""
    return table.agg(F.count(F.lit(1)).alias("total_rows"))


def preview(table: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the greatest kafka_offset (ties: smaller partition), each with the table's row count.

    ``orderBy().limit()`` plans as a distributed top-n (TakeOrderedAndProject).
    """
    top = table.orderBy(F.col("kafka_offset").desc(), F.col("kafka_partition").asc()).limit(n)
    # The count is a scalar subquery: one value attached to each of the n rows.
    return top.select(*LANDED_COLUMNS, row_count(table).scalar().alias("total_rows"))


def as_of(table: DataFrame, ts) -> DataFrame:
    """Rows of commits at or before ``ts``."""
    return table.filter(F.col("committed_at") <= F.lit(ts).cast("timestamp"))


def changes_between(table: DataFrame, from_ts, to_ts) -> DataFrame:
    """Rows of commits after ``from_ts`` and at or before ``to_ts``."""
    c = F.col("committed_at")
    return table.filter((c > F.lit(from_ts).cast("timestamp")) & (c <= F.lit(to_ts).cast("timestamp")))


def commits(table: DataFrame) -> DataFrame:
    """One row per commit: snapshot_id, committed_at, commit_rows, total_rows (running, inclusive)."""
    per_commit = table.groupBy("snapshot_id", "committed_at").agg(F.count(F.lit(1)).alias("commit_rows"))
    return running_sum(per_commit, [], COMMIT_ORDER, F.col("commit_rows"), commit_chunk(), "total_rows")


def batch_audit(table: DataFrame) -> DataFrame:
    """Per (commit, partition): rows and offset range, plus the commit's rows and the running total."""
    per_part = table.groupBy("snapshot_id", "kafka_partition").agg(
        F.count(F.lit(1)).alias("partition_rows"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )
    return per_part.join(commits(table), on="snapshot_id").select(
        "snapshot_id",
        "kafka_partition",
        "committed_at",
        "partition_rows",
        "min_offset",
        "max_offset",
        "commit_rows",
        "total_rows",
    )


NUMERIC_COLUMNS = ["quantity", "price", "kafka_offset", "kafka_partition"]


def column_stats(table: DataFrame) -> DataFrame:
    """Per (commit, column): NULL count, and min/max as doubles for numeric columns (NaN ignored)."""
    aggs = []
    for name in TABLE_COLUMNS:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
        if name in NUMERIC_COLUMNS:
            d = c.cast("double")
            usable = F.when(~F.isnan(d), d)
            aggs.append(F.min(usable).alias(f"{name}__min"))
            aggs.append(F.max(usable).alias(f"{name}__max"))
    wide = table.groupBy("snapshot_id").agg(*aggs)
    per_column = []
    for name in TABLE_COLUMNS:
        numeric = name in NUMERIC_COLUMNS
        per_column.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__nulls").alias("null_count"),
                (F.col(f"{name}__min") if numeric else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"{name}__max") if numeric else F.lit(None).cast("double")).alias("max_value"),
            )
        )
    long = wide.select("snapshot_id", F.explode(F.array(*per_column)).alias("_s"))
    return long.select("snapshot_id", "_s.column_name", "_s.null_count", "_s.min_value", "_s.max_value")


def dedupe_replays(table: DataFrame) -> DataFrame:
    """One row per position: the row of the earliest commit holding it, unchanged. Idempotent.

    Should one commit hold a position twice, the least row in column order is kept, so the
    result does not depend on file order.
    """
    first = F.min(F.struct(*COMMIT_ORDER, *[F.col(c) for c in LANDED_COLUMNS if c not in COMMIT_ORDER]))
    agg = table.groupBy(*POSITION).agg(first.alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in LANDED_COLUMNS])


def replayed_commits(table: DataFrame) -> DataFrame:
    """Commits holding at least one position already written by an earlier commit.

    Aggregates only, so a position written by many commits never gathers in one task:
    rows per (position, commit) collapse map-side; each position then keeps its earliest
    commit with that commit's row count; a commit's repeated rows are its rows minus the
    rows of positions it wrote first.
    """
    commit = F.struct(*COMMIT_ORDER)
    per_position_commit = table.groupBy(*POSITION, "snapshot_id", "committed_at").agg(F.count(F.lit(1)).alias("_n"))
    first = per_position_commit.groupBy(*POSITION).agg(F.min(F.struct(commit.alias("_c"), F.col("_n"))).alias("_f"))
    first_rows = first.groupBy(F.col("_f._c.snapshot_id").alias("snapshot_id")).agg(F.sum("_f._n").alias("_first_rows"))
    per_commit = table.groupBy("snapshot_id", "committed_at").agg(F.count(F.lit(1)).alias("commit_rows"))
    joined = per_commit.join(first_rows, on="snapshot_id", how="left")
    repeated = F.col("commit_rows") - F.coalesce(F.col("_first_rows"), F.lit(0))
    return joined.select("snapshot_id", "committed_at", "commit_rows", repeated.alias("repeated_rows")).filter(
        F.col("repeated_rows") > 0
    )


def normalize_event_time(table: DataFrame) -> DataFrame:
    """The table with event_time converted from text to a UTC timestamp (NULL when not zoned ISO-8601)."""
    return table.withColumn("event_time", to_utc_timestamp(F.col("event_time"))).select(*LANDED_COLUMNS)


def offset_gaps(table: DataFrame, chunk_span: int = OFFSET_CHUNK_SPAN) -> DataFrame:
    """Maximal runs of offsets missing between each partition's least and greatest written offset."""
    positions = table.select(*POSITION)
    with_prev = max_before(
        positions.distinct(),
        ["kafka_partition"],
        ["kafka_offset"],
        F.col("kafka_offset"),
        offset_chunk(F.col("kafka_offset"), chunk_span),
        "_prev",
        chunk_source=positions,
    )
    gaps = with_prev.filter(F.col("kafka_offset") - F.col("_prev") > 1)
    return gaps.select(
        "kafka_partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("kafka_offset") - 1).alias("gap_end"),
        (F.col("kafka_offset") - F.col("_prev") - 1).alias("missing"),
    )


def reconcile(topic_positions: DataFrame, table: DataFrame) -> DataFrame:
    """Per partition: positions in both, only in the topic's table rows, only in the table."""
    a = topic_positions.select(*POSITION).distinct().withColumn("_a", F.lit(True))
    b = table.select(*POSITION).distinct().withColumn("_b", F.lit(True))
    both = a.join(b, on=POSITION, how="full_outer")
    return both.groupBy("kafka_partition").agg(
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("in_both"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("topic_only"),
        F.count_if(F.col("_a").isNull() & F.col("_b").isNotNull()).alias("table_only"),
    )


def commit_report(table: DataFrame) -> DataFrame:
    """Append order of the table's commits: snapshot_id, batch_seq, rows_written, total_rows."""
    c = commits(table).withColumn("_one", F.lit(1))
    seq = running_sum(c, [], COMMIT_ORDER, F.col("_one"), commit_chunk(), "batch_seq")
    return seq.select(
        "snapshot_id",
        F.col("batch_seq").cast("long"),
        F.col("commit_rows").alias("rows_written"),
        F.col("total_rows").cast("long"),
        "committed_at",
    )


# DuckDB SQL stating the same results over the landed tables, used to test the jobs above.

ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM landed_orders"

TABLE_AS_OF_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, status, event_time,
       kafka_offset, kafka_partition, snapshot_id, committed_at
FROM landed_orders
WHERE committed_at <= TIMESTAMPTZ '2026-05-05 00:00:00+00'
"""

TABLE_CHANGES_BETWEEN_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, status, event_time,
       kafka_offset, kafka_partition, snapshot_id, committed_at
FROM landed_orders
WHERE committed_at > TIMESTAMPTZ '2026-05-05 00:00:00+00'
  AND committed_at <= TIMESTAMPTZ '2026-05-05 06:00:00+00'
"""

OFFSET_HIGH_WATER_SQL = """
SELECT kafka_partition, max(kafka_offset) + 1 AS next_offset, count(*) AS rows
FROM landed_orders GROUP BY kafka_partition
"""

BATCH_AUDIT_SQL = """
WITH per_commit AS (
  SELECT snapshot_id, committed_at, count(*) AS commit_rows
  FROM landed_orders GROUP BY snapshot_id, committed_at
), running AS (
  SELECT snapshot_id, commit_rows,
         sum(commit_rows) OVER (ORDER BY committed_at, snapshot_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_rows
  FROM per_commit
), per_partition AS (
  SELECT snapshot_id, kafka_partition, min(committed_at) AS committed_at, count(*) AS partition_rows,
         min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
  FROM landed_orders GROUP BY snapshot_id, kafka_partition
)
SELECT p.snapshot_id, p.kafka_partition, p.committed_at, p.partition_rows, p.min_offset, p.max_offset,
       r.commit_rows, CAST(r.total_rows AS BIGINT) AS total_rows
FROM per_partition p JOIN running r USING (snapshot_id)
"""

COLUMN_STATS_PER_COMMIT_SQL = """
SELECT snapshot_id, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), NULL, NULL FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'product_id', count(*) FILTER (WHERE product_id IS NULL), NULL, NULL FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'status', count(*) FILTER (WHERE status IS NULL), NULL, NULL FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'event_time', count(*) FILTER (WHERE event_time IS NULL), NULL, NULL FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'quantity', count(*) FILTER (WHERE quantity IS NULL),
       min(CAST(quantity AS DOUBLE)), max(CAST(quantity AS DOUBLE)) FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'price', count(*) FILTER (WHERE price IS NULL),
       min(CASE WHEN CAST(price AS VARCHAR) NOT LIKE '%nan%' THEN price END),
       max(CASE WHEN CAST(price AS VARCHAR) NOT LIKE '%nan%' THEN price END)
FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'kafka_offset', count(*) FILTER (WHERE kafka_offset IS NULL),
       min(CAST(kafka_offset AS DOUBLE)), max(CAST(kafka_offset AS DOUBLE)) FROM landed_orders GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'kafka_partition', count(*) FILTER (WHERE kafka_partition IS NULL),
       min(CAST(kafka_partition AS DOUBLE)), max(CAST(kafka_partition AS DOUBLE)) FROM landed_orders GROUP BY snapshot_id
"""

DEDUPE_REPLAYS_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, status, event_time,
       kafka_offset, kafka_partition, snapshot_id, committed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset
                               ORDER BY committed_at, snapshot_id, order_id NULLS FIRST,
                                        customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
                                        price NULLS FIRST, status NULLS FIRST, event_time NULLS FIRST) AS rn
  FROM landed_orders
) WHERE rn = 1
"""

REPLAYED_COMMITS_SQL = """
WITH firsts AS (
  SELECT kafka_partition, kafka_offset, min((committed_at, snapshot_id)) AS first_commit
  FROM landed_orders GROUP BY kafka_partition, kafka_offset
)
SELECT l.snapshot_id, l.committed_at, count(*) AS commit_rows,
       count(*) FILTER (WHERE (l.committed_at, l.snapshot_id) > f.first_commit) AS repeated_rows
FROM landed_orders l JOIN firsts f USING (kafka_partition, kafka_offset)
GROUP BY l.snapshot_id, l.committed_at
HAVING count(*) FILTER (WHERE (l.committed_at, l.snapshot_id) > f.first_commit) > 0
"""

NORMALIZE_EVENT_TIME_SQL = r"""
SELECT order_id, customer_id, product_id, quantity, price, status,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
            THEN TRY_CAST(regexp_replace(event_time, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS event_time,
       kafka_offset, kafka_partition, snapshot_id, committed_at
FROM landed_orders
"""

OFFSET_GAPS_IN_TABLE_SQL = """
WITH offsets AS (SELECT DISTINCT kafka_partition, kafka_offset FROM landed_orders),
prev AS (
  SELECT kafka_partition, kafka_offset,
         lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS prev_offset
  FROM offsets
)
SELECT kafka_partition, prev_offset + 1 AS gap_start, kafka_offset - 1 AS gap_end,
       kafka_offset - prev_offset - 1 AS missing
FROM prev WHERE kafka_offset - prev_offset > 1
"""

APPEND_COMMITS_SQL = """
WITH per_commit AS (
  SELECT snapshot_id, committed_at, count(*) AS rows_written
  FROM landed_orders GROUP BY snapshot_id, committed_at
)
SELECT snapshot_id,
       row_number() OVER (ORDER BY committed_at, snapshot_id) AS batch_seq,
       rows_written,
       CAST(sum(rows_written) OVER (ORDER BY committed_at, snapshot_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_rows
FROM per_commit
"""


def ingest_latency(table: DataFrame, topic_messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per commit: rows, rows whose source message is found, and p50/p99 seconds from record time to commit.

    The table and the topic are joined on the message position (a shuffle join keyed by
    partition and offset, which are unique and spread evenly).
    """
    sources = topic_messages.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "timestamp"
    ).distinct()
    joined = table.select("snapshot_id", "committed_at", *POSITION).join(sources, on=POSITION, how="left")
    delay = (F.unix_micros("committed_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    agg = joined.groupBy("snapshot_id", "committed_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count("timestamp").alias("matched"), q.alias("_q")
    )
    return agg.select(
        "snapshot_id",
        "committed_at",
        "rows",
        "matched",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p99_seconds"),
    )

TOPIC_TABLE_RECONCILE_SQL = (
    "WITH a AS (SELECT DISTINCT kafka_partition, kafka_offset FROM (" + MATERIALIZE_ORDERS_SQL + ")),"
    " b AS (SELECT DISTINCT kafka_partition, kafka_offset FROM landed_orders),"
    " j AS (SELECT coalesce(a.kafka_partition, b.kafka_partition) AS kafka_partition,"
    " a.kafka_offset IS NOT NULL AS in_a, b.kafka_offset IS NOT NULL AS in_b"
    " FROM a FULL OUTER JOIN b ON a.kafka_partition = b.kafka_partition AND a.kafka_offset = b.kafka_offset)\n"
    "SELECT kafka_partition, count(*) FILTER (WHERE in_a AND in_b) AS in_both,"
    " count(*) FILTER (WHERE in_a AND NOT in_b) AS topic_only, count(*) FILTER (WHERE in_b AND NOT in_a) AS table_only"
    " FROM j GROUP BY kafka_partition"
)

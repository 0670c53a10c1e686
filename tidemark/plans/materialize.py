"""Topic-to-table materialization as batch plans: one topic, or every active registration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.naming import table_name_col
from tidemark.functions.event_time import utc_sql
from tidemark.operators.decode import DECODED_ALL_CTE, classify, table_event_time
from tidemark.schemas import PAYLOAD_FIELDS, TABLE_COLUMNS
from tidemark.sources.topic import distinct_positions

ACTIVE_STATUSES = ["starting", "running"]


def registrations(registry: DataFrame) -> DataFrame:
    """Every registration with its resolved table name, whether it was derived, and whether it is active."""
    derived = F.col("table_name").isNull()
    return registry.select(
        "id",
        "topic",
        "status",
        F.coalesce(F.col("table_name"), table_name_col(F.col("topic"))).alias("table_name"),
        derived.alias("derived"),
        F.col("status").isin(ACTIVE_STATUSES).alias("active"),
    )


def active_targets(registry: DataFrame) -> DataFrame:
    """Distinct (topic, table_name) of active registrations."""
    return registrations(registry).filter("active").select("topic", "table_name").distinct()


def registered_table_rows(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows each active registration's table holds, labelled with its table name.

    The batch form of one ingest per registration: messages are decoded once for all topics.
    Two active
    registrations of one topic each get all of its rows.
    """
    targets = active_targets(registry)
    kept = classify(messages.join(targets.select("topic").distinct(), on="topic", how="left_semi"), carry=())
    rows = kept.filter(F.col("reject_reason").isNull()).select(
        "topic",
        *[c for c in PAYLOAD_FIELDS if c != "event_time"],
        table_event_time(F.col("event_time"), F.col("record_time")).alias("event_time"),
        "kafka_offset",
        "kafka_partition",
    )
    unique = distinct_positions(rows, ["topic", "kafka_partition", "kafka_offset"])
    labelled = unique.join(targets, on="topic")
    return labelled.select("table_name", *TABLE_COLUMNS)


# DuckDB SQL stating the same result over the registry table, used to test ``registrations``.

REGISTRY_TABLE_NAMES_SQL = """
SELECT id, topic, status,
       coalesce(table_name, replace(replace(topic, '.', '_'), '-', '_')) AS table_name,
       table_name IS NULL AS derived,
       status IN ('starting', 'running') AS active
FROM table_registry
"""

MATERIALIZE_REGISTERED_TOPICS_SQL = (
    "WITH targets AS (SELECT DISTINCT topic, coalesce(table_name, replace(replace(topic, '.', '_'), '-', '_'))"
    " AS table_name FROM table_registry WHERE status IN ('starting', 'running')),"
    " " + DECODED_ALL_CTE + ", rows AS (SELECT DISTINCT topic, order_id, customer_id, product_id, quantity, price,"
    " status, CASE WHEN event_time IS NULL THEN record_time ELSE " + utc_sql("event_time") + " END AS event_time,"
    " kafka_offset, kafka_partition FROM decoded WHERE order_id IS NOT NULL)\n"
    "SELECT t.table_name, r.order_id, r.customer_id, r.product_id, r.quantity, r.price, r.status, r.event_time,"
    " r.kafka_offset, r.kafka_partition FROM rows r JOIN targets t USING (topic)"
)

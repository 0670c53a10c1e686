"""Changes to a written order table: repair from its topic, erasure of a customer, new columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decode import DECODED_MESSAGES_SQL, DECODED_ORDERS_CTE, classify, decoded_orders
from tidemark.schemas import PAYLOAD_FIELDS, TABLE_COLUMNS
from tidemark.sources.topic import of_topic

ROW_POSITION = ["kafka_partition", "kafka_offset"]


def missing_rows(messages: DataFrame, table: DataFrame, topic: str) -> DataFrame:
    """Rows for the messages of ``topic`` that the table should hold and doesn't.

    Only positions are compared, over all commits. Event times stay as received.
    """
    decoded = decoded_orders(messages, topic).filter(F.col("order_id").isNotNull())
    return decoded.join(table.select(ROW_POSITION), ROW_POSITION, "left_anti").select(*TABLE_COLUMNS)


def without_customer(table: DataFrame, customer_id: str) -> DataFrame:
    """The table less the rows of exactly this customer; rows without a customer stay."""
    return table.filter(~F.col("customer_id").eqNullSafe(F.lit(customer_id)))


def with_payload_fields(table: DataFrame, messages: DataFrame, topic: str, fields: list[str]) -> DataFrame:
    """The table with further payload fields as text columns, each read from the message at the row's position.

    A field is NULL when the message is gone or not a JSON object, or has no text or number there.
    """
    classified = classify(of_topic(messages, topic), carry=(), extra_fields=tuple(fields))
    # Messages without any of the fields needn't be shuffled: their rows get NULL anyway.
    found = classified.select(*ROW_POSITION, *fields).filter(F.coalesce(*fields).isNotNull()).distinct()
    return table.join(found, ROW_POSITION, "left").select(*table.columns, *fields)


def reprocessed(table: DataFrame, messages: DataFrame, topic: str, from_ts: str, to_ts: str) -> DataFrame:
    """The table's rows with what their source messages hold by today's decoding, and its ``outcome``.

    Rows committed after ``from_ts`` and at or before ``to_ts`` are ``rewritten`` if their message
    decodes with an order_id, ``rejected`` (with ``reject_reason`` and the message's ``value``) if it
    doesn't, and ``no_source`` if the topic has no such message; all others are ``untouched``. Only
    ``rejected`` rows have a reason and a value.
    """
    in_range = (F.col("committed_at") > F.lit(from_ts).cast("timestamp")) & (F.col("committed_at") <= F.lit(to_ts).cast("timestamp"))
    rows = table.filter(in_range)
    wanted = of_topic(messages, topic).join(
        rows.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")).distinct(), ["partition", "offset"], "left_semi"
    )
    classified = classify(wanted, carry=("value",))
    refused = F.col("reject_reason").isNotNull()
    source = classified.select(*ROW_POSITION, "reject_reason", F.when(refused, F.col("value")).alias("value"), F.struct(*PAYLOAD_FIELDS).alias("new")).distinct()
    outcome = F.when(F.col("new").isNull(), "no_source").when(refused, "rejected").otherwise("rewritten")
    joined = rows.join(source, ROW_POSITION, "left").withColumn("outcome", outcome)
    decoded = {name: F.when(F.col("outcome") == "rewritten", F.col(f"new.{name}")).otherwise(F.col(name)) for name in PAYLOAD_FIELDS}
    nothing = {"outcome": F.lit("untouched"), "reject_reason": F.lit(None).cast("string"), "value": F.lit(None).cast("binary")}
    columns = [*table.columns, *nothing]
    others = table.filter(~F.coalesce(in_range, F.lit(False))).withColumns(nothing)
    return joined.withColumns(decoded).select(columns).union(others.select(columns))


# DuckDB SQL stating the same results, used to test the jobs above.

REPAIR_MISSING_ROWS_SQL = (
    "WITH " + DECODED_ORDERS_CTE + "\n"
    "SELECT order_id, customer_id, product_id, quantity, price, status, event_time, kafka_offset, kafka_partition"
    " FROM decoded WHERE order_id IS NOT NULL"
    " AND (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) FROM landed_orders)"
)

ERASE_CUSTOMER_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, status, event_time, kafka_offset, kafka_partition
FROM landed_orders WHERE customer_id IS DISTINCT FROM 'c-0000000042'
"""

EVOLVE_ORDER_TABLE_SQL = """
WITH texts AS (
  SELECT DISTINCT partition, "offset", try(decode(value)) AS txt FROM order_topic WHERE topic = 'order-events'
), objects AS (
  SELECT * FROM texts WHERE coalesce(txt IS NOT NULL AND json_valid(txt), false) AND json_type(txt) = 'OBJECT'
), occurrences AS (
  SELECT o.partition, o."offset", e.key AS field, e.type AS t, e.value AS v,
         row_number() OVER (PARTITION BY o.partition, o."offset", e.key ORDER BY e.id DESC) AS rn
  FROM objects o, json_each(o.txt) e WHERE e.key IN ('channel', 'note')
), last_values AS (
  SELECT partition, "offset", field,
         CASE WHEN t = 'VARCHAR' THEN json_extract_string(v, '$')
              WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(v AS VARCHAR) END AS text_value
  FROM occurrences WHERE rn = 1
), found AS (
  SELECT partition, "offset", max(text_value) FILTER (WHERE field = 'channel') AS channel,
         max(text_value) FILTER (WHERE field = 'note') AS note
  FROM last_values GROUP BY partition, "offset"
)
SELECT l.*, f.channel, f.note
FROM landed_orders l LEFT JOIN found f ON l.kafka_partition = f.partition AND l.kafka_offset = f."offset"
"""

REPROCESS_COMMITS_SQL = (
    "WITH messages AS (SELECT kafka_partition, kafka_offset, reject_reason, order_id, customer_id, product_id, quantity, price,"
    " status, event_time FROM (" + DECODED_MESSAGES_SQL + ") WHERE topic = 'order-events'),"
    " ranged AS (SELECT *, committed_at > TIMESTAMPTZ '2026-05-05 00:00:00+00' AND committed_at <= TIMESTAMPTZ '2026-05-06 00:00:00+00' AS chosen"
    " FROM landed_orders)\n"
    "SELECT order_id, customer_id, product_id, quantity, price, status, event_time, kafka_offset, kafka_partition, 'untouched' AS outcome"
    " FROM ranged WHERE NOT chosen\n"
    "UNION ALL SELECT r.order_id, r.customer_id, r.product_id, r.quantity, r.price, r.status, r.event_time, r.kafka_offset, r.kafka_partition,"
    " 'no_source' FROM ranged r ANTI JOIN messages m USING (kafka_partition, kafka_offset) WHERE chosen\n"
    "UNION ALL SELECT m.order_id, m.customer_id, m.product_id, m.quantity, m.price, m.status, m.event_time, m.kafka_offset, m.kafka_partition,"
    " 'rewritten' FROM ranged r JOIN messages m USING (kafka_partition, kafka_offset) WHERE chosen AND reject_reason IS NULL"
)

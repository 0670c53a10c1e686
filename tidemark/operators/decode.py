"""Decode landed messages into order rows, and classify the ones the order table refuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import payload
from tidemark.functions.event_time import to_utc_timestamp, utc_sql
from tidemark.schemas import PAYLOAD_FIELDS, TABLE_COLUMNS
from tidemark.session import configure_session
from tidemark.sources.topic import distinct_positions, of_topic

TOPIC_POSITION = ["topic", "kafka_partition", "kafka_offset"]

DECODED_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "record_time",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "status",
    "event_time",
]


def classify(
    messages: DataFrame, carry: tuple[str, ...] = ("key", "value"), extra_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Every message with its decoded fields and ``reject_reason`` (NULL when the table takes it).

    Output columns: topic, kafka_partition, kafka_offset, record_time, the ``carry`` columns
    of the envelope (by default key and value), the seven payload fields and reject_reason.
    Copies of a message are not removed here: decoding is deterministic, so callers drop
    copies after projecting to the columns they need, which keeps the raw payload out of
    the shuffle. Pass only the envelope columns a job needs in ``carry``.

    ``extra_fields`` names payload fields outside the order schema to expose as text
    columns (a string as is, a number as its text, anything else NULL); they never make a
    message fail.
    """
    configure_session(messages.sparkSession)
    parsed = messages.select("*", payload.parse_payload(F.col("value")).alias("_v"))
    fields = payload.decoded_fields(F.col("_v"), F.col("value").cast("string"))
    typed = parsed.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("record_time"),
        *[c for c in carry if c != "value"],
        "value",
        "_v",
        *[fields[name].alias(name) for name in PAYLOAD_FIELDS],
        *[payload.extra_text_field(F.col("_v"), name, F.col("value").cast("string")).alias(name) for name in extra_fields],
        fields["_bad"].alias("_bad"),
    )
    reason = payload.reject_reason(F.col("value"), F.col("_v"), F.col("_bad"), F.col("order_id"))
    out_cols = ["topic", "kafka_partition", "kafka_offset", "record_time", *carry, *PAYLOAD_FIELDS, *extra_fields]
    row = F.struct(*[F.col(c) for c in out_cols], reason.alias("reject_reason"))
    # ``inline`` of a one-element array is a Generate node. Filters on its output stay above
    # it, so the JSON is parsed once per message instead of once per predicate that the
    # optimizer would otherwise push down and re-expand over the parse.
    return typed.select(F.inline(F.array(row)))


def decodes(classified: DataFrame) -> DataFrame:
    """Messages that decode: kept by the table, or refused only for a missing order_id."""
    reason = F.col("reject_reason")
    return classified.filter(reason.isNull() | (reason == F.lit(payload.MISSING_KEY)))


def decoded_orders(
    messages: DataFrame,
    topic: str | None,
    extra: list[str] | None = None,
    extra_fields: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct decodable messages of ``topic`` (all topics when None).

    Columns: topic, position, the decoded ``columns`` (all by default), any envelope columns in
    ``extra`` (e.g. key) and any extra payload fields in ``extra_fields``. Copies are removed after
    decoding, by a shuffle of all these columns: the optimizer can't drop one of them, so name
    those that are needed.
    """
    wanted = DECODED_COLUMNS if columns is None else [*TOPIC_POSITION[1:], *columns]
    keep = ["topic", *wanted, *(extra or []), *(extra_fields or [])]
    classified = classify(of_topic(messages, topic), carry=tuple(extra or ()), extra_fields=tuple(extra_fields or ()))
    decoded = decodes(classified).select(*keep)
    return distinct_positions(decoded, TOPIC_POSITION)


def table_event_time(event_time_text, record_time):
    """Event time stored in the table: zoned ISO-8601 text in UTC, the record time when absent."""
    return F.when(event_time_text.isNull(), record_time).otherwise(to_utc_timestamp(event_time_text))


def table_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Rows the order table holds for ``topic``: one per distinct position that decodes with an order_id."""
    classified = classify(of_topic(messages, topic), carry=()).filter(F.col("reject_reason").isNull())
    rows = classified.select(
        *[c for c in PAYLOAD_FIELDS if c != "event_time"],
        table_event_time(F.col("event_time"), F.col("record_time")).alias("event_time"),
        "kafka_offset",
        "kafka_partition",
    )
    return distinct_positions(rows, ["kafka_partition", "kafka_offset"]).select(*TABLE_COLUMNS)


def rejects(messages: DataFrame, topic: str) -> DataFrame:
    """The quarantine rows for ``topic``: position, raw value bytes and the first reason that applies."""
    classified = classify(of_topic(messages, topic), carry=("value",)).filter(F.col("reject_reason").isNotNull())
    rows = classified.select("kafka_partition", "kafka_offset", "value", "reject_reason")
    return distinct_positions(rows, ["kafka_partition", "kafka_offset"])


# DuckDB SQL restating the decoding rules over the landed topic, used to test the jobs above.
# Every distinct message with its decoded fields and reject reason; a repeated field takes
# its last occurrence (json_each lists occurrences in order).
DECODED_MESSAGES_SQL = r"""
WITH msgs AS (
  SELECT DISTINCT key, value, topic, partition, "offset", "timestamp" FROM order_topic
), parsed AS (
  SELECT *, try(decode(value)) AS txt FROM msgs
), checked AS (
  SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt), false) AS is_json FROM parsed
), objects AS (
  SELECT topic, partition, "offset", txt FROM checked WHERE is_json AND json_type(txt) = 'OBJECT'
), occurrences AS (
  SELECT o.topic, o.partition, o."offset", e.key AS field, e.value AS v, e.type AS t,
         row_number() OVER (PARTITION BY o.topic, o.partition, o."offset", e.key ORDER BY e.id DESC) AS rn
  FROM objects o, json_each(o.txt) e
  WHERE e.key IN ('order_id', 'customer_id', 'product_id', 'quantity', 'price', 'status', 'event_time')
), last_values AS (
  SELECT * FROM occurrences WHERE rn = 1 AND t <> 'NULL'
), typed AS (
  SELECT topic, partition, "offset", field, t,
    CASE WHEN t = 'VARCHAR' THEN json_extract_string(v, '$')
         WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(v AS VARCHAR) END AS text_value,
    CASE WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(v AS INTEGER)
         WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(CAST(v AS DOUBLE)) AS INTEGER)
         WHEN t = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$'), '\s*[+-]?\d+\s*')
           THEN TRY_CAST(trim(json_extract_string(v, '$')) AS INTEGER) END AS int_value,
    CASE WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(v AS DOUBLE)
         WHEN t = 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$') AS DOUBLE) END AS double_value
  FROM last_values
), fields AS (
  SELECT topic, partition, "offset",
    max(text_value) FILTER (WHERE field = 'order_id') AS order_id,
    max(text_value) FILTER (WHERE field = 'customer_id') AS customer_id,
    max(text_value) FILTER (WHERE field = 'product_id') AS product_id,
    max(int_value) FILTER (WHERE field = 'quantity') AS quantity,
    max(double_value) FILTER (WHERE field = 'price') AS price,
    max(text_value) FILTER (WHERE field = 'status') AS status,
    max(text_value) FILTER (WHERE field = 'event_time') AS event_time,
    bool_or(CASE WHEN field = 'quantity' THEN t IN ('BOOLEAN', 'OBJECT', 'ARRAY') OR int_value IS NULL
                 WHEN field = 'price' THEN t IN ('BOOLEAN', 'OBJECT', 'ARRAY') OR double_value IS NULL
                 ELSE t IN ('BOOLEAN', 'OBJECT', 'ARRAY') END) AS bad
  FROM typed GROUP BY topic, partition, "offset"
)
SELECT c.key, c.value, c.topic, c.partition AS kafka_partition, c."offset" AS kafka_offset,
       c."timestamp" AS record_time, f.order_id, f.customer_id, f.product_id,
       coalesce(f.quantity, 0) AS quantity, coalesce(f.price, 0.0) AS price, f.status, f.event_time,
       CASE WHEN c.value IS NULL THEN 'tombstone'
            WHEN NOT c.is_json THEN 'malformed'
            WHEN json_type(c.txt) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(f.bad, false) THEN 'bad_field'
            WHEN f.order_id IS NULL THEN 'missing_key' END AS reject_reason
FROM checked c LEFT JOIN fields f USING (topic, partition, "offset")
"""

# Decoded messages (missing order_id allowed) of the order-events topic.
DECODED_ORDERS_CTE = (
    "decoded AS (SELECT * FROM (" + DECODED_MESSAGES_SQL + ") "
    "WHERE topic = 'order-events' AND (reject_reason IS NULL OR reject_reason = 'missing_key'))"
)

DECODE_ORDERS_SQL = (
    "WITH " + DECODED_ORDERS_CTE + "\n"
    "SELECT kafka_partition, kafka_offset, record_time, order_id, customer_id, product_id, quantity, price,"
    " status, event_time FROM decoded"
)

MATERIALIZE_ORDERS_SQL = (
    "WITH " + DECODED_ORDERS_CTE + "\n"
    "SELECT order_id, customer_id, product_id, quantity, price, status,"
    " CASE WHEN event_time IS NULL THEN record_time ELSE " + utc_sql("event_time") + " END AS event_time,"
    " kafka_offset, kafka_partition FROM decoded WHERE order_id IS NOT NULL"
)

INGEST_REJECTS_SQL = (
    "SELECT kafka_partition, kafka_offset, value, reject_reason FROM (" + DECODED_MESSAGES_SQL + ")"
    " WHERE topic = 'order-events' AND reject_reason IS NOT NULL"
)

# A topic that lands as three files, in place of the landed topic that the SQL above reads.
ORDER_LANDINGS_CTE = (
    "order_topic AS (SELECT * FROM order_landing_1 UNION ALL SELECT * FROM order_landing_2"
    " UNION ALL SELECT * FROM order_landing_3)"
)

# Decoded messages of every topic.
DECODED_ALL_CTE = (
    "decoded AS (SELECT * FROM (" + DECODED_MESSAGES_SQL + ") "
    "WHERE reject_reason IS NULL OR reject_reason = 'missing_key')"
)

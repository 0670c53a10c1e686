"""Topic health reports over landed messages: rejects, field census, time quality, lateness, throughput."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidemark.functions import payload
from tidemark.functions.event_time import event_time_outcome, to_utc_timestamp, utc_sql
from tidemark.functions.time_buckets import MICROS_PER_MINUTE, bucket_start, seconds_between
from tidemark.operators.decode import DECODED_ALL_CTE, DECODED_MESSAGES_SQL, TOPIC_POSITION, classify, decodes
from tidemark.operators.scan import max_before, offset_chunk
from tidemark.session import configure_session
from tidemark.sources.topic import POSITION, count_positions, distinct_positions

CLOCK_CHUNK_SPAN = 1 << 20


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per (topic, partition, reason), with the partition's count of distinct messages.

    One pass: count distinct messages per (topic, partition, reason or NULL), then total each
    partition over that small result (at most six rows per partition).
    """
    classified = classify(messages, carry=()).select(*TOPIC_POSITION, "reject_reason")
    unique = distinct_positions(classified, TOPIC_POSITION)
    per_reason = unique.groupBy("topic", "kafka_partition", "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))
    partition_total = F.sum("rejects").over(Window.partitionBy("topic", "kafka_partition"))
    out = per_reason.withColumn("messages", partition_total).filter(F.col("reject_reason").isNotNull())
    return out.select("topic", F.col("kafka_partition").alias("partition"), "reject_reason", "rejects", "messages")


_FIELD_TYPES = ArrayType(StructType([StructField("field", StringType()), StructField("json_type", StringType())]))


def _field_types_udf():
    """Pandas UDF: distinct (field, JSON type) of every top-level occurrence, repeated fields included.

    Built in a closure so the function ships to Python workers by value.
    """

    def field_types(texts: pd.Series) -> pd.Series:
        import json as _json

        class JsonObject(list):
            pass

        def json_type(value) -> str:
            if isinstance(value, JsonObject):
                return "object"
            if value is None:
                return "null"
            if isinstance(value, bool):
                return "boolean"
            if isinstance(value, (int, float)):
                return "number"
            if isinstance(value, str):
                return "string"
            return "array"

        def one(text):
            if text is None:
                return None
            seen = []
            for name, value in _json.loads(text, object_pairs_hook=JsonObject):
                item = {"field": name, "json_type": json_type(value)}
                if item not in seen:
                    seen.append(item)
            return seen

        return texts.map(one)

    return F.pandas_udf(field_types, _FIELD_TYPES)


def payload_field_census(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Messages per (top-level field, JSON type) over every distinct message that is a JSON object.

    Field types come from the JVM (the payload variant cast to ``map<string, variant>``) for
    ordinary payloads. A payload that repeats a field keeps only the last occurrence in a
    variant, so for those rare payloads a vectorized pandas UDF reads every occurrence.
    Types are computed before copies are removed, so each payload is parsed once and the shuffle
    carries one small type list for up to 64 neighbouring messages of the same types (and text
    only for payloads with a repeated field).
    """
    configure_session(spark)
    text = payload.value_text(F.col("value"))
    parsed = messages.select(*POSITION, text.alias("_text"), payload.parse_payload(F.col("value")).alias("_v"))
    objects = parsed.filter(payload.is_object(F.col("_v")))
    keys = F.json_object_keys("_text")
    dup = F.size(keys) > F.size(F.array_distinct(keys))
    fields = F.map_entries(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    jvm_types = F.array_distinct(
        F.transform(
            fields,
            lambda e: F.struct(
                e["key"].alias("field"), payload.json_type_name(F.schema_of_variant(e["value"])).alias("json_type")
            ),
        )
    )
    # Keep the text only where Python has to read it; copies are removed on the small columns.
    typed = objects.select(
        *POSITION, dup.alias("_dup"), F.when(dup, F.col("_text")).alias("_text"), jvm_types.alias("_types")
    )
    counted = count_positions(typed, "_messages")
    every_type = F.when(F.col("_dup"), _field_types_udf()(F.col("_text"))).otherwise(F.col("_types"))
    pairs = counted.select(F.explode(every_type).alias("_ft"), "_messages")
    return pairs.groupBy("_ft.field", "_ft.json_type").agg(F.sum("_messages").alias("messages"))


def event_time_quality(decoded: DataFrame) -> DataFrame:
    """Decoded messages per (topic, outcome): missing, utc, offset or unparsed event time."""
    rows = decoded.select("topic", event_time_outcome(F.col("event_time")).alias("outcome"))
    return rows.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def event_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: messages with a convertible event time and p50/p95/p99 of record minus event time (s).

    ``percentile_approx`` with ``accuracy`` 10000 keeps the rank error near 1/10000 of the
    count; it is a mergeable sketch, so the aggregation is partial and skew-safe.
    """
    event_ts = to_utc_timestamp(F.col("event_time"))
    rows = decoded.select("topic", seconds_between(F.col("record_time"), event_ts).alias("delay")).filter(
        F.col("delay").isNotNull()
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select("topic", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def late_arrival_report(messages: DataFrame, chunk_span: int = CLOCK_CHUNK_SPAN) -> DataFrame:
    """Per (topic, partition): messages, how many have a record time below an earlier offset's, and the worst shortfall."""
    positions = messages.select(*POSITION, "timestamp")
    unique = distinct_positions(positions, POSITION)
    clocked = max_before(
        unique,
        ["topic", "partition"],
        ["offset"],
        F.col("timestamp"),
        offset_chunk(F.col("offset"), chunk_span),
        "_clock",
        chunk_source=positions,
    )
    behind = F.col("timestamp") < F.col("_clock")
    shortfall = F.when(behind, seconds_between(F.col("_clock"), F.col("timestamp")))
    return clocked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(behind).alias("out_of_order"),
        F.coalesce(F.max(shortfall), F.lit(0.0)).alias("max_lateness_seconds"),
    )


def partition_throughput(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and tombstones per (topic, partition, minute of record time)."""
    unique = distinct_positions(messages.select(*POSITION, "timestamp", F.octet_length("value").alias("_bytes")), POSITION)
    rows = unique.select(
        "topic", "partition", bucket_start(F.col("timestamp"), MICROS_PER_MINUTE).alias("minute_start"), "_bytes"
    )
    return rows.groupBy("topic", "partition", "minute_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if(F.col("_bytes").isNull()).alias("tombstones"),
    )


def decoded_all_topics(messages: DataFrame) -> DataFrame:
    """Distinct decodable messages of every topic (decode_orders over all topics)."""
    decoded = decodes(classify(messages, carry=())).drop("reject_reason")
    return distinct_positions(decoded, TOPIC_POSITION)


# DuckDB SQL stating the same results over the landed topic, used to test the jobs above.

PARTITION_THROUGHPUT_SQL = """
WITH msgs AS (SELECT DISTINCT topic, partition, "offset", "timestamp", octet_length(value) AS bytes
              FROM order_topic)
SELECT topic, partition,
       to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute_start,
       count(*) AS messages, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE bytes IS NULL) AS tombstones
FROM msgs GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH msgs AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM order_topic),
clocked AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM msgs
)
SELECT topic, partition, count(*) AS messages,
       count(*) FILTER (WHERE "timestamp" < clock) AS out_of_order,
       coalesce(max((epoch_us(clock) - epoch_us("timestamp")) / 1e6) FILTER (WHERE "timestamp" < clock), 0.0)
         AS max_lateness_seconds
FROM clocked GROUP BY topic, partition
"""

EVENT_TIME_QUALITY_SQL = (
    "WITH " + DECODED_ALL_CTE + ", classified AS (SELECT topic, CASE WHEN event_time IS NULL THEN 'missing'"
    " WHEN (" + utc_sql("event_time") + ") IS NULL THEN 'unparsed'"
    " WHEN regexp_full_match(event_time, '.*(Z|\\+00:00)') THEN 'utc' ELSE 'offset' END AS outcome FROM decoded)\n"
    "SELECT topic, outcome, count(*) AS messages FROM classified GROUP BY topic, outcome"
)

REJECT_SUMMARY_SQL = (
    "WITH m AS (" + DECODED_MESSAGES_SQL + "), totals AS (SELECT topic, kafka_partition, count(*) AS messages"
    " FROM m GROUP BY topic, kafka_partition)\n"
    "SELECT m.topic, m.kafka_partition AS partition, m.reject_reason, count(*) AS rejects, t.messages"
    " FROM m JOIN totals t USING (topic, kafka_partition) WHERE m.reject_reason IS NOT NULL"
    " GROUP BY m.topic, m.kafka_partition, m.reject_reason, t.messages"
)

PAYLOAD_FIELD_CENSUS_SQL = r"""
WITH msgs AS (SELECT DISTINCT topic, partition, "offset", value FROM order_topic),
texts AS (SELECT *, try(decode(value)) AS txt FROM msgs),
objects AS (SELECT * FROM texts WHERE coalesce(txt IS NOT NULL AND json_valid(txt), false) AND json_type(txt) = 'OBJECT'),
typed AS (
  SELECT DISTINCT o.topic, o.partition, o."offset", e.key AS field,
    CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM objects o, json_each(o.txt) e
)
SELECT field, json_type, count(*) AS messages FROM typed GROUP BY field, json_type
"""

"""Message-key diagnostics: hot keys, keys spread over partitions, keys that disagree with the payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decode import DECODED_ORDERS_CTE
from tidemark.operators.revenue import top_k_per_group


def hot_keys(messages: DataFrame, k: int) -> DataFrame:
    """Top ``k`` non-NULL keys by message count per topic, with their share of all the topic's messages.

    One count per (topic, key), NULL keys included, is the only pass over the messages. The
    count is a partial aggregate, so a key holding a large share of the topic is combined
    map-side; the ranking runs in two rounds over salted buckets and gathers the topic
    totals on the way (see ``top_k_per_group``).
    """
    per_key = messages.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    # NULL keys rank after every real key and are dropped after ranking; they still count
    # in the topic total, which the ranking gathers bucket by bucket.
    top = top_k_per_group(
        per_key,
        ["topic"],
        [F.col("key").isNull().asc(), F.col("messages").desc(), F.col("key").asc()],
        k,
        salt_col=F.col("key"),
        total_of="messages",
    ).filter(F.col("key").isNotNull())
    return top.select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / F.col("messages_total")).alias("share"),
    )


def key_partition_spread(messages: DataFrame) -> DataFrame:
    """(topic, key) pairs seen in two or more partitions of the topic."""
    per_part = (
        messages.filter(F.col("key").isNotNull())
        .groupBy("topic", "key", "partition")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_key = per_part.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("_n").alias("messages")
    )
    return per_key.filter(F.col("partitions") >= 2)


def key_payload_mismatch(decoded_with_key: DataFrame) -> DataFrame:
    """Messages whose key text differs from the payload's customer_id (NULL on one side only differs)."""
    raw_text = F.col("key").cast("string")
    # Invalid bytes are shown as U+FFFD and always count as a mismatch.
    key_text = F.make_valid_utf8(raw_text)
    invalid_key = F.col("key").isNotNull() & ~F.is_valid_utf8(raw_text)
    rows = decoded_with_key.select(
        "kafka_partition", "kafka_offset", key_text.alias("key_text"), "customer_id", invalid_key.alias("_invalid")
    )
    differs = F.col("_invalid") | ~F.col("key_text").eqNullSafe(F.col("customer_id"))
    return rows.filter(differs).drop("_invalid")


# DuckDB SQL stating the same results over the landed topic, used to test the jobs above.

HOT_KEYS_SQL = """
WITH msgs AS (SELECT DISTINCT topic, partition, "offset", key FROM order_topic),
totals AS (SELECT topic, count(*) AS n FROM msgs GROUP BY topic),
per_key AS (SELECT topic, key, count(*) AS messages FROM msgs WHERE key IS NOT NULL GROUP BY topic, key),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key) AS rank FROM per_key
)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.key, r.messages, r.messages / t.n AS share
FROM ranked r JOIN totals t USING (topic) WHERE r.rank <= 10
"""

KEY_PARTITION_SPREAD_SQL = """
WITH msgs AS (SELECT DISTINCT topic, partition, "offset", key FROM order_topic WHERE key IS NOT NULL)
SELECT topic, key, count(DISTINCT partition) AS partitions, count(*) AS messages
FROM msgs GROUP BY topic, key HAVING count(DISTINCT partition) >= 2
"""

KEY_PAYLOAD_MISMATCH_SQL = (
    "WITH " + DECODED_ORDERS_CTE + ", keyed AS (SELECT kafka_partition, kafka_offset, try(decode(key)) AS key_text,"
    " key IS NOT NULL AND try(decode(key)) IS NULL AS invalid, customer_id FROM decoded)\n"
    "SELECT kafka_partition, kafka_offset, key_text, customer_id FROM keyed"
    " WHERE invalid OR key_text IS DISTINCT FROM customer_id"
)

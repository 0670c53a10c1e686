"""Schemas of the topic envelope, the order payload and the order table."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a landed (or live) topic message, as Spark's Kafka source names them.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Text fields of the order payload and the two numeric ones.
TEXT_FIELDS = ["order_id", "customer_id", "product_id", "status", "event_time"]
PAYLOAD_FIELDS = ["order_id", "customer_id", "product_id", "quantity", "price", "status", "event_time"]

# The order table: payload fields plus the message position.
TABLE_COLUMNS = PAYLOAD_FIELDS + ["kafka_offset", "kafka_partition"]

ORDER_TABLE = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("status", StringType()),
        StructField("event_time", TimestampType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_partition", IntegerType()),
    ]
)

# Quarantine table for messages the order table refuses.
REJECTS = StructType(
    [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("value", BinaryType()),
        StructField("reject_reason", StringType()),
    ]
)

# Columns of a landed order table with its commit columns.
LANDED_COLUMNS = TABLE_COLUMNS + ["snapshot_id", "committed_at"]

DEFAULT_TOPIC = "order-events"

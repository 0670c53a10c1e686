"""Other live jobs on the order stream: dedupe of redeliveries, placed-order counts, forwarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.encode import order_json
from tidemark.functions.time_buckets import MICROS_PER_MINUTE, bucket_start
from tidemark.operators.decode import DECODED_ALL_CTE, ORDER_LANDINGS_CTE
from tidemark.operators.scan import offset_chunk
from tidemark.schemas import ORDER_TABLE, PAYLOAD_FIELDS
from tidemark.streaming import topic_writer
from tidemark.streaming.positions import CHUNK_SPAN, start_once
from tidemark.streaming.revenue import decode_stream


PLACED_TOPIC, PLACED_PARTITIONS = "orders-placed", 12


def start_dedupe(source: DataFrame, root: str, available_now: bool = False):
    """Write each position of ``source`` once to the table ``<root>/out``, a folder for each micro-batch."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{root}/out/_batch_id={batch_id}")

    return start_once(source, root, write, available_now=available_now)


def start_placed_counts(source: DataFrame, root: str, available_now: bool = False):
    """Count PLACED messages per topic and minute of record time; every batch adds its own below ``<root>/counts``."""

    def count(rows: DataFrame, batch_id: int) -> None:
        placed = decode_stream(rows, None).filter(F.col("status") == F.lit("PLACED"))
        minute = bucket_start(F.col("record_time"), MICROS_PER_MINUTE).alias("minute_start")
        counts = placed.groupBy("topic", minute).agg(F.count(F.lit(1)).alias("placed"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/_batch_id={batch_id}")

    return start_once(source, root, count, available_now=available_now)


def read_placed_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all batches so far."""
    return spark.read.parquet(f"{root}/counts").groupBy("topic", "minute_start").agg(F.sum("placed").alias("placed"))


def placed_messages(decoded_stream: DataFrame) -> DataFrame:
    """Messages to forward to the placed-orders topic: key unchanged, the order as JSON."""
    placed = decoded_stream.filter(F.col("status") == F.lit("PLACED"))
    return placed.select("kafka_partition", "kafka_offset", "key", order_json().alias("value"))


def start_forward(source: DataFrame, topic: str, root: str, available_now: bool = False):
    """Publish the placed orders of ``topic`` to the landed topic ``<root>/topic``, each source position once.

    Source positions stand beside the messages as ``kafka_partition`` and ``kafka_offset``.
    """

    def forward(rows: DataFrame, batch_id: int) -> None:
        order = ["kafka_partition", "kafka_offset"]
        chunk = F.struct("kafka_partition", offset_chunk(F.col("kafka_offset"), CHUNK_SPAN))
        messages = topic_writer.numbered(placed_messages(decode_stream(rows, topic)), PLACED_PARTITIONS, order, chunk)
        topic_writer.publish(messages, f"{root}/topic", PLACED_TOPIC, batch_id)

    return start_once(source, root, forward, available_now=available_now)


def start_kafka_publish(messages: DataFrame, checkpoint: str, servers: str, topic: str):
    """Publish streamed key/value messages to a Kafka topic (needs the spark-sql-kafka package)."""
    sink = messages.select("key", F.col("value").cast("binary").alias("value")).writeStream.format("kafka")
    options = {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}
    return sink.options(**options).start()


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Published order messages: source position, key and the fields of the value, event time as text."""
    kinds = ", ".join(f"{f} {'string' if f == 'event_time' else ORDER_TABLE[f].dataType.simpleString()}" for f in PAYLOAD_FIELDS)
    messages = spark.read.parquet(path).withColumn("_order", F.from_json(F.col("value").cast("string"), kinds))
    return messages.select("kafka_partition", "kafka_offset", "key", "_order.*")


# DuckDB SQL stating the placed orders of the topic landed as three files, used to test forwarding.
PLACED_ORDERS_SQL = (
    "WITH " + ORDER_LANDINGS_CTE + ", " + DECODED_ALL_CTE + "\n"
    "SELECT kafka_partition, kafka_offset, key, order_id, customer_id, product_id, quantity, price, status, event_time"
    " FROM decoded WHERE status = 'PLACED'"
)

# DuckDB SQL restating the final placed counts over the landed topic, used to test the stream.
PLACED_ORDERS_PER_MINUTE_SQL = (
    "WITH " + DECODED_ALL_CTE + "\n"
    "SELECT topic, to_timestamp((epoch_us(record_time) // 60000000) * 60) AS minute_start, count(*) AS placed"
    " FROM decoded WHERE status = 'PLACED' GROUP BY ALL"
)

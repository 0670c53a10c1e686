"""Topic reads: batch files, file streams and (where the connector is present) Kafka.

Offline, a topic is a folder of Parquet files with the envelope columns
(key, value, topic, partition, offset, timestamp). A message may be landed more than once;
copies share topic, partition and offset and are identical, so a position is a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import ENVELOPE

POSITION = ["topic", "partition", "offset"]


def of_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    """Messages of one topic (exact, case-sensitive name); all topics when ``topic`` is None.

    The equality filter reaches the Parquet scan as a pushed filter.
    """
    if topic is None:
        return messages
    return messages.filter(F.col("topic") == F.lit(topic))


def distinct_positions(df: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per message position, for rows derived only from the message itself.

    Landed copies of a message share topic, partition and offset and are identical in every
    column, and so is anything computed from them. Dropping exact repeats then leaves one row
    per position; ``position`` names the columns that identify it and must be among the
    columns of ``df``. ``distinct`` plans as a partial hash aggregate (map-side) and one
    shuffle that spreads evenly because positions are unique after it.
    """
    missing = [c for c in (position or POSITION) if c not in df.columns]
    if missing:
        raise ValueError(f"position columns {missing} are not in {df.columns}")
    return df.distinct()


def count_positions(df: DataFrame, name: str) -> DataFrame:
    """The other columns of ``df`` with the number of message positions that have their values, as ``name``.

    Copies count once, as in ``distinct_positions``. Up to 64 neighbouring offsets are kept as the bits
    of one number instead of a row each; a result row stands for one such block, so the counts
    are to be summed.
    """
    others = [c for c in df.columns if c not in POSITION]
    bit = F.expr("shiftleft(1L, CAST(offset & 63 AS INT))")
    blocks = df.groupBy("topic", "partition", F.shiftright("offset", 6).alias("_block"), *others).agg(F.bit_or(bit).alias("_bits"))
    # Rows without an offset are copies of each other: one position.
    return blocks.select(*others, F.coalesce(F.bit_count("_bits"), F.lit(1)).cast("long").alias(name))


def topic_scan(messages: DataFrame, topic: str) -> DataFrame:
    """Every message of ``topic`` once, envelope columns unchanged, NULL keys and values kept."""
    return distinct_positions(of_topic(messages, topic)).select(*ENVELOPE.fieldNames())


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of landed envelope files, earliest first on a first run."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Live topic through Spark's Kafka source (needs the spark-sql-kafka package on the classpath).

    ``min_partitions`` splits large offset ranges of one topic partition into several tasks.

    ``starting_offsets`` is 'earliest' or the JSON produced by
    :func:`tidemark.sources.offsets.starting_offsets_json`.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*ENVELOPE.fieldNames())


# DuckDB SQL stating the same result over the landed topic, used to test ``topic_scan``.

TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp"
FROM order_topic WHERE topic = 'order-events'
"""

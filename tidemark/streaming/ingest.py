"""Continuous topic-to-table ingestion with Structured Streaming.

One streaming query per target table:

    read the envelope (Kafka or landed files)
      -> foreachBatch:
           decode and validate every message of the batch (JVM expressions only)
           write the table rows to  <table>/_batch_id=<id>      (overwrite: a replayed batch replaces itself)
           write the rejects to     <rejects>/_batch_id=<id>
           write the next offsets to <offsets>/_batch_id=<id>
           write the batch counters to <counters>/_batch_id=<id>
      -> Spark records the batch in the checkpoint only after foreachBatch returns,
         so data is always written before progress.

A restart resumes from the checkpoint; ``drain`` stops a running query and processes what
is pending with ``availableNow``. A table that already holds data but has no checkpoint is
refused: batch ids would restart at 0 and overwrite or skip earlier batches.

Landed files may hold a message more than once, possibly in different files and so in
different micro-batches. The positions seen so far are kept as ranges of offsets, and a batch
takes only messages outside them; it never opens the table. A Kafka source never delivers an
offset twice within one checkpoint, so ``dedupe_across_batches=False`` skips this: the batch is
then decoded and written without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.decode import DECODED_MESSAGES_SQL, ORDER_LANDINGS_CTE, classify, table_event_time
from tidemark.schemas import PAYLOAD_FIELDS, TABLE_COLUMNS
from tidemark.session import configure_session
from tidemark.streaming import files
from tidemark.streaming.positions import ranges_before, unseen

BATCH_COL = "_batch_id"


@dataclass
class IngestPaths:
    """Folders of one target table: the table, its quarantine, saved offsets, counters and checkpoint."""

    table: str
    rejects: str
    offsets: str
    counters: str
    checkpoint: str

    @property
    def seen(self) -> str:
        """Ranges of offsets read so far, beside the saved offsets."""
        return f"{self.offsets}-seen"

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        root = root.rstrip("/")
        return cls(
            table=f"{root}/table",
            rejects=f"{root}/rejects",
            offsets=f"{root}/offsets",
            counters=f"{root}/counters",
            checkpoint=f"{root}/checkpoint",
        )


class BatchWriter:
    """The foreachBatch function of one ingest query."""

    def __init__(self, table_name: str, topic: str, paths: IngestPaths, dedupe_across_batches: bool = True):
        self.table_name = table_name
        self.topic = topic
        self.paths = paths
        self.dedupe_across_batches = dedupe_across_batches

    def _batch_dir(self, root: str, batch_id: int) -> str:
        return f"{root}/{BATCH_COL}={batch_id}"

    def table_rows(self, classified: DataFrame) -> DataFrame:
        """Rows of a classified batch that the table takes."""
        return classified.filter(F.col("reject_reason").isNull()).select(
            *[c for c in PAYLOAD_FIELDS if c != "event_time"],
            table_event_time(F.col("event_time"), F.col("record_time")).alias("event_time"),
            "kafka_offset",
            "kafka_partition",
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure_session(spark)
        messages, ranges = batch.filter(F.col("topic") == F.lit(self.topic)), None
        n_read = messages.count()
        if self.dedupe_across_batches:
            messages, ranges = unseen(messages, ranges_before(spark, self.paths.seen, batch_id))
        classified = classify(messages, carry=("value",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Counts are gathered while the writes run, without extra passes over the batch.
            written = Observation(f"written_{batch_id}")
            rows = self.table_rows(classified).select(*TABLE_COLUMNS).observe(written, F.count(F.lit(1)).alias("n"))
            rows.write.mode("overwrite").parquet(self._batch_dir(self.paths.table, batch_id))

            rejected_count = Observation(f"rejected_{batch_id}")
            rejected = classified.filter(F.col("reject_reason").isNotNull()).select(
                "kafka_partition", "kafka_offset", "value", "reject_reason"
            )
            rejected = rejected.observe(rejected_count, F.count(F.lit(1)).alias("n"))
            rejected.write.mode("overwrite").parquet(self._batch_dir(self.paths.rejects, batch_id))

            # Consumer position after this batch: every message read advances it, rejects too. The
            # ranges hold all earlier messages, so a redelivered one doesn't move a position back.
            if ranges is None:
                progress = classified.groupBy(F.col("kafka_partition").alias("partition")).agg((F.max("kafka_offset") + 1).alias("next_offset"))
            else:
                ranges.write.mode("overwrite").parquet(self._batch_dir(self.paths.seen, batch_id))
                ranges = ranges_before(spark, self.paths.seen, batch_id + 1)
                progress = ranges.groupBy("partition").agg((F.max("last") + 1).alias("next_offset"))
            progress.select(
                F.lit(self.table_name).alias("table_name"),
                F.lit(self.topic).alias("topic"),
                "partition",
                "next_offset",
                F.current_timestamp().alias("committed_at"),
            ).write.mode("overwrite").parquet(self._batch_dir(self.paths.offsets, batch_id))

            counters = spark.createDataFrame(
                [(batch_id, n_read, written.get["n"], rejected_count.get["n"])],
                "batch_id long, rows_read long, rows_written long, rows_rejected long",
            ).withColumn("committed_at", F.current_timestamp())
            counters.coalesce(1).write.mode("overwrite").parquet(self._batch_dir(self.paths.counters, batch_id))
        finally:
            classified.unpersist()


def refuse_table_without_checkpoint(spark: SparkSession, paths: IngestPaths) -> None:
    """Raise when the table holds data but its checkpoint has no committed batch."""
    if files.has_data_files(spark, paths.table) and not files.exists(spark, f"{paths.checkpoint}/commits"):
        raise RuntimeError(
            f"table {paths.table} already holds data but has no checkpoint at {paths.checkpoint}; "
            "a new checkpoint would restart batch ids and overwrite or skip earlier batches"
        )


def start_ingest(
    source: DataFrame,
    table_name: str,
    topic: str,
    paths: IngestPaths,
    trigger_seconds: int | None = 5,
    available_now: bool = False,
    dedupe_across_batches: bool = True,
):
    """Start the ingest query for one topic into one table and return the ``StreamingQuery``.

    ``source`` is a streaming DataFrame with the envelope columns. By default a batch is
    committed every ``trigger_seconds`` while input flows; ``available_now`` processes what
    is pending and stops (used to drain and for catch-up runs).
    """
    spark = source.sparkSession
    configure_session(spark)
    refuse_table_without_checkpoint(spark, paths)
    writer = BatchWriter(table_name, topic, paths, dedupe_across_batches)
    stream = (
        source.filter(F.col("topic") == F.lit(topic))
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", paths.checkpoint)
        .queryName(f"ingest_{table_name}_{topic}")
    )
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif trigger_seconds:
        stream = stream.trigger(processingTime=f"{trigger_seconds} seconds")
    return stream.start()


def drain(query, source: DataFrame, table_name: str, topic: str, paths: IngestPaths, dedupe_across_batches: bool = True) -> None:
    """Stop a running ingest query, then process all pending input once and wait for it."""
    query.stop()
    final = start_ingest(source, table_name, topic, paths, available_now=True, dedupe_across_batches=dedupe_across_batches)
    final.awaitTermination()


def read_table(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The ingested table with its ``_batch_id`` column (a bigint; folder names carry no type)."""
    table = spark.read.parquet(paths.table)
    return table.withColumn(BATCH_COL, F.col(BATCH_COL).cast("long"))


def read_counters(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per-batch counters with the running total of rows written (batches in id order)."""
    from tidemark.operators.scan import running_sum

    counters = spark.read.parquet(paths.counters).drop(BATCH_COL)
    chunk = F.floor(F.col("batch_id") / F.lit(1 << 16))
    out = running_sum(counters, [], ["batch_id"], F.col("rows_written"), chunk, "total_written")
    return out.select("batch_id", "rows_read", "rows_written", "rows_rejected", "total_written", "committed_at")


def read_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The quarantined messages, one per position."""
    return spark.read.parquet(paths.rejects).drop(BATCH_COL)


def positions_held_and_saved(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per partition: the offset after the last written one, the rejects from there on, and the saved position."""
    written = read_table(spark, paths).groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("high_water"))
    saved = spark.read.parquet(paths.offsets).groupBy(F.col("partition").alias("kafka_partition"))
    rejected = read_rejects(spark, paths).join(written, "kafka_partition", "left")
    tail = rejected.filter(F.col("high_water").isNull() | (F.col("kafka_offset") >= F.col("high_water")))
    return (
        saved.agg(F.max("next_offset").alias("saved_next_offset"))
        .join(written, "kafka_partition", "full")
        .join(tail.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("_tail")), "kafka_partition", "full")
        .select("kafka_partition", "high_water", F.coalesce("_tail", F.lit(0)).alias("rejected_tail"), "saved_next_offset")
    )


def start_kafka_ingest(
    spark: SparkSession,
    bootstrap_servers: str,
    table_name: str,
    topic: str,
    paths: IngestPaths,
    resume_points: DataFrame | None = None,
    trigger_seconds: int = 5,
    max_offsets_per_trigger: int | None = None,
):
    """Continuous ingest from a live Kafka topic (needs the spark-sql-kafka package).

    Once the query has a checkpoint, Spark resumes from it and ``resume_points`` is ignored.
    On a first start, ``resume_points`` (``partition, next_offset``, for example
    :func:`tidemark.sources.offsets.resume_points` over another consumer's offset log) sets
    where each partition begins; unlisted partitions start at the earliest offset. Kafka
    delivers each offset once per checkpoint, so the cross-batch position lookup is off.
    """
    from tidemark.sources.offsets import starting_offsets_json
    from tidemark.sources.topic import read_kafka_stream

    starting = "earliest" if resume_points is None else starting_offsets_json(resume_points, topic)
    source = read_kafka_stream(spark, bootstrap_servers, topic, starting, max_offsets_per_trigger)
    return start_ingest(source, table_name, topic, paths, trigger_seconds=trigger_seconds, dedupe_across_batches=False)


# DuckDB SQL stating the positions that an ingest of the topic landed as three files must hold and save.
INGEST_OFFSETS_ROUNDTRIP_SQL = (
    "WITH " + ORDER_LANDINGS_CTE + ", messages AS (" + DECODED_MESSAGES_SQL + "),"
    " marked AS (SELECT *, 1 + max(kafka_offset) FILTER (WHERE reject_reason IS NULL)"
    " OVER (PARTITION BY kafka_partition) AS high_water FROM messages)\n"
    "SELECT kafka_partition, max(high_water) AS high_water,"
    " count(*) FILTER (WHERE high_water IS NULL OR kafka_offset >= high_water) AS rejected_tail,"
    " 1 + max(kafka_offset) AS saved_next_offset FROM marked GROUP BY kafka_partition"
)

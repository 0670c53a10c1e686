"""Each message once, however often and in whatever order it lands.

What was seen is kept as ranges of offsets for each partition, so the state grows with the number of
gaps between them and not with that of messages. A message that lands late fills its gap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import max_before, offset_chunk
from tidemark.streaming import files

SEEN = "topic string, partition int, first bigint, last bigint"
LOG = ["topic", "partition"]
CHUNK_SPAN = 1 << 18  # offsets that one task sorts


def unseen(messages: DataFrame, seen: DataFrame, span: int = CHUNK_SPAN) -> tuple[DataFrame, DataFrame]:
    """The ``messages`` whose position is in no range of ``seen``, one per position; and all ranges afterwards.

    Messages are ranges of one offset. By their first offset, a range or message is new if no earlier
    one reaches it.
    """
    known = seen.select(*LOG, F.col("first").alias("offset"), F.col("last").alias("_last"), F.lit(False).alias("_message"))
    all_ranges = messages.withColumns({"_last": F.col("offset"), "_message": F.lit(True)}).unionByName(known, allowMissingColumns=True)
    order = ["offset", "_message"]
    reached = max_before(all_ranges, LOG, order, F.col("_last"), offset_chunk(F.col("offset"), span), "_reached")
    fresh = reached.filter("_message and (_reached is null or _reached < offset)").select(messages.columns)

    # A range that no earlier one touches starts a joined range, which ends where the next one starts.
    starts = reached.filter("_reached is null or _reached < offset - 1").select(*LOG, "offset", "_reached")
    ends = all_ranges.groupBy(LOG).agg(F.max("_last").alias("_end"))
    following = F.lead("_reached").over(Window.partitionBy(LOG).orderBy("offset"))
    joined = starts.withColumn("_next", following).join(ends, LOG)
    return fresh, joined.select(*LOG, F.col("offset").alias("first"), F.coalesce("_next", "_end").alias("last"))


def ranges_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The ranges that the last batch before ``batch_id`` left below ``path``."""
    files.make_folder(spark, path)
    earlier = spark.read.schema(f"{SEEN}, _batch_id bigint").parquet(path).filter(F.col("_batch_id") < batch_id)
    last = earlier.agg(F.max("_batch_id")).first()[0]
    return earlier.filter(F.col("_batch_id") == F.lit(last)).drop("_batch_id")


class OncePerPosition:
    """A foreachBatch function that hands ``handle(rows, batch_id)`` the messages not seen before.

    The ranges are written after ``handle`` returns, each batch's to its own folder below ``path``. A
    repeated batch starts from those of the batch before it and so hands over the same messages.
    """

    def __init__(self, path: str, handle: Callable[[DataFrame, int], None]):
        self.path, self.handle = path, handle

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh, ranges = unseen(batch, ranges_before(batch.sparkSession, self.path, batch_id))
        self.handle(fresh, batch_id)
        ranges.write.mode("overwrite").parquet(f"{self.path}/_batch_id={batch_id}")


def start_once(source: DataFrame, root: str, handle: Callable[[DataFrame, int], None], trigger_seconds: int | None = 1, available_now: bool = False):
    """Run ``handle`` over a streaming envelope, each position once; state and checkpoint are below ``root``."""
    stream = source.writeStream.foreachBatch(OncePerPosition(f"{root}/seen", handle)).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif trigger_seconds:
        stream = stream.trigger(processingTime=f"{trigger_seconds} seconds")
    return stream.start()

"""A table of rows by key that micro-batches merge into, each rewriting only what it touches.

Keys are hashed to buckets. A batch reads the current rows of the buckets its keys fall into, combines
them with its own and writes these buckets anew, to a folder of its own; the last batch that wrote a
bucket holds its current rows. A repeated batch starts from what earlier batches wrote, so nothing is
merged twice, and a batch that stops halfway changes nothing that readers see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming import files

BUCKETS = 256


class KeyedState:
    def __init__(self, path: str, schema: str, key: str):
        self.path, self.schema, self.key = path, schema, key

    def _table(self, spark: SparkSession, name: str) -> DataFrame:
        files.make_folder(spark, f"{self.path}/{name}")
        columns = {"buckets": "bucket int", "rows": f"{self.schema}, bucket int"}[name]
        return spark.read.schema(f"{columns}, _batch_id bigint").parquet(f"{self.path}/{name}")

    def _current(self, spark: SparkSession, before: int | None, touched: DataFrame | None) -> DataFrame:
        """The rows of all or the ``touched`` buckets as the last batch (``before`` one) left them."""
        index = self._table(spark, "buckets")
        if before is not None:
            index = index.filter(F.col("_batch_id") < before)
        last = index.groupBy("bucket").agg(F.max("_batch_id").alias("_batch_id"))
        if touched is not None:
            last = last.join(touched, "bucket")
        found = [tuple(r) for r in last.select("bucket", "_batch_id").collect()]  # BUCKETS rows at most
        rows = self._table(spark, "rows").filter(F.col("_batch_id").isin(sorted({batch for _, batch in found})))
        last = spark.createDataFrame(found, "bucket int, _batch_id bigint")
        return rows.join(F.broadcast(last), ["bucket", "_batch_id"]).drop("bucket", "_batch_id")

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of all touched buckets by ``combine(current rows, changes)``."""
        spark = changes.sparkSession
        bucket = F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int").alias("bucket")
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/_batch_id={batch_id}")
        changes = spark.read.schema(changes.schema).parquet(f"{self.path}/changes/_batch_id={batch_id}")
        touched = changes.select(bucket).distinct()
        merged = combine(self._current(spark, batch_id, touched), changes).select("*", bucket)
        merged.hint("rebalance", "bucket").sortWithinPartitions("bucket").write.mode("overwrite").parquet(f"{self.path}/rows/_batch_id={batch_id}")
        # What makes the new rows current comes last.
        touched.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/buckets/_batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows of all keys."""
        return self._current(spark, None, None)

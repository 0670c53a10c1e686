"""Append-only tables with one folder per commit."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources import parquet_table


def test_appends_as_of_empty_and_retry(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/landed_orders.parquet").select("order_id", "kafka_partition", "kafka_offset")
    first = landed.filter(F.col("kafka_partition") == 0)
    second = landed.filter(F.col("kafka_partition") == 1)
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp") + "/orders"

    n1 = parquet_table.append(first, path, 1)
    n2 = parquet_table.append(second, path, 2)
    assert (n1, n2) == (first.count(), second.count())
    assert parquet_table.read(spark, path).count() == n1 + n2
    assert parquet_table.read_as_of(spark, path, 1).count() == n1
    assert dict(parquet_table.read(spark, path).dtypes)["_batch_id"] == "bigint"

    assert parquet_table.append(first.limit(0), path, 3) == 0
    assert parquet_table.read(spark, path).select("_batch_id").distinct().count() == 2

    # Retrying commit 2 replaces it instead of adding rows.
    parquet_table.append(second, path, 2)
    assert parquet_table.read(spark, path).count() == n1 + n2


def test_batches_are_committed_one_by_one(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/landed_orders.parquet").select("order_id", "kafka_offset")
    batches = landed.withColumn("_batch_id", F.col("kafka_offset") % 3 + 1)
    sizes = {r["_batch_id"]: r["count"] for r in batches.groupBy("_batch_id").count().collect()}
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp") + "/orders"

    commits = parquet_table.commit_batches(batches, path)
    for last in (1, 2):
        assert next(commits) == last
        assert parquet_table.read(spark, path).count() == sum(sizes[b] for b in range(1, last + 1))
    commits.close()  # stopped before the third commit
    assert parquet_table.read_as_of(spark, path, 1).count() == sizes[1]
    assert parquet_table.read(spark, path).agg(F.max("_batch_id")).first()[0] == 2

    with pytest.raises(FileExistsError):
        next(parquet_table.commit_batches(batches, path))


def test_many_batches_share_files(spark):
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp") + "/orders"
    parquet_table.append(spark.range(5), path, 0)
    batches = spark.range(900).withColumn("_batch_id", F.col("id") % 300 + 1)
    assert list(parquet_table.commit_batches(batches, path)) == list(range(1, 301))
    table = parquet_table.read(spark, path)
    assert table.count() == 905 and parquet_table.read_as_of(spark, path, 10).count() == 35
    assert len(table.inputFiles()) < 50

"""Append-only Parquet tables of commits: ``<table>/_batch_id=<n>``, or many commits in ``<table>/_runs/<run>``.

A single commit is one folder. Writing a batch overwrites only its own folder (dynamic partition
overwrite), so retrying a batch replaces it rather than adding rows, and reading the table
as of commit ``n`` is a partition-pruned filter ``_batch_id <= n``. Many commits at once share a
run of few files, whose folder ``upto-<n>`` names the last one that readers see. There is no snapshot
isolation for concurrent readers and a single writer is assumed; a catalog table format
gives both where it is available.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch_id"
RUNS = "_runs"
UPTO = "upto-"


def append(df: DataFrame, path: str, batch_id: int) -> int:
    """Append ``df`` as commit ``batch_id``; returns the rows written. An empty batch writes nothing."""
    staged = df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
    rows = df.count()
    if rows == 0:
        return 0
    write_batches(staged, path)
    return rows


def write_batches(df: DataFrame, path: str) -> None:
    """Write rows that carry ``_batch_id``: every batch becomes its own commit folder, in one job."""
    (
        df.write.partitionBy(BATCH_COL)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def commit_batches(df: DataFrame, path: str) -> Iterator[int]:
    """Append rows that carry ``_batch_id``, one commit per batch in the order of their ids.

    One job writes all batches to few files that readers don't look at. Each batch is then committed by
    a rename, which shows readers all of its rows at once, and its id is yielded. Whoever stops in
    between leaves whole commits only. A batch that the table already holds raises an error.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex[:12]
    staged, target = f"{path}/_staged-{run}", f"{path}/{RUNS}/{run}"
    # Rows of a batch meet in few files, in order, so that readers of some batches can skip the others.
    df.hint("rebalance", BATCH_COL).sortWithinPartitions(BATCH_COL).write.parquet(f"{staged}/rows")
    ids = spark.read.parquet(f"{staged}/rows").select(F.col(BATCH_COL).cast("long")).distinct()
    if _parts(spark, path):
        held = read(spark, path).join(F.broadcast(ids), BATCH_COL, "left_semi").select(BATCH_COL).first()
        if held:
            raise FileExistsError(f"{path} already holds commit {held[0]}")
    batches = sorted(row[0] for row in ids.collect())
    fs, source = _hadoop(spark, staged)
    fs.mkdirs(_hadoop(spark, f"{staged}/{UPTO}")[1])
    fs.mkdirs(_hadoop(spark, f"{path}/{RUNS}")[1])
    if not fs.rename(source, _hadoop(spark, target)[1]):
        raise FileExistsError(f"{target} could not be added")
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    seen = to_path(f"{target}/{UPTO}")
    for batch_id in batches:
        shown = to_path(f"{target}/{UPTO}{batch_id}")
        if not fs.rename(seen, shown):
            raise FileExistsError(f"commit {batch_id} of {path} could not be added")
        seen = shown
        yield batch_id


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _hadoop(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def _parts(spark: SparkSession, path: str) -> list[DataFrame]:
    """The table's single commits, if there are any, and the committed rows of each run."""
    parts = []
    if any(name.startswith(f"{BATCH_COL}=") for name in _names(spark, path)):
        parts.append(spark.read.parquet(path))
    for run in _names(spark, f"{path}/{RUNS}"):
        last = None
        while last is None:  # a listing can miss the name while it changes
            last = next((name[len(UPTO) :] for name in _names(spark, f"{path}/{RUNS}/{run}") if name.startswith(UPTO)), None)
        rows = spark.read.parquet(f"{path}/{RUNS}/{run}/rows")
        # Before the first commit nothing is compared with a number, and no row is shown.
        parts.append(rows.filter(F.col(BATCH_COL) <= F.lit(int(last) if last else None)))
    return [part.withColumn(BATCH_COL, F.col(BATCH_COL).cast("long")) for part in parts]


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table with its ``_batch_id`` column as a bigint (folder names carry no type)."""
    parts = _parts(spark, path)
    if not parts:
        raise FileNotFoundError(f"{path} holds no commit")
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_as_of(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The table as it stood after commit ``batch_id``."""
    return read(spark, path).filter(F.col(BATCH_COL) <= F.lit(batch_id))


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as Hadoop's class."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the files below ``path`` (file-system metadata only)."""
    fs, p = _hadoop(spark, path)
    return int(fs.getContentSummary(p).getLength())

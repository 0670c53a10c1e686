"""Run one ingest query per active registration, each with its own table folder and checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.materialize import active_targets
from tidemark.schemas import ORDER_TABLE, TABLE_COLUMNS
from tidemark.streaming.ingest import IngestPaths, start_ingest


def _paths(root: str, table_name: str, topic: str) -> IngestPaths:
    return IngestPaths.under(f"{root.rstrip('/')}/{table_name}/{topic}")


def start_registered(
    registry: DataFrame,
    source_for_topic: Callable[[str], DataFrame],
    root: str,
    trigger_seconds: int | None = 5,
    available_now: bool = False,
) -> dict[tuple[str, str], object]:
    """Start an ingest query for every active (table_name, topic) and return them by that pair.

    The registry is a small control table (one row per registration), so its active targets
    are read on the driver to start one query each. Stopped, stopping and errored
    registrations are not run. Each pair gets ``<root>/<table_name>/<topic>/`` for its data,
    quarantine, saved offsets, counters and checkpoint, so topics whose names lead to the same
    table name don't share any of these.
    """
    targets = active_targets(registry).orderBy("table_name", "topic").collect()
    queries = {}
    for t in targets:
        queries[t["table_name"], t["topic"]] = start_ingest(
            source_for_topic(t["topic"]),
            t["table_name"],
            t["topic"],
            _paths(root, t["table_name"], t["topic"]),
            trigger_seconds=trigger_seconds,
            available_now=available_now,
        )
    return queries


def read_registered(spark: SparkSession, root: str, targets: list[tuple[str, str]]) -> DataFrame:
    """Rows of the tables of some (table_name, topic) pairs, labelled with their table name."""
    frames = [
        spark.read.schema(ORDER_TABLE).parquet(_paths(root, name, topic).table).select(F.lit(name).alias("table_name"), *TABLE_COLUMNS)
        for name, topic in targets
    ]
    nothing = spark.createDataFrame([], ORDER_TABLE).select(F.lit("").alias("table_name"), *TABLE_COLUMNS)
    return reduce(DataFrame.unionByName, frames, nothing)

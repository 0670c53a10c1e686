"""Distributed running aggregates over an ordered sequence.

A running max or sum over one ordered partition (all offsets of a topic partition, all
commits of a table) must not become one task holding the whole sequence. These operators
cut the sequence into chunks with a key that grows with the order (offset div span, or the
hour of a commit), aggregate each chunk, run the prefix over the small chunk table, and
finish inside each chunk with a window whose size is bounded by the chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _prefix(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    chunk: Column,
    out: str,
    agg,
    combine,
    inclusive: bool,
    chunk_source: DataFrame | None = None,
) -> DataFrame:
    part = list(partition_by)
    d = df.withColumn("_chunk", chunk).withColumn("_val", value)
    source = d if chunk_source is None else chunk_source.withColumn("_chunk", chunk).withColumn("_val", value)
    chunk_totals = source.groupBy(*part, "_chunk").agg(agg("_val").alias("_chunk_val"))
    earlier_chunks = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunk_totals.select(*part, "_chunk", agg("_chunk_val").over(earlier_chunks).alias("_before_chunk"))
    upper = Window.currentRow if inclusive else -1
    in_chunk = Window.partitionBy(*part, "_chunk").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, upper)
    d = d.withColumn("_in_chunk", agg("_val").over(in_chunk))
    d = d.join(chunk_prefix, on=[*part, "_chunk"], how="left")
    return d.withColumn(out, combine(F.col("_before_chunk"), F.col("_in_chunk"))).drop(
        "_chunk", "_val", "_before_chunk", "_in_chunk"
    )


def max_before(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    chunk: Column,
    out: str,
    chunk_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: greatest ``value`` over rows strictly earlier in ``order_by`` within ``partition_by``.

    NULL for the first row. ``chunk`` must not decrease along ``order_by``. Works for any
    orderable value, including structs, so "the previous row" is ``max_before`` of a struct
    led by the order key.

    A maximum ignores repeated rows, so the chunk maxima may come from ``chunk_source``: the
    same rows before copies were removed (a cheap partial aggregate over the raw input)
    instead of a second pass over the de-duplicated ``df``.
    """
    return _prefix(
        df, partition_by, order_by, value, chunk, out, F.max, F.greatest, inclusive=False, chunk_source=chunk_source
    )


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    chunk: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: sum of ``value`` over this and all earlier rows in ``order_by`` within ``partition_by``."""

    def add(before: Column, within: Column) -> Column:
        return F.coalesce(before, F.lit(0)) + within

    return _prefix(df, partition_by, order_by, value, chunk, out, F.sum, add, inclusive=True)


def offset_chunk(offset: Column, span: int) -> Column:
    """Chunk key for an offset order: consecutive runs of ``span`` offsets."""
    return F.floor(offset / F.lit(span))

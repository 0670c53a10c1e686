"""Mix sources to target weights by repeating or thinning out their documents.

Sizes are summed per source, targets follow from weights and a budget, and the ratio of target
to size is the source's repetition rate. Every document is taken ``floor(rate)`` times, and once
more with a probability equal to the fraction, drawn from a hash of its id: reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import uniform
from tidemark.session import stored

# Draws that each source chooses from.
SEEDS = 16


def source_targets(
    docs: DataFrame, weights: Sequence[float], share: float, max_rate: float, source: str = "source", size: str = "size"
) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target``.

    Sources in code-point order, null last, take the weights in turn, repeating them. They
    divide ``share`` times the total size by weight. No target exceeds ``max_rate`` times its
    source's size; what a source cannot take is shared among the others by weight. An empty
    source has target 0.
    """
    order = [F.col("source").asc_nulls_last()]
    sizes = (
        docs.groupBy(F.col(source).alias("source"))
        .agg(F.sum(size).cast("long").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(*order)) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_rate)))
    )
    # The common level (target per unit of weight) is where the sources that fill up first are
    # full and the others share the rest. These windows run over one row per source.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = sizes.withColumn("level", rest / F.sum("weight").over(after))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return levels.withColumn("common", F.max(open_level).over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("common") * F.col("weight"), F.col("most")).alias("target"),
    )


def repetitions(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    max_rate: float = 2.0,
    source: str = "source",
    size: str = "size",
    key: str = "doc_id",
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``size`` is a column of non-negative sizes. Rows that repeat a key share its draw. No row is
    taken more than ``ceil(max_rate)`` times.
    """
    # Stored, the small table of sources has a known size, by which the planner may broadcast it.
    targets = stored(source_targets(docs, weights, share, max_rate, source, size), "mix-targets")
    rated = _with_sources(docs, source, targets)
    # By chance a small source may miss its target by far, so it takes the best of some seeds.
    totals = [F.sum(F.col(size) * _copies(F.lit(seed + i), key)) for i in range(SEEDS)]
    misses = F.array(*[F.struct(F.abs(t - F.max("_mix_target")).alias("miss"), F.lit(seed + i).alias("seed")) for i, t in enumerate(totals)])
    seeds = rated.groupBy(F.col(source).alias("source")).agg(F.array_min(misses)["seed"].alias("seed"))
    chosen = stored(targets.join(seeds, targets["source"].eqNullSafe(seeds["source"])).select(targets["*"], "seed"), "mix-seeds")
    return (
        _with_sources(docs, source, chosen)
        .withColumns({"source_size": F.col("_mix_size"), "target": F.col("_mix_target"), "copies": _copies(F.col("_mix_seed"), key)})
        .drop("_mix_source", "_mix_size", "_mix_target", "_mix_seed")
    )


def _with_sources(docs: DataFrame, source: str, sources: DataFrame) -> DataFrame:
    names = {"source": "_mix_source", "source_size": "_mix_size", "target": "_mix_target", "seed": "_mix_seed"}
    return docs.join(sources.withColumnsRenamed(names), F.col(source).eqNullSafe(F.col("_mix_source")))


def _copies(seed: Column, key: str) -> Column:
    rate = F.when(F.col("_mix_size") > 0, F.col("_mix_target") / F.col("_mix_size")).otherwise(0.0)
    return (F.floor(rate) + (uniform(seed, F.col(key)) < rate - F.floor(rate)).cast("int")).cast("int")


def repeated(docs: DataFrame) -> DataFrame:
    """Each row ``copies`` times, without that column."""
    return docs.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copies")

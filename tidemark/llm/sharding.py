"""Deal documents into shards that all hold the same mixture of sources.

Each source's rows are shuffled by a seeded hash and ranked. A row's fractional rank says how far
down its source it stands, so sorting all rows by it interleaves the sources in proportion, and
equal cuts of that order are shards with equal row counts and the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import uniform
from tidemark.session import stored

# Ranks are counted within this many equal stretches of [0, 1), so that no task sorts a whole
# source: a stretch holds about 1/16384 of its rows.
STRETCHES = 1 << 14


def ranked(rows: DataFrame, place: str, order: list[str], group: str | None = None) -> DataFrame:
    """``rows`` with ``_place`` (from 0) and ``_of``, the rank by ``order`` and number of rows in ``group``.

    ``order`` starts with ``place``, a column of numbers in [0, 1) that are spread evenly.
    """
    keyed = rows.withColumns(
        {"_group": F.col(group) if group else F.lit(0), "_stretch": F.floor(F.col(place) * STRETCHES).cast("int")}
    )
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        keyed.groupBy("_group", "_stretch")
        .agg(F.count("*").alias("_count"))
        .select(
            F.col("_group").alias("_in"),
            F.col("_stretch").alias("_at"),
            F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_count").over(whole).alias("_of"),
        )
    )
    within = Window.partitionBy("_group", "_stretch").orderBy(*order)
    return (
        keyed.withColumn("_rank", F.row_number().over(within) - 1)
        .join(counts, F.col("_group").eqNullSafe(F.col("_in")) & (F.col("_stretch") == F.col("_at")))
        .withColumn("_place", F.col("_before") + F.col("_rank"))
        .drop("_group", "_stretch", "_rank", "_in", "_at", "_before")
    )


def interleaved_shards(docs: DataFrame, n_shards: int, source: str = "source", key: str = "doc_id", seed: int = 29) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the gapless place in it from 0.

    Row counts differ by one at most, and so do a source's from shard to shard, but for rounding.
    Rows without a source form a source of their own. Rows with equal keys are shuffled next to
    each other in no fixed order among themselves. Columns of ``docs`` named ``shard`` or ``slot``
    are replaced; names that start with an underscore are reserved.
    """
    shuffled = stored(docs.withColumn("_draw", uniform(seed, F.col(key))), "shards-shuffled")
    in_source = ranked(shuffled, "_draw", ["_draw", key], source)
    fraction = (F.col("_place") + uniform(seed + 1, F.col(source))) / F.col("_of")
    placed = stored(in_source.withColumn("_fraction", fraction).drop("_place", "_of"), "shards-placed")
    ordered = ranked(placed, "_fraction", ["_fraction", source, "_draw", key])
    return _cut(ordered, n_shards).drop("_draw", "_fraction", "_place", "_of")


def _cut(ordered: DataFrame, n_shards: int) -> DataFrame:
    """Equal cuts: shard s begins at the first rank with ``_place * n_shards >= s * _of``."""
    shard = F.expr(f"(_place * {n_shards}L) div _of")
    begin = F.expr(f"(shard * _of + {n_shards - 1}) div {n_shards}L")
    return ordered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - begin)

"""Near-duplicate documents by one-permutation MinHash, confirmed on their full shingle sets.

1. Documents with equal shingle sets form a class, and one of them stands for it from here on.
2. One hash of every shingle fills all bins of a sketch: a bin keeps the least hash that falls into
   it. Empty bins borrow from others in an order that is fixed for each bin and the same for all
   documents. Groups of bins are the bands.
3. Documents that agree in a band share a bucket. In each bucket one document is the hub, and only
   the pairs of hub and member are compared, so that a bucket of n yields n - 1 pairs.
4. Pairs that reach the threshold on their full sets are links. Hubs leave their bucket.
5. Buckets whose members are of several components may still hide links. Their members are dealt
   anew, by their rarest shingles: two sets above the threshold share one of these. Texts that have
   only a template in common do not meet again, so a large family of them costs no pairs.
6. These buckets get hubs too, four times as many each round, until each is of one component or
   has no pair left to compare.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text import uniform, words
from tidemark.session import stored

BINS = 256
ROWS = 8
BANDS = BINS // ROWS

# Ids of documents to compare, up to this many, are sent to every executor (16 bytes each).
BROADCAST_ROWS = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingles(text: Column, size: int) -> Column:
    """Sorted distinct hashes of all runs of ``size`` words, A to Z in lower case.

    A text with fewer words is one shingle; one without words or a null has none.
    """
    found = words(F.translate(text, UPPER, LOWER))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, size)))).otherwise(F.array().cast("array<bigint>"))

    # A one-element array names the words once, so that they are not split anew for each shingle.
    return F.sort_array(F.array_distinct(F.flatten(F.transform(F.array(found), hashed))))


def _order_of_bins() -> np.ndarray:
    """For every bin, the order in which it tries the others when it is empty."""
    random = np.random.default_rng(11)
    return np.stack([random.permutation(BINS) for _ in range(BINS)])


def sketches(minima: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each document, given the least hashes of its filled bins."""
    sizes = np.array([len(m) for m in minima])
    flat = np.concatenate(minima).astype(np.int64).view(np.uint64)
    rows = np.repeat(np.arange(len(minima)), sizes)
    values, filled = np.zeros((len(minima), BINS), np.uint64), np.zeros((len(minima), BINS), bool)
    at = (flat >> np.uint64(56)).astype(np.int64)
    values[rows, at], filled[rows, at] = flat, True
    order, (row, empty) = _order_of_bins(), np.nonzero(~filled)
    for attempt in range(BINS):
        if not len(row):
            break
        source = order[empty, attempt]
        found = filled[row, source]
        values[row[found], empty[found]] = values[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    return values


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(minima: pd.Series) -> pd.Series:
    """A key for each band of a sketch; null for a document without shingles."""
    keys, some = pd.Series([None] * len(minima), dtype=object), minima.str.len() > 0
    if some.any():
        mixed = np.zeros((int(some.sum()), BANDS), np.uint64)
        for part in np.moveaxis(sketches(minima[some].to_list()).reshape(-1, BANDS, ROWS), 2, 0):
            mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        mixed += np.arange(BANDS, dtype=np.uint64)
        keys[some.to_numpy()] = pd.Series(list(mixed.view(np.int64)), index=np.flatnonzero(some))
    return keys


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``links`` (a, b).

    In each round every node joins its smallest neighbour and, through it, the end of that chain.
    Links between joined nodes vanish. Two rounds halve the nodes at least, however long the chains.
    """
    spark, labels = links.sparkSession, None
    left = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    while labels is None or not left.isEmpty():
        both = left.union(left.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("to")), "joined")
        moving = True
        while moving:
            jump = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
            step = stored(step.join(jump, "to").select("node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "step")
            moving = not step.filter("moved").isEmpty()
            step = step.drop("moved")
        if labels is None:
            labels = step.select("node", F.col("to").alias("component"))
        else:
            moved = step.withColumnsRenamed({"node": "component"})
            labels = stored(labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = reduce(
            lambda rows, end: rows.join(step.withColumnsRenamed({"node": end, "to": f"new_{end}"}), end), ("a", "b"), left
        )
        left = stored(ends.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).filter("a <> b").distinct(), "links")
    return labels


def _sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node`` and ``set``, the shingles of its text, for the nodes in ``ids``."""
    ids = stored(ids.select("node").distinct(), "compared")
    few = ids.count() <= BROADCAST_ROWS
    wanted = docs.join(F.broadcast(ids) if few else ids, "node")
    return stored(wanted.select("node", shingles(F.col("text"), size).alias("set")), "sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share ``percent`` of their union at least."""
    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, size)
    a, b = (sets.toDF(end, f"set_{end}") for end in ("a", "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return pairs.join(b, "b").join(a, "a").withColumn("common", common).filter(100 * F.col("common") >= percent * union).select("a", "b")


def _by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets of sets that share one of their rarest shingles and are of similar size.

    Sets of a and b shingles above the threshold share p (a + b) / (100 + p) at least. If all sets
    are sorted alike, the first shingle that two of them share stands early enough in both to leave
    room for so many. ``place`` is where the shingle stands, rare ones first. Sizes are in levels,
    and each pair of levels has buckets of its own, since the room depends on both sizes.
    """
    rows = sets.select("node", F.size("set").cast("long").alias("n_shingles"), F.explode("set").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    by_count = Window.partitionBy("node").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    placed = rows.join(counts, "shingle", "left").withColumn("place", F.row_number().over(by_count).cast("long"))

    step = float(np.log(100 / percent)) / 4
    level = lambda n: F.floor(F.log(n) / step)
    n, own = F.col("n_shingles"), F.col("level")
    # One level more on both sides, and a little less than the least size, allow for rounding.
    dealt = placed.filter("n > 1").withColumn("level", level(n)).withColumn("other", F.explode(F.sequence(own - 5, own + 5)))
    least = F.greatest(F.exp(F.col("other") * step) * (1 - 1e-9), n * (percent / 100) * (1 - 1e-9))
    room = (100 + percent) * (n - F.col("place") + 1) >= percent * (n + least)
    bucket = F.xxhash64("shingle", F.least("level", "other"), F.greatest("level", "other"))
    return dealt.filter(room).select(bucket.alias("bucket"), "node", "n_shingles", "place")


def _with_hubs(buckets: DataFrame, labels: DataFrame | None, attempt: int) -> DataFrame:
    """The members of buckets that hold several components, with ``component`` and ``is_hub``.

    The first hub is the smallest node. Later ones are chosen by a hash of the node, so that the
    buckets of similar documents choose the same ones: about 4 ** ``attempt``, and one at least.
    """
    current = buckets.withColumn("component", F.col("node"))
    if labels is not None:
        named = labels.select("node", F.col("component").alias("joined"))
        current = buckets.join(named, "node", "left").withColumn("component", F.coalesce("joined", "node")).drop("joined")
    order = uniform(attempt, F.col("node")) if attempt else F.lit(0.0)
    current = current.withColumn("order", order)
    mixed = (
        current.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("order", "node")).alias("first"))
        .filter("low <> high")
        .select("bucket", "n", "first")
    )
    chosen = F.col("node") == F.col("first.node")
    if attempt:
        chosen |= F.col("order") * F.col("n") < 4**attempt
    return current.join(mixed, "bucket").select("bucket", "node", "n_shingles", "place", "component", chosen.alias("is_hub"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest key connected with it) and ``kept``
    (whether that is its own) for every row of ``docs``.

    Texts are linked if the sets of their ``size``-word shingles share ``percent`` % of their union
    at least. A text without words is linked with nothing. Rows with one key are one document.
    A row without key belongs to its text's component, and is kept if that has no key at all.
    """
    documents = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    hashed = documents.select("id", shingles(F.col("text"), size).alias("set"))
    top = lambda x: F.shiftrightunsigned(x, 56)
    minima = F.filter("set", lambda x, i: (i == 0) | (top(x) != top(F.get("set", i - 1))))
    sketched = hashed.select(
        "id",
        F.size("set").cast("long").alias("n_shingles"),
        F.struct(F.xxhash64("set"), F.xxhash64(F.lit(1), "set")).alias("print"),
        band_keys(minima).alias("bands"),
    )
    rows = stored(sketched, "sketches")
    some = rows.filter("n_shingles > 0")
    classes = some.groupBy("n_shingles", "print").agg(F.min("id").alias("node"))
    classes = stored(classes, "classes")
    standing = some.join(classes.select("node").distinct(), F.col("id") == F.col("node"))
    members = standing.select("node", "n_shingles", F.lit(1).cast("long").alias("place"), F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = stored(members.join(shared, "bucket"), "buckets")
    texts = documents.withColumnRenamed("id", "node")

    labels, links, tried, attempt = None, None, None, 0
    while attempt == 0 or not buckets.isEmpty():
        current = stored(_with_hubs(buckets, labels, attempt), "members")
        hubs = current.filter("is_hub").select("bucket", *[F.col(c).alias(f"hub_{c}") for c in ("node", "component", "n_shingles", "place")])
        # The most that both can share if nothing before their places is common.
        most = F.least(F.col("n_shingles") - F.col("place"), F.col("hub_n_shingles") - F.col("hub_place")) + 1
        alike = (100 + percent) * most >= percent * (F.col("n_shingles") + F.col("hub_n_shingles"))
        pairs = (
            current.join(hubs, (current["bucket"] == hubs["bucket"]) & (F.col("component") != F.col("hub_component")) & alike)
            .select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b"))
            .distinct()
        )
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = stored(_confirmed(pairs, texts, size, percent), "confirmed")
        if labels is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = components(links)
        rest = current.filter("not is_hub")
        if attempt == 0:
            open_buckets = _with_hubs(rest.select("bucket", "node", "n_shingles", "place"), labels, 0)
            rest = _by_rare_shingles(_sets(open_buckets, texts, size), percent)
        buckets = stored(rest.select("bucket", "node", "n_shingles", "place"), "buckets")
        attempt += 1
    named = classes.join(labels, "node", "left").select("n_shingles", "print", F.coalesce("component", "node").alias("component"))
    joined = rows.join(named, ["n_shingles", "print"], "left").withColumn("component_id", F.coalesce("component", "id"))
    return joined.select(
        F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )

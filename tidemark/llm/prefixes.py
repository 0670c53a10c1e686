"""The tree of beginnings that conversations share, counted by ROLLUP.

A conversation is a row with one column per turn, which names the turn's role and text. ROLLUP over
these columns gives all prefixes at once, and ``grouping_id`` the length of each. Conversations longer
than the columns go on in a further block of columns, keyed by the node that they have reached, as
long as they share that node with others; alone, the rest of a conversation is a chain of nodes of
its own. A second ROLLUP over the nodes sums each subtree, from the last block to the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import n_words
from tidemark.session import stored

TURNS = "array<struct<print: binary, words: bigint>>"
FIRST_WIDTH, WIDEST = 8, 32  # turns in the first block; each further block is twice as wide, up to this


def _rolled_up(rows: DataFrame, width: int, *sums: Column) -> DataFrame:
    """``sums`` for every ``start`` and prefix (``path``) of the column ``turns``, with its length ``level``."""
    columns = [F.get("turns", F.lit(i)).alias(f"t{i}") for i in range(width)]
    values = [c for c in rows.columns if c not in ("start", "turns")]
    rolled = rows.select("start", *columns, *values).rollup("start", *[f"t{i}" for i in range(width)])
    sums = rolled.agg(F.grouping_id().alias("grouping"), *sums)
    sums = sums.filter(F.col("grouping") < 1 << width).withColumn("level", width - F.bit_count("grouping"))
    path = F.slice(F.array(*[f"t{i}" for i in range(width)]), 1, F.col("level"))
    # A prefix that ends in a null is that of a conversation which has fewer turns.
    whole = (F.col("level") == 0) | F.get("path", F.col("level") - 1).isNotNull()
    return sums.withColumn("path", path).filter(whole).drop("grouping", *[f"t{i}" for i in range(width)])


def _block(turns: DataFrame, current: DataFrame, base: int, width: int) -> tuple[DataFrame, DataFrame]:
    """The nodes at the depths from ``base`` to ``base + width``, and the node each conversation reaches there."""
    here = turns.filter(F.col("place").between(base + 1, base + width)).groupBy("key")
    listed = F.transform(F.sort_array(F.collect_list(F.struct("place", "turn"))), lambda t: t["turn"])
    rows = current.join(here.agg(listed.alias("turns")), "key", "left")
    rows = stored(rows.withColumn("turns", F.coalesce("turns", F.array().cast(TURNS))), "prefix-block")
    nodes = _rolled_up(rows, width, F.min("key").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("longest"))
    if base:  # where a later block starts, its conversations are only those that go on
        nodes = nodes.withColumn("conv_id", F.when(F.col("level") == 0, F.col("start")).otherwise(F.col("conv_id")))
    nodes = stored(nodes, "prefix-nodes")
    ends = nodes.select("start", F.col("path").alias("turns"), F.col("conv_id").alias("at"), "n_convs")
    return nodes, stored(rows.join(ends, ["start", "turns"]).select("key", "length", "at", "n_convs"), "prefixes-reached")


def _sums(nodes: DataFrame, below: DataFrame | None, base: int, width: int) -> DataFrame:
    """``saved`` and ``n_leaves`` of the subtree of every prefix in a block, given those of the next block."""
    last = F.get("path", F.col("level") - 1)["words"]
    saved = F.when(F.col("level") > 0, (F.col("n_convs") - 1) * last).otherwise(0)
    # A conversation alone at the end of the block goes on to one leaf.
    leaf = (F.col("longest") == base + F.col("level")) | ((F.col("level") == width) & (F.col("n_convs") == 1))
    own = nodes.filter("level > 0") if base else nodes
    own = own.withColumns({"saved": saved, "leaves": leaf.cast("long")})
    if below is not None:
        deeper = below.filter("level = 0").select(F.col("start").alias("conv_id"), F.lit(width).alias("level"), F.col("saved").alias("more"), F.col("n_leaves").alias("others"))
        own = own.join(deeper, ["conv_id", "level"], "left").withColumns(
            {"saved": F.col("saved") + F.coalesce("more", F.lit(0)), "leaves": F.col("leaves") + F.coalesce("others", F.lit(0))}
        )
    rows = own.select("start", F.col("path").alias("turns"), "conv_id", "saved", "leaves")
    sums = F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"), F.min("conv_id").alias("conv_id")
    return stored(_rolled_up(rows, width, *sums), "prefix-sums")


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of all conversations' prefixes, and where each conversation ends.

    A node is a sequence of turns (role and text) that some conversation starts with; its members are
    all that do. It is named by its smallest member (``conv_id``) and ``depth``, its number of turns.
    Further columns: ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, itself included) and ``saved_tokens``, the words that needn't be
    read again if its subtree is read once. The second table has ``conv_id`` and ``depth`` of the node
    at which each conversation, ``ending``, ends.

    Turns stand in order of ``turn``, nulls first, then of role and text; a null role or text counts
    as an empty one. ``conversations`` names those without turns, which end at the root. Rows without
    key take no part.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.asc_nulls_first("at"), "role", "text"))
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    named = F.struct(F.unhex(F.md5(content.cast("binary"))).alias("print"), n_words(F.col("text")).alias("words"))
    rows = stored(rows.dropna(subset="key").select("key", place.alias("place"), named.alias("turn")), "conversation-turns")
    lengths = rows.groupBy("key").agg(F.max("place").alias("length"))
    if conversations is not None:
        ids = conversations.select(F.col(key).alias("key")).dropna().distinct()
        lengths = ids.join(lengths, "key", "full").select("key", F.coalesce("length", F.lit(0)).alias("length"))

    blocks, base, width, current = [], 0, FIRST_WIDTH, lengths.withColumn("start", F.lit(0).cast("long"))
    while not blocks or not current.isEmpty():
        nodes, reached = _block(rows, current, base, width)
        blocks.append((nodes, reached, base, width))
        base, width = base + width, min(2 * width, WIDEST)
        current = reached.filter((F.col("length") > base) & (F.col("n_convs") > 1)).select("key", "length", F.col("at").alias("start"))

    below, parts, ends = None, [], []
    for nodes, reached, base, width in reversed(blocks):
        below = _sums(nodes, below, base, width)
        parents = nodes.select("start", (F.col("level") + 1).alias("level"), F.col("path").alias("before"), F.col("conv_id").alias("parent_conv_id"))
        known = nodes.filter("level > 0") if base else nodes
        known = known.withColumn("before", F.slice("path", 1, F.greatest(F.col("level") - 1, F.lit(0))))
        known = known.join(parents, ["start", "level", "before"], "left").join(below.select("conv_id", "level", "saved", "n_leaves"), ["conv_id", "level"])
        parts.append(known.select("conv_id", (F.col("level") + base).alias("depth"), "parent_conv_id", "n_convs", "n_leaves", F.col("saved").alias("saved_tokens")))
        end = base + width
        alone = reached.filter((F.col("length") > end) & (F.col("n_convs") == 1))
        chain = alone.select("key", F.explode(F.sequence(F.lit(end + 1), "length")).alias("depth"))
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        parts.append(chain.select("key", "depth", "key", one, one, none))
        ends.append(reached.filter(F.col("length") <= end).select("at", "length", "key"))
        ends.append(alone.select("key", "length", "key"))
    nodes = stored(reduce(DataFrame.union, parts), "prefix-tree")
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    tree = nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"
    )
    return tree, reduce(DataFrame.union, ends).toDF("conv_id", "depth", "ending").withColumn("depth", F.col("depth").cast("long"))

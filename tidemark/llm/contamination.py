"""Words of documents that also stand in benchmark items, found by winnowing.

A window is a run of ``span`` words of an item. All shorter runs of words in it, of one length, are hashed, and the
least hash is its fingerprint. Windows next to each other mostly share one, so a document has far
fewer fingerprints than words, and yet every window that occurs in it has its fingerprint there.

1. The distinct fingerprints of each document meet those of the items.
2. In texts that share one, every window is compared with the items' windows by a second hash over
   all its words.
3. Windows that occur are extended to the words they cover.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
HITS = "array<struct<start: int, end: int>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and other characters beyond ASCII, A to Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _named(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _runs(values: Column, size: int, join) -> Column:
    """One value for every run of ``size`` elements; an empty array if there are fewer.

    ``join`` makes one of two. Runs are made of two shorter ones, which may overlap, so that their
    size doubles with each pass.
    """
    width = 1
    while width < size:
        step = min(width, size - width)
        values = _named(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), lambda a, b: join(a, b)))
        width += step
    return _named(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (size - 1), F.lit(0))))


def _hashed(found: Column) -> Column:
    return F.transform(found, lambda word: F.xxhash64(word))


def fingerprints(hashes: Column, span: int) -> Column:
    """The least hash of a gram in each window of ``span`` words, in order, given the words' hashes."""
    gram = (2 * span + 1) // 3
    return _runs(_runs(hashes, gram, F.xxhash64), span - gram + 1, F.least)


def _windows(rows: DataFrame, text: str, span: int) -> DataFrame:
    """``rows`` with ``start``, ``fingerprint`` and ``content`` (a hash of all words) of every window."""
    both = lambda f, c: F.struct(f.alias("fingerprint"), c.alias("content"))
    found = _named(_hashed(words(F.col(text))), lambda h: F.zip_with(fingerprints(h, span), _runs(h, span, F.xxhash64), both))
    keep = [c for c in rows.columns if c != text]
    return rows.select(*keep, F.posexplode(found).alias("start", "window")).select(*keep, "start", "window.*")


def _item_windows(items: DataFrame, text: str, item: str, span: int) -> tuple[DataFrame, list[int]]:
    """Every distinct window of the items with its ``owners``, and the sizes that windows have.

    ``owner_set`` names equal lists of owners, so that a window of many items needn't carry them.
    """
    sized = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    sized = sized.withColumn("size", F.least(F.size(words(F.col("text"))), F.lit(span))).filter("size > 0")
    sizes = sorted(r["size"] for r in sized.select("size").distinct().collect())  # ``span`` values at most
    if not sizes:
        return None, []
    opened = reduce(DataFrame.unionByName, [_windows(sized.filter(F.col("size") == n), "text", n) for n in sizes])
    owners = opened.groupBy("size", "fingerprint", "content").agg(F.sort_array(F.collect_set("item")).alias("owners"))
    return stored(owners.withColumn("owner_set", F.xxhash64("owners")), "item-windows"), sizes


def _hits(texts: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """The windows of ``size`` words that occur both in ``texts`` and among the ``known`` ones."""
    distinct = F.array_distinct(fingerprints(_hashed(words(F.col("text"))), size))
    prints = texts.select("print", F.explode(distinct).alias("fingerprint"))
    suspects = prints.join(known.select("fingerprint").distinct(), "fingerprint", "left_semi").select("print").distinct()
    opened = _windows(texts.join(stored(suspects, "suspect-texts"), "print", "left_semi"), "text", size)
    hit = F.struct("start", (F.col("start") + (size - 1)).alias("end")).alias("hit")
    return opened.join(known, ["fingerprint", "content"]).select("print", hit, "owner_set")


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", span: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a window that occurs in an item), ``hits``
    (``start`` and ``end`` of each such window, in words from 0) and ``items`` (the items' ids as
    sorted strings).

    A window is ``span`` consecutive words of an item, or all words of a shorter one. An item
    without words has none; one without id marks words, but isn't listed. Rows of ``docs`` with one
    text get one result; a null text has no words.
    """
    print_ = F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))
    texts = docs.select(print_.alias("print"), F.col(text).alias("text"))
    windows, sizes = _item_windows(items, text, item, span)
    results = docs.drop("n_words", "n_hit", "hits", "items").withColumns({"_print": print_, "n_words": F.size(words(F.col(text))).cast("long")})
    if not sizes:
        nothing = {"n_hit": F.lit(0).cast("long"), "hits": F.array().cast(HITS), "items": F.array().cast("array<string>")}
        return results.withColumns(nothing).drop("_print")

    found = [_hits(texts, windows.filter(F.col("size") == size).drop("size"), size) for size in sizes]
    of_text = reduce(DataFrame.union, found).groupBy("print").agg(
        F.sort_array(F.collect_set("hit")).alias("hits"), F.sort_array(F.collect_set("owner_set")).alias("owner_sets")
    )
    of_text = stored(of_text, "contaminated-texts")
    owner_sets = of_text.select("owner_sets").distinct().withColumn("owner_set", F.explode("owner_sets"))
    listed = owner_sets.join(windows.select("owner_set", "owners").distinct(), "owner_set")
    named = listed.select("owner_sets", F.explode_outer("owners").alias("owner")).groupBy("owner_sets").agg(F.sort_array(F.collect_set("owner")).alias("items"))
    joined = results.join(of_text.withColumnRenamed("print", "_print"), "_print", "left").join(stored(named, "contaminating-items"), "owner_sets", "left")
    none = {"hits": F.coalesce("hits", F.array().cast(HITS)), "items": F.coalesce("items", F.array().cast("array<string>"))}
    return joined.withColumns(none).withColumn("n_hit", _covered(F.col("hits"))).drop("_print", "owner_sets")


def _covered(hits: Column) -> Column:
    """Number of words in any of the sorted ``hits``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))

    def add(seen: Column, hit: Column) -> Column:
        new = F.greatest(hit["end"] - F.greatest(seen["last"], hit["start"] - 1), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["last"], hit["end"]).alias("last"))

    return F.aggregate(hits, start, add, lambda seen: seen["n"])

"""Benchmark words in documents against a brute-force search."""

import re

from tidemark.llm import contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def search(text, items, span):
    found, hit, hits, names = words(text), set(), set(), set()
    for name, item in items:
        item = words(item)
        size = min(span, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for start in range(len(found) - size + 1 if size else 0):
            if tuple(found[start : start + size]) in windows:
                hit |= set(range(start, start + size))
                hits.add((start, start + size - 1))
                names |= {str(name)} if name is not None else set()
    return len(found), len(hit), sorted(hits), sorted(names)


def test_windows_and_short_items(spark):
    # Made-up texts: passages at the edges, in other case, too short by a word, very long, and copies.
    passage = "Alpha beta, gamma-delta 7 épsilon zeta eta theta iota kappa lambda mu"
    items = [(1, passage), (1, passage), (10, passage + " nu xi"), (2, "two words"), (3, "Ω"), (4, "..."), (5, None), (None, "no name at all")]
    long = " ".join(f"w{i % 977}" for i in range(40_000))
    texts = [None, "", "?!", passage, passage.upper(), "x " + passage[:59] + " y", passage.replace("7", "8"), long, long + " " + passage, long + " " + passage]
    texts += ["two  WORDS two words", "two", "ω Ω", "no name at all", " ".join([passage] * 3)]
    docs = spark.createDataFrame([(i if i % 5 else None, t, i, "own") for i, t in enumerate(texts)], "doc_id long, text string, row int, hits string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.row: (r.n_words, r.n_hit, [tuple(h) for h in r.hits], r["items"]) for r in contamination.contamination(docs, table, span=10).collect()}
    assert got == {i: search(t, items, 10) for i, t in enumerate(texts)}


def test_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "One two")], "item_id long, text string")
    assert contamination.contamination(no_docs, items).count() == 0
    rows = contamination.contamination(odd_docs, items.limit(0)).collect()
    assert len(rows) == odd_docs.count() and all(r.n_hit == 0 and r.hits == [] and r["items"] == [] for r in rows)

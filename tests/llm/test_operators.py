"""Each operator against a brute-force version, an exact round trip or held-out labels."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark import work_dir
from tidemark.llm import archive, extraction, mixing, neardup, packing, queries, ranking, rules, sharding, topk
from tidemark.llm.text import n_words
from tidemark.session import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_meets_targets(spark, odd):
    rows = queries.mix_sources(spark, odd).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    level = {s: target[s] / (3, 1, 2)[i % 3] for i, s in enumerate(order) if target[s] < 2 * sizes[s] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    for s in sizes:
        assert target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.1 * target[s]


def test_mix_of_odd_rows(odd_docs, no_docs):
    sized = odd_docs.withColumn("size", n_words(F.col("text")))
    mixed = mixing.repetitions(sized, (3, 1, 2)).collect()
    assert len(mixed) == 9 and all(0 <= r.copies <= 2 for r in mixed)
    assert mixing.repetitions(no_docs, (3, 1, 2)).count() == 0


def test_archive_round_trip(spark):
    pages = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "x" * 100_000}
    df = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y" if i % 2 else None, t) for i, t in pages.items()], "page_id long, url string, html string")
    folder = work_dir(spark, "archive-test")
    archive.write_archive(df, folder)
    records = archive.read_archive(spark, folder)
    got = {r.record_id: r for r in records.withColumn("record", archive.record_bytes(records)).collect()}
    for i, text in pages.items():
        payload = (text or "").encode()
        assert bytes(got[i].payload) == payload and got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, block = bytes(got[i].record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and b"\r\nX: y" not in head
        assert block == (b"" if i in (3, 4) else payload) + b"\r\n\r\n"
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_top_k(spark):
    random = np.random.default_rng(1)
    vectors = [*random.integers(-50, 50, (300, 20)).tolist(), *[[5] * 20] * 50, [], [7]]
    df = spark.createDataFrame([(i, [float(x) for x in v], i % 25 == 0) for i, v in enumerate(vectors)], "vec_id long, vector array<double>, asks boolean")
    got = defaultdict(list)
    for r in topk.top_k(df, "asks", k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    for q in range(0, len(vectors), 25):
        assert got[q] == sorted((-product(vectors[q], v), i) for i, v in enumerate(vectors) if i != q)[:5]
    assert topk.top_k(df.limit(0), "asks").count() == 0


def test_extraction(spark):
    # Made-up pages: the slogan is the host's template, the rest differs from page to page.
    page = "<body><div>Slogan of the site</div><div><p>Text {0} &amp; more<br>of it</p><p>End  {0}</div><div class='comments'>Me too {0}</div><script>'<p>'</script>"
    rows = [(i, f"https://h.example/{i}", page.format(i * 7919)) for i in range(12)] + [(90, None, None), (91, "https://h.example/x", "<p>unclosed <b>text"), (92, "u", "")]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i * 7919} & more of it\nEnd {i * 7919}" for i in range(12)} | {90: "", 91: "unclosed text", 92: ""}


def test_extraction_keeps_articles_of_any_markup():
    text = lambda page: extraction.main_text(page, None, [], extraction.References())
    for open_tag in ("<article class='post comments-open'>", "<main class='content with-sidebar'>", "<div class=no-sidebar><article>", "<form action=/><article>", "<form><div>"):
        assert text(f"<nav>Menu</nav>{open_tag}<p>The text</p>") == "The text"
    assert text("<article><p>The <a title=it's href='/x>y'>text</a></p><footer>By me</footer><form>Your mail</form></article>") == "The text"
    assert text("<article><p>Text</p></article><div class='comment-list'><article>Me too</article></div><div id=site-footer>Imprint</div>") == "Text"
    assert text("<div>" * 5000 + "Deep" + "</div>" * 5000 + "<p>End") == "Deep\nEnd"


def _best_alignment(a, b):
    """Simple tree matching by its definition."""
    if isinstance(a, str) or isinstance(b, str):
        return int(isinstance(a, str) and isinstance(b, str))
    if a.tag != b.tag:
        return 0
    best = [[0] * (len(b.parts) + 1) for _ in range(len(a.parts) + 1)]
    for i, x in enumerate(a.parts):
        for j, y in enumerate(b.parts):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _best_alignment(x, y))
    return 1 + best[-1][-1]


def test_tree_matching():
    random = np.random.default_rng(6)

    def page(depth):
        inner = lambda: page(depth - 1) if depth and random.random() < 0.6 else "text"
        return "".join(f"<{t}>{inner()}</{t}>" for t in random.choice(["div", "ul", "section"], int(random.integers(1, 5))))

    for _ in range(200):
        a, b = extraction.parse(page(3)), extraction.parse(page(3))
        pairs = []
        assert extraction.match(a, b, 0, 0, pairs) == extraction.match(a, b, 0, 0, None) == _best_alignment(a, b)
        assert pairs == sorted(pairs) and len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)
    long = ["".join(random.choice(["<p>one</p>", "<div><p>two</p></div>", "<ul><li>three</ul>"], 6000)) for _ in range(2)]
    a, b = map(extraction.parse, long)
    assert extraction.match(a, b, 0, 0, []) > 6000


def _repeat_words(words):
    passages = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({i + j for i in range(len(words) - 7) if passages[tuple(words[i : i + 8])] > 1 for j in range(8)})


def test_rule_counts(odd_docs):
    for r in rules.with_counts(odd_docs).collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), _repeat_words(words))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_binomial_tail(spark):
    from math import comb, exp

    cases = [(10, 0), (40, 3), (200, 12)]
    rows = spark.createDataFrame(cases, "n long, k long").select("n", "k", rules._log_tail(F.col("n"), F.col("k"), 0.05).alias("log")).collect()
    for r in rows:
        assert exp(r["log"]) == pytest.approx(sum(comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1)))


def test_rules_and_ranking_keep_good_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = queries.judge_quality(spark, sf01).join(labels, "doc_id").filter("quality = 1 and not base_failed")
    assert judged.filter("kept").count() >= 0.95 * judged.count()
    held_out = queries.score_quality(spark, sf01).filter("held_out").join(labels, "doc_id")
    assert held_out.filter("predicted = quality").count() >= 0.95 * held_out.count()


def test_ranking_without_labels(spark, odd_docs):
    model = ranking.fit(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = ranking.features(odd_docs).withColumn("score", model.score()).collect()
    assert [r.score for r in rows] == pytest.approx([ranking.THRESHOLD] * 9)


def test_ranking_with_a_rare_label(spark):
    # Made-up documents: one in fifty is bad, and the sample holds fewer than that.
    texts = [(i, "$$$ ### !!! " * 9 + str(i) if i % 50 == 7 else f"Plain words, number {i}, of a calm text.") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = ranking.fit(docs, docs.select("doc_id", (F.col("doc_id") % 50 != 7).cast("int").alias("quality")), sample=8)
    rejected = ranking.features(docs).filter(model.score() < ranking.THRESHOLD).collect()
    assert sorted(r.doc_id for r in rejected) == list(range(7, 400, 50))


def _components(texts, size, percent):
    sets, parent = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def test_near_duplicates(spark, odd_docs, no_docs):
    random = np.random.default_rng(2)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for group in range(12):
        base = [f"g{group}x{i}" for i in range(int(random.integers(8, 200)))]
        for _ in range(6):
            copy = list(base)
            copy[int(random.integers(len(copy)))] = "changed"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, 3, 85).collect()}
    assert got == _components(texts, 3, 85)
    assert neardup.near_duplicates(no_docs).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    # Made-up pages with a long common text: only the two short ones are near-duplicates.
    common = [f"t{i}" for i in range(200)]
    short = 48, 110
    texts = {i: " ".join(common + [f"p{i}x{j}" for j in range(12 if i in short else 80)]) for i in range(152)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, 3, 85).collect()}
    assert got == _components(texts, 3, 85) and got[short[1]][1] == short[0]


def test_components_of_long_chains(spark):
    random = np.random.default_rng(8)
    chain, mixed = range(300), (300 + random.permutation(300)).tolist()
    links = [*zip(chain, chain[1:], strict=False), *zip(mixed, mixed[1:], strict=False), (700, 700)]
    got = {r.node: r.component for r in neardup.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: i // 300 * 300 for i in range(600)}


def test_shards(odd_docs, no_docs):
    docs = odd_docs.drop("doc_id").crossJoin(odd_docs.select(F.col("doc_id").alias("i"))).withColumn("doc_id", F.xxhash64("i", "size"))
    docs = docs.withColumns({"n": F.lit("own"), "rank": F.lit("own")})
    rows = sharding.interleaved_shards(docs, 4).collect()
    slots, sources = defaultdict(list), Counter()
    assert {(r.n, r["rank"]) for r in rows} == {("own", "own")}
    for r in rows:
        slots[r.shard].append(r.slot)
        sources[r.shard, r.source] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [20, 20, 20, 21]
    for source in {s for _, s in sources}:
        counts = [sources[shard, source] for shard in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(no_docs, 4).count() == 0


def test_packing_round_trip(odd_docs, no_docs):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts that hold the string of an added token.
    marked = ["a<|endoftext|>b", "<|endoftext|> two  <|endoftext|><|endoftext|>\n", "no <|endoftext| > token"]
    odd_docs = odd_docs.unionByName(odd_docs.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(marked)], "doc_id long, text string"), True)
    docs, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(odd_docs.coalesce(1), window=256).collect():
        docs[r.doc_id].append((r.start, bytes(r.ids)))
        windows[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
    for r in odd_docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert b"".join(part for _, part in sorted(docs[r.doc_id])) == np.array(ids, "<u4").tobytes()
    fills = []
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        fills.append(at)
    assert max(fills) <= 256 and sum(f < 256 for f in fills) <= 1
    assert packing.pack(no_docs).count() == 0


def test_pipeline_stages(spark, odd_docs, sf001):
    import corpus_pipeline

    docs = odd_docs.select("doc_id", "text", "lang", "source", F.lit("x").alias("kept"))
    for name, stage in corpus_pipeline.STAGES:
        rows = stored(stage(spark, docs, sf001), "stage")
        if name != "packing":
            assert rows.columns == docs.columns
            docs = rows
    assert rows.count() > 0


def test_pipeline_filters_rows_without_or_with_repeated_ids(spark, sf001):
    import corpus_pipeline

    # Made-up rows: junk without an id, and copies of one text with and without one.
    junk, text = "$$$ ### " * 60, " ".join(f"word{i}" for i in range(120))
    docs = spark.createDataFrame([(None, junk), (7, text), (7, text), (None, text)], "doc_id long, text string")
    docs = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"))
    kept = corpus_pipeline.apply_quality_rules(spark, docs, sf001).collect()
    assert [r.text for r in kept] == [text] * 3
    assert junk not in [r.text for r in corpus_pipeline.apply_quality_classifier(spark, docs, sf001).collect()]
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()) == [junk, text]

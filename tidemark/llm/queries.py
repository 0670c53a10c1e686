"""The operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import archive, contamination, extraction, mixing, neardup, packing, ranking, rules, sharding, topk
from tidemark.llm.text import n_words
from tidemark.session import stored, work_dir
from tidemark.sources.tables import load


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, which weigh 3, 1, 2 in turn."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    mixed = mixing.repetitions(stored(docs, "document-sizes"), weights=(3, 1, 2), share=1.5, max_rate=2.0)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back, with their digests."""
    folder = work_dir(spark, "web-archive")
    archive.write_archive(load(spark, data_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256."""
    rows = load(spark, data_dir, "embeddings")
    wide = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("_wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = (
        rows.withColumn("_wide", wide)
        .filter(usable)
        .select("vec_id", F.transform("_wide", lambda x: F.floor(256 * x).cast("double")).alias("vector"), (F.col("vec_id") % 50 == 0).alias("asks"))
    )
    return topk.top_k(vectors, "asks", k=5)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extraction.extract(load(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and whether the base rules and the certified cutoffs keep it."""
    counts = stored(rules.with_counts(load(spark, data_dir, "documents")).drop("text"), "rule-counts")
    judged = rules.judged(counts, load(spark, data_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *names)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores learned from three quarters of the labels; the rest is held out."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = ranking.fit(docs.select("doc_id", "text"), labels.filter(~held_out).select("doc_id", "quality"))
    scored = ranking.features(docs).withColumn("score", model.score())
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ranking.THRESHOLD).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return neardup.near_duplicates(load(spark, data_dir, "documents"), size=3, percent=85)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards with equal row counts and the mixture of the whole."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = load(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.interleaved_shards(rows, 16).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 2048 tokens; the ids themselves stay behind their checksum."""
    return packing.pack(load(spark, data_dir, "documents")).drop("ids")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items."""
    found = contamination.contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

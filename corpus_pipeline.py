"""From raw documents to packed training windows.

Every stage is a function of (spark, docs, data_dir) and gets what the one before it kept. All but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import mixing, neardup, packing, ranking, rules
from tidemark.llm.text import n_words
from tidemark.session import stored
from tidemark.sources.tables import load


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number for each row. A doc_id may be null or repeated.

    A row read straight from Parquet files is known by its file and its place there, so that its
    text needs no second copy. Other rows are stored with their numbers. A frame that repeats rows
    of its files, by a join or explode, has to be written first.
    """
    try:
        source = docs.metadataColumn("_metadata")
        placed = docs.select("*", source["file_path"].alias("_file"), source["row_index"].alias("_index"))
    except AnalysisException:
        return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    # One row for each file.
    by_path = Window.orderBy("_file")
    files = stored(placed.select("_file").distinct().withColumn("_part", F.row_number().over(by_path).cast("long")), "files")
    row = F.shiftleft("_part", 40) + F.col("_index")
    return placed.join(files, "_file").select(*[docs[c] for c in docs.columns], row.alias("_row"))


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` less the rejected rows. Their numbers are stored first, so that the texts are
    moved only if the numbers are too many to be sent to every executor."""
    return docs.join(stored(rejected.select("_row"), name), "_row", "left_anti").drop("_row")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs certified for their language."""
    docs = _numbered(docs)
    counts = stored(rules.with_counts(docs.select("_row", "doc_id", "lang", "text")).drop("text"), "rule-counts")
    return _without(docs, rules.judged(counts, load(spark, data_dir, "labels")).filter("not kept"), "failed-rules")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose learned quality score reaches the threshold.

    It is learned from all labelled documents of the folder, since earlier stages drop bad ones.
    """
    model = ranking.fit(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    docs = _numbered(docs)
    scores = stored(ranking.features(docs).select("_row", model.score().alias("score")), "quality-scores")
    return _without(docs, scores.filter(F.col("score") < ranking.THRESHOLD), "low-quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8 or more."""
    docs = _numbered(docs)
    return _without(docs, neardup.near_duplicates(docs, key="_row").filter("not kept"), "near-duplicates")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that the sources weigh 3, 1, 2 in turn."""
    sized = docs.withColumn("_words", n_words(F.col("text")))
    mixed = mixing.repetitions(sized, weights=(3, 1, 2), size="_words")
    return mixing.repeated(mixed).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in windows of 2048."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed windows of the folder's documents. Every stage is written and read back."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Quality rules whose cutoffs are certified on labelled documents.

The rules compare four ratios of a text with cutoffs that get stricter from level to level. For
every stratum (by default a language) the labelled good documents show how many of them each
level would reject. A level is certified if, were its true rate of false rejections above the
permitted risk, so few rejections would be improbable by the exact binomial distribution. The
error probability is divided by the number of levels and strata tested at once. Of the certified
levels, a stratum takes the one with the best balance of bad documents caught to good ones lost; a
stratum without a certified level rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import words
from tidemark.session import stored

WINDOW = 8

# Cutoffs by level, from lenient to strict: symbols per word, share of lines that repeat an
# earlier one, share of words that repeat the word before, characters per word.
LEVELS = (
    (2.0, 0.90, 0.80, 40.0),
    (1.0, 0.80, 0.65, 30.0),
    (0.7, 0.70, 0.50, 25.0),
    (0.5, 0.65, 0.40, 20.0),
    (0.35, 0.60, 0.30, 18.0),
    (0.25, 0.55, 0.20, 16.0),
)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``,
    ``n_stutters`` (words equal to the one before) and ``n_repeat_words``, all long.

    Lines count if they hold a word. ``n_repeat_words`` counts the words that lie in a passage of
    eight words which the text holds twice or more, the first time included.
    """
    spaceless = F.array_join("_words", "")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    starts = F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1))
    passages = F.when(F.size("_words") >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    # Only a text with a repeated passage has its passages sorted, next to their like.
    repeats = F.size(F.array_distinct("_passages")) < F.size("_passages")
    placed = F.when(repeats, F.array_sort(F.transform("_passages", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))))
    like = lambda x, other: F.coalesce(x["hash"] == F.get("_placed", other)["hash"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: like(x, i - 1) | like(x, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n"), (at + WINDOW).alias("end")),
        lambda done: done["n"],
    )
    return (
        docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
        .withColumns({"_passages": passages, "_spaceless": spaceless})
        .withColumn("_placed", placed)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length("_spaceless").cast("long"),
                "n_symbols": (F.length("_spaceless") - F.length(F.regexp_replace("_spaceless", r"[#*$%&|<>]+", ""))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_stutters": F.size(F.filter("_words", lambda x, i: x == F.get("_words", i - 1))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            }
        )
        .drop("_words", "_lines", "_passages", "_spaceless", "_placed")
    )


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30 % of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rejecting_level() -> Column:
    """The most lenient level, from 0, that rejects a row of counts; null if none does."""
    ratios = [
        F.try_divide("n_symbols", "n_words"),
        F.try_divide("n_dup_lines", "n_lines"),
        F.try_divide("n_stutters", "n_words"),
        F.try_divide("word_chars", "n_words"),
    ]
    above = [F.greatest(*[F.coalesce(r > F.lit(c), F.lit(False)) for r, c in zip(ratios, cutoffs, strict=True)]) for cutoffs in LEVELS]
    return F.coalesce(*[F.when(x, i) for i, x in enumerate(above)])


def _log_tail(n: Column, k: Column, p: float) -> Column:
    """Log of the probability of ``k`` or fewer successes in ``n`` trials at rate ``p``."""
    odds, none = math.log(p / (1 - p)), n * F.lit(math.log(1 - p))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.ln((n - i + 1) / i) + F.lit(odds)
        high, low = F.greatest(done["sum"], term), F.least(done["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(none.alias("term"), none.alias("sum")), add, lambda done: done["sum"])


def certified_levels(labelled: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The chosen ``level`` of each ``stratum`` that has a certified one.

    ``labelled`` holds the counts of documents that pass the base rules and ``good``, a boolean;
    rows where it is null are ignored. With probability 1 - ``error``, no stratum loses more than
    the share ``risk`` of its good documents.
    """
    by_level = (
        labelled.filter("good is not null")
        .groupBy(F.col(stratum).alias("stratum"), rejecting_level().alias("rejected_at"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    # From here on there are a few rows for each stratum.
    levels = by_level.groupBy("stratum").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("rejected_at", "good", "bad")).alias("counts")
    )
    total = lambda field, level: F.aggregate(
        F.filter("counts", lambda x: x["rejected_at"] <= level), F.lit(0).cast("long"), lambda a, x: a + x[field]
    )
    tests = F.count("*").over(Window.partitionBy()) * len(LEVELS)
    tried = (
        levels.withColumn("limit", F.lit(math.log(error)) - F.ln(tests))
        .withColumn("level", F.explode(F.array(*[F.lit(i) for i in range(len(LEVELS))])))
        .withColumns({"lost": total("good", F.col("level")), "caught": total("bad", F.col("level"))})
    )
    certified = (F.col("lost") < F.col("n") * F.lit(risk)) & (_log_tail(F.col("n"), F.col("lost"), risk) <= F.col("limit"))
    return (
        tried.filter(certified)
        .groupBy("stratum")
        .agg(F.max_by("level", F.struct(F.col("caught") - F.col("lost"), -F.col("level"))).alias("level"))
    )


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """``docs``, a table with the columns of ``with_counts``, with ``base_failed`` and ``kept``.

    ``labels`` has the key and ``quality``, 1 for a good document; where labels of one key differ,
    it counts as good. Without labels, only the base rules reject.
    """
    good = labels.groupBy(F.col(key).alias("_key")).agg((F.max("quality") == 1).alias("good"))
    failed = docs.withColumn("base_failed", base_failed())
    labelled = failed.filter(~F.col("base_failed")).join(good, F.col(key) == F.col("_key"))
    chosen = stored(certified_levels(labelled, stratum, risk, error), "rule-levels")
    levels = chosen.toDF("_stratum", "_level")
    rejected = F.coalesce(rejecting_level() <= F.col("_level"), F.lit(False))
    return (
        failed.join(levels, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("_stratum", "_level")
    )

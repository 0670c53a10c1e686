"""A quality score learned from preferences between pairs of documents.

By the Bradley-Terry model, a good document is preferred to a bad one with the logistic function
of the difference of their scores as probability. Scores are linear in the features of a text, so
the weights minimise the logistic loss on feature differences of labelled pairs. The threshold is
the quantile of scores below which lies the share of bad documents among the labelled ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import words
from tidemark.session import stored

# The score that the threshold is mapped to.
THRESHOLD = 0.7


def features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``features``, an array of doubles; all zero for a text without words."""
    spaceless, n = F.length("_joined"), F.size("_words")
    count = lambda pattern: F.length("_joined") - F.length(F.regexp_replace("_joined", pattern, ""))
    ratio = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    symbols, shouts = ratio(count(r"[#*$%&|<>@^~_=+{}\[\]\\]+"), n), ratio(count("[!?]+"), n)
    values = [
        F.sqrt(symbols),
        F.sqrt(shouts),
        ratio(count(r"\p{Lu}+"), spaceless),
        ratio(count(r"\p{N}+"), spaceless),
        ratio(count(r"[.,;:]+"), n),
        ratio(F.size(F.array_distinct("_words")), n),
        F.ln(ratio(spaceless, n) + 1),
        F.ln(n + F.lit(1.0)),
        ratio(F.size(F.array_distinct("_words")), n) * F.ln(n + F.lit(1.0)),
        F.least(symbols, F.lit(1.0)),
    ]
    return (
        docs.withColumn("_words", words(F.col(text)))
        .withColumn("_joined", F.array_join("_words", ""))
        .withColumn("features", F.array(*values))
        .drop("_words", "_joined")
    )


@dataclass(frozen=True)
class Ranking:
    """Weights of the features and the latent score at the threshold."""

    weights: tuple[float, ...]
    cut: float

    def latent(self) -> Column:
        """The weighted sum of the column ``features``, 0 at the cut."""
        return sum((F.col("features")[i] * F.lit(w) for i, w in enumerate(self.weights)), F.lit(-self.cut))

    def score(self) -> Column:
        """Between 0 and 1, from the column ``features``; ``THRESHOLD`` at the cut."""
        return F.lit(1.0) / (1 + F.exp(-(self.latent() + F.lit(math.log(THRESHOLD / (1 - THRESHOLD))))))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = 20_000, n_pairs: int = 200_000, seed: int = 5) -> Ranking:
    """Learn a ranking from ``labels``, which has the key and ``quality`` (1 good, 0 bad; null ignored).

    The weights are learned from ``n_pairs`` pairs of at most ``sample`` labelled documents, half of
    them for each label, those with the smallest hash of their key. The cut is taken over all
    labelled documents, to 1 in 100,000. Unless both labels occur, all documents score ``THRESHOLD``.
    """
    known = labels.filter("quality is not null").select(F.col(key).alias("_key"), (F.col("quality") == 1).alias("good"))
    rows = features(docs).select(F.col(key).alias("_key"), "features").join(known, "_key")
    rows = stored(rows, "labelled-features")
    order = F.xxhash64(F.lit(seed), "_key"), "_key"
    # Rare labels would be missing from a sample of all documents.
    good, bad = (
        np.array([r["features"] for r in rows.filter(which).orderBy(*order).limit(sample // 2).collect()], float) for which in ("good", "not good")
    )
    if not len(good) or not len(bad):
        return Ranking((), 0.0)
    scale = np.maximum(np.concatenate([good, bad]).std(0), 1e-9)
    random = np.random.default_rng(seed)
    better, worse = (x[random.choice(len(x), n_pairs)] for x in (good, bad))
    weights = tuple((_preferences((better - worse) / scale) / scale).tolist())
    n, n_bad = rows.agg(F.count("*"), F.count_if(~F.col("good"))).first()
    # Halfway between the last score of the share of bad documents and the next one.
    ends = F.percentile_approx(Ranking(weights, 0.0).latent(), [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 100_000)
    return Ranking(weights, sum(rows.agg(ends).first()[0]) / 2)


def _preferences(differences: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Newton's method for the mean logistic loss of positive differences, with a quadratic penalty."""
    w = np.zeros(differences.shape[1])
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(differences @ w, -500, 500)))
        gradient = penalty * w - differences.T @ miss / len(differences)
        curve = (differences * (miss * (1 - miss))[:, None]).T @ differences / len(differences)
        step = np.linalg.solve(curve + penalty * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w

"""Exact search for the largest inner products.

Blocks of queries meet blocks of candidates. In a block, candidates are taken by descending length
and a query stops as soon as its length times theirs can no longer reach its k-th best score. For
the others, vectors are rotated so that the first coordinates carry most of the variance: the partial
product over these, plus the product of the lengths of what remains (Cauchy-Schwarz), bounds the
score, and only pairs whose bound reaches the k-th best are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import stored

CANDIDATES, QUERIES = 16_384, 8_192  # rows of a block
STRIDE = 1_024  # candidates compared at a time
HEAD = 16  # rotated coordinates in the partial product
LONGEST = 1_024  # candidates that give every query its first bound
SAMPLE = 10_000  # vectors that the rotation is fitted to


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


class Best:
    """The k best scores of each query, ties to the smaller id."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.k, self.bounds = k, bounds.copy()
        self.found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]  # query, id, score

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = [np.concatenate(x) for x in zip(self.found, (query, ids, scores), strict=True)]
        rows = [x[np.lexsort((rows[1], -rows[2], rows[0]))] for x in rows]
        place = np.arange(len(rows[0])) - np.searchsorted(rows[0], rows[0])
        self.found = [x[place < self.k] for x in rows]
        full, _, lowest = (x[place == self.k - 1] for x in rows)
        self.bounds[full] = np.maximum(self.bounds[full], lowest)


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, bounds: np.ndarray, rotation: np.ndarray, k: int) -> list[np.ndarray]:
    """Query rows, ids and scores of the k best of ``x`` for each of ``q`` that reach its bound."""
    order = np.argsort(-np.linalg.norm(x, axis=1), kind="stable")
    ids, x, best = ids[order], x[order], Best(bounds, k)
    turned_x, turned_q = x @ rotation, q @ rotation
    rest = lambda m: np.linalg.norm(m[:, HEAD:], axis=1)
    length, q_length, rest_x, rest_q = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1), rest(turned_x), rest(turned_q)
    for at in range(0, len(x), STRIDE):
        part = slice(at, at + STRIDE)
        slack = 1e-9 * (1 + q_length * length[at])  # rounding must not lose a tie
        going = np.flatnonzero(q_length * length[at] + slack >= best.bounds)
        if not len(going):
            break
        most = turned_q[going, :HEAD] @ turned_x[part, :HEAD].T + rest_q[going, None] * rest_x[None, part]
        row, column = np.nonzero((most + slack[going, None] >= best.bounds[going, None]) & (query_ids[going, None] != ids[None, part]))
        row, column = going[row], column + at
        if len(row) > 0.1 * most.size:
            scores = (q @ x[part].T)[row, column - at]
        else:
            scores = np.einsum("ij,ij->i", q[row], x[column])
        reach = scores >= best.bounds[row]
        best.add(row[reach], ids[column[reach]], scores[reach])
    return best.found


def top_k(vectors: DataFrame, is_query: str, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the key and ``score`` (long) of each query's ``k`` best rows.

    ``vectors`` holds whole numbers, with products below 2**53; ``is_query`` is a boolean column.
    Every row but those with the query's own key is a candidate. Rows without key or vector take
    no part, and a shorter vector counts as filled up with zeros.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(is_query).alias("asks"))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    rows = stored(rows.dropna(subset=["id", "vector"]).withColumn("norm", norm), "vectors")
    shape = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"), F.max(F.size("vector")).alias("width")).first()
    width, kinds = shape["width"] or 0, T.StructType.fromDDL("query_id long, id long, score long")
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    rotation = np.linalg.svd(_matrix(sample, width).T @ _matrix(sample, width))[0] if width else np.zeros((0, 0))
    longest = rows.orderBy(F.desc("norm"), "id").limit(LONGEST).select("id", "vector").toPandas()
    long_ids, long_x = longest["id"].to_numpy(np.int64), _matrix(longest["vector"], width)

    def first_bounds(batches):
        for got in batches:
            q, ids = _matrix(got["vector"], width), got["id"].to_numpy(np.int64)
            best = Best(np.full(len(q), -np.inf), k)
            row, column = np.nonzero(ids[:, None] != long_ids[None])
            best.add(row, long_ids[column], (q @ long_x.T)[row, column])
            yield got.assign(bound=best.bounds)

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, asked = (t["id"].to_numpy(np.int64) for t in (candidates, queries))
        x, q = _matrix(candidates["vector"], width), _matrix(queries["vector"], width)
        query, found, score = search(ids, x, asked, q, queries["bound"].to_numpy(float), rotation, k)
        return pd.DataFrame({"query_id": asked[query], "id": found, "score": score.astype(np.int64)})

    blocks = lambda n, most: max(1, -(-n // most))
    across, down = blocks(shape["n"], CANDIDATES), blocks(shape["asked"], QUERIES)
    block = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.filter("asks").select("id", "vector").mapInPandas(first_bounds, "id long, vector array<double>, bound double")
    queries = asked.withColumn("down", block(down, 1)).withColumn("across", every(across))
    candidates = rows.select("id", "vector").withColumn("across", block(across, 2)).withColumn("down", every(down))
    cells = [t.groupBy("across", "down") for t in (candidates, queries)]
    found = cells[0].cogroup(cells[1]).applyInPandas(compare, kinds)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")

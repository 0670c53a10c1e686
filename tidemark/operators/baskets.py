"""Products that the same customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.decode import DECODED_ORDERS_CTE, classify, decodes
from tidemark.session import stored
from tidemark.sources.topic import of_topic

# A customer's products are paired in parts of about this many, so that one with very many
# products is spread over tasks.
PART = 500


def purchases(messages: DataFrame, topic: str) -> DataFrame:
    """Each customer and product that occur together in a decodable message of ``topic``, once.

    Copies of a message add nothing here, so they need no removal of their own.
    """
    bought = decodes(classify(of_topic(messages, topic), carry=())).select("customer_id", "product_id")
    return bought.dropna().distinct()


def bought_together(bought: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others that most of its customers also bought.

    ``bought`` has distinct rows of ``customer_id`` and ``product_id`` without NULLs. Ties go to the
    smaller id. Every pair is counted once, from its smaller product, before it is turned both ways.
    """
    bought = stored(bought, "purchases")
    parts = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    sized = bought.join(parts, "customer_id")
    one = sized.select("customer_id", "product_id", F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"))
    other = sized.select(
        "customer_id", F.col("product_id").alias("other_product_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    pairs = (
        one.join(other, ["customer_id", "part"])
        .filter(F.col("product_id") < F.col("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count("*").alias("customers"))
    )
    way = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"))
    ways = F.array(way("product_id", "other_product_id"), way("other_product_id", "product_id"))
    both = pairs.select(F.inline(ways), "customers")
    most = Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_product_id")
    return (
        both.withColumn("rank", F.row_number().over(most))
        .filter(F.col("rank") <= k)
        .select("product_id", "rank", "other_product_id", "customers")
    )


# DuckDB SQL stating the same result, used to test the job above.
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH " + DECODED_ORDERS_CTE + """, bought AS (
  SELECT DISTINCT customer_id, product_id FROM decoded WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS rank FROM pairs
)
SELECT product_id, rank, other_product_id, customers FROM ranked WHERE rank <= 10
"""
)

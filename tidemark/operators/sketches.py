"""Approximate aggregates with bounded error: distinct customers and price quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time_buckets import MICROS_PER_HOUR, bucket_start

# HLL sketch size (log2 of buckets). 12 gives about 1.6% relative standard error and exact
# counts for small sets, which the sketch keeps as a list of coupons.
HLL_LG_K = 12


def distinct_customers(decoded: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (product, hour of record time): exact message count and estimated distinct customers."""
    rows = decoded.filter(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "product_id", bucket_start(F.col("record_time"), MICROS_PER_HOUR).alias("hour_start"), "customer_id"
    )
    # Sketches skip empty strings, so every id gets a character in front.
    marked = F.concat(F.lit("c"), F.col("customer_id"))
    agg = rows.groupBy("product_id", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(marked, lg_k).alias("_sk")
    )
    return agg.select("product_id", "hour_start", "messages", F.hll_sketch_estimate("_sk").alias("customers"))


def price_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: exact count and approximate p50/p90/p99 of price (values taken from the data)."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select("product_id", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))

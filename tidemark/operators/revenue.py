"""Revenue aggregates over decoded order messages.

``price`` is the line total (quantity x unit price), so revenue is ``sum(price)``; every
status counts, CANCELLED included. A message adds revenue when its price is positive and
not NaN and it names a product. All aggregates here are partial/final hash aggregates:
the skewed product and customer keys are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.event_time import to_utc_timestamp, utc_sql
from tidemark.functions.time_buckets import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    bucket_end,
    bucket_start,
    utc_day,
)
from tidemark.operators.decode import DECODED_ORDERS_CTE


def adds_revenue(price: Column, product_id: Column) -> Column:
    """True when a message counts toward revenue: price > 0, not NaN, product present.

    NaN compares greater than any number in Spark, so it is excluded explicitly.
    """
    return (price > 0) & ~F.isnan(price) & product_id.isNotNull()


def revenue_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages that count toward revenue."""
    return decoded.filter(adds_revenue(F.col("price"), F.col("product_id")))


def per_minute(rows: DataFrame, time_col: str = "record_time") -> DataFrame:
    """Revenue and message count per product and epoch-aligned minute [start, start + 1 min)."""
    ts = F.col(time_col)
    keyed = rows.select("product_id", bucket_start(ts, MICROS_PER_MINUTE).alias("window_start"), "price")
    agg = keyed.groupBy("product_id", "window_start").agg(
        F.sum("price").alias("revenue_usd"), F.count(F.lit(1)).alias("orders")
    )
    return agg.select(
        "product_id",
        "window_start",
        window_end(F.col("window_start")).alias("window_end"),
        "revenue_usd",
        "orders",
    )


def by_event_time(decoded: DataFrame) -> DataFrame:
    """Per-minute revenue on the payload's event time (converted to UTC; unparseable ones left out)."""
    rows = revenue_rows(decoded).withColumn("_event_ts", to_utc_timestamp(F.col("event_time")))
    return per_minute(rows.filter(F.col("_event_ts").isNotNull()), "_event_ts")


def per_day(rows: DataFrame) -> DataFrame:
    """Revenue and message count per product and UTC day of the record time."""
    keyed = rows.select("product_id", utc_day(F.col("record_time")).alias("day"), "price")
    return keyed.groupBy("product_id", "day").agg(F.sum("price").alias("revenue_usd"), F.count(F.lit(1)).alias("orders"))


def spikes(minutes: DataFrame, history: int = 20, threshold: float = 3.5) -> DataFrame:
    """Rows of :func:`per_minute` whose revenue is far above that of the product's ``history`` windows before.

    The limit is their mean plus ``threshold`` standard deviations. Minutes without revenue have no
    window and are skipped. A window with a shorter history is never returned. A product has one
    row a minute at most, however many messages it has.
    """
    before = Window.partitionBy("product_id").orderBy("window_start").rowsBetween(-history, -1)
    expected, spread = F.avg("revenue_usd").over(before), F.stddev_pop("revenue_usd").over(before)
    judged = minutes.select(
        "product_id",
        "window_start",
        "revenue_usd",
        expected.alias("expected_usd"),
        (expected + threshold * spread).alias("limit_usd"),
        F.count("revenue_usd").over(before).alias("_known"),
    )
    return judged.filter((F.col("_known") == history) & (F.col("revenue_usd") > F.col("limit_usd"))).drop("_known")


def per_hour(rows: DataFrame) -> DataFrame:
    """Revenue per product and epoch-aligned hour of the record time."""
    keyed = rows.select(bucket_start(F.col("record_time"), MICROS_PER_HOUR).alias("hour_start"), "product_id", "price")
    return keyed.groupBy("hour_start", "product_id").agg(F.sum("price").alias("revenue_usd"))


def per_customer(decoded: DataFrame) -> DataFrame:
    """Per customer: distinct order ids, messages, and revenue of messages with a positive price."""
    rows = decoded.filter(F.col("customer_id").isNotNull())
    counted = F.when((F.col("price") > 0) & ~F.isnan("price"), F.col("price"))
    return rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(counted), F.lit(0.0)).alias("revenue_usd"),
    )


def nonpositive_prices(decoded: DataFrame) -> DataFrame:
    """Per product (NULL its own group) and UTC day: zero, negative and NaN priced messages."""
    price = F.col("price")
    rows = decoded.filter((price <= 0) | F.isnan(price)).select(
        "product_id", utc_day(F.col("record_time")).alias("day"), "price"
    )
    is_nan = F.isnan(price)
    return rows.groupBy("product_id", "day").agg(
        F.count_if(~is_nan & (price == 0)).alias("zero_price"),
        F.count_if(~is_nan & (price < 0)).alias("negative_price"),
        F.count_if(is_nan).alias("nan_price"),
        F.coalesce(F.sum(F.when(~is_nan & (price < 0), price)), F.lit(0.0)).alias("negative_total"),
    )


def per_channel_day(rows: DataFrame) -> DataFrame:
    """Revenue and message count per (channel, product, UTC day); NULL channel is its own group."""
    keyed = rows.select("channel", "product_id", utc_day(F.col("record_time")).alias("day"), "price")
    return keyed.groupBy("channel", "product_id", "day").agg(
        F.sum("price").alias("revenue_usd"), F.count(F.lit(1)).alias("orders")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    salt_col: Column,
    salt_buckets: int = 64,
    rank_col: str = "rank",
    total_of: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, with their rank (1 = first).

    Two rounds so that no task holds a whole large group: rank inside (group, salt bucket)
    and keep k per bucket, then rank the at most ``k * salt_buckets`` survivors per group.
    ``order_cols`` must order rows totally (end with a unique key).

    With ``total_of``, each survivor also carries ``<total_of>_total``: the sum of that
    column over the whole group, gathered as bucket sums in the first round, so the group
    totals need no second pass over ``df``.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    bucket = Window.partitionBy(*group_cols, "_salt")
    local = bucket.orderBy(*order_cols)
    ranked = salted.withColumn("_r", F.row_number().over(local))
    if total_of:
        ranked = ranked.withColumn("_bucket_total", F.sum(total_of).over(bucket))
    survivors = ranked.filter(F.col("_r") <= k)
    group = Window.partitionBy(*group_cols)
    if total_of:
        first_of_bucket = F.when(F.col("_r") == 1, F.col("_bucket_total"))
        survivors = survivors.withColumn(f"{total_of}_total", F.sum(first_of_bucket).over(group))
    survivors = survivors.drop("_r", "_salt", "_bucket_total")
    ranked_final = survivors.withColumn(rank_col, F.row_number().over(group.orderBy(*order_cols)))
    return ranked_final.filter(F.col(rank_col) <= k)


def top_products_hourly(rows: DataFrame, k: int) -> DataFrame:
    """Top ``k`` products by revenue in each hour, ties broken by smaller product_id.

    Revenue is a sum of cent amounts in floating point, so equal totals can differ in the
    last bits depending on summation order; ranking compares totals rounded to 1e-6.
    """
    hourly = per_hour(rows)
    ranked = top_k_per_group(
        hourly,
        ["hour_start"],
        [F.round("revenue_usd", 6).desc(), F.col("product_id").asc()],
        k,
        salt_col=F.col("product_id"),
    )
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"), "product_id", "revenue_usd")


def window_end(window_start: Column) -> Column:
    """End of the one-minute window starting at ``window_start`` (exclusive)."""
    return bucket_end(window_start, MICROS_PER_MINUTE)


# DuckDB SQL restating the revenue jobs over the landed topic, used to test them.
# Decoded order-events messages that add revenue, with their minute, hour and UTC day.
REVENUE_ROWS_CTE = (
    DECODED_ORDERS_CTE + ", revenue AS (SELECT *,"
    " to_timestamp((epoch_us(record_time) // 60000000) * 60) AS window_start,"
    " to_timestamp((epoch_us(record_time) // 3600000000) * 3600) AS hour_start,"
    " CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day"
    " FROM decoded WHERE price > 0 AND NOT isnan(price) AND product_id IS NOT NULL)"
)

WINDOWED_REVENUE_SQL = (
    "WITH " + REVENUE_ROWS_CTE + "\n"
    "SELECT product_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,"
    " sum(price) AS revenue_usd, count(*) AS orders FROM revenue GROUP BY product_id, window_start"
)

REVENUE_SPIKES_SQL = (
    "WITH " + REVENUE_ROWS_CTE + ", minutes AS ("
    " SELECT product_id, window_start, sum(price) AS revenue_usd FROM revenue GROUP BY product_id, window_start),"
    " judged AS (SELECT *, avg(revenue_usd) OVER before AS expected_usd,"
    " avg(revenue_usd) OVER before + 3.5 * stddev_pop(revenue_usd) OVER before AS limit_usd, count(*) OVER before AS known"
    " FROM minutes WINDOW before AS (PARTITION BY product_id ORDER BY window_start"
    " ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))\n"
    "SELECT product_id, window_start, revenue_usd, expected_usd, limit_usd FROM judged"
    " WHERE known = 20 AND revenue_usd > limit_usd"
)

DAILY_PRODUCT_REVENUE_SQL = (
    "WITH " + REVENUE_ROWS_CTE + "\n"
    "SELECT product_id, day, sum(price) AS revenue_usd, count(*) AS orders FROM revenue GROUP BY product_id, day"
)

TOP_PRODUCTS_HOURLY_SQL = (
    "WITH " + REVENUE_ROWS_CTE + ", hourly AS ("
    " SELECT hour_start, product_id, sum(price) AS revenue_usd FROM revenue GROUP BY hour_start, product_id),"
    " ranked AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY round(revenue_usd, 6) DESC, product_id) AS rank"
    " FROM hourly)\n"
    "SELECT hour_start, CAST(rank AS INTEGER) AS rank, product_id, revenue_usd FROM ranked WHERE rank <= 10"
)

REVENUE_BY_EVENT_TIME_SQL = (
    "WITH " + DECODED_ORDERS_CTE + ", timed AS (SELECT *, " + utc_sql("event_time") + " AS event_ts FROM decoded"
    " WHERE price > 0 AND NOT isnan(price) AND product_id IS NOT NULL), keyed AS ("
    " SELECT *, to_timestamp((epoch_us(event_ts) // 60000000) * 60) AS window_start FROM timed"
    " WHERE event_ts IS NOT NULL)\n"
    "SELECT product_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,"
    " sum(price) AS revenue_usd, count(*) AS orders FROM keyed GROUP BY product_id, window_start"
)

CUSTOMER_REVENUE_SQL = (
    "WITH " + DECODED_ORDERS_CTE + "\n"
    "SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS messages,"
    " coalesce(sum(price) FILTER (WHERE price > 0 AND NOT isnan(price)), 0.0) AS revenue_usd"
    " FROM decoded WHERE customer_id IS NOT NULL GROUP BY customer_id"
)

NONPOSITIVE_PRICE_ORDERS_SQL = (
    "WITH " + DECODED_ORDERS_CTE + ", rows AS (SELECT product_id, CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day,"
    " price FROM decoded WHERE isnan(price) OR price <= 0)\n"
    "SELECT product_id, day,"
    " count(*) FILTER (WHERE NOT isnan(price) AND price = 0) AS zero_price,"
    " count(*) FILTER (WHERE NOT isnan(price) AND price < 0) AS negative_price,"
    " count(*) FILTER (WHERE isnan(price)) AS nan_price,"
    " coalesce(sum(price) FILTER (WHERE NOT isnan(price) AND price < 0), 0.0) AS negative_total"
    " FROM rows GROUP BY product_id, day"
)

CHANNEL_REVENUE_SQL = (
    "WITH " + DECODED_ORDERS_CTE.replace("decoded AS (", "decoded_base AS (") + ","
    " texts AS (SELECT DISTINCT topic, partition, \"offset\", try(decode(value)) AS txt FROM order_topic"
    " WHERE topic = 'order-events'),"
    " objects AS (SELECT * FROM texts WHERE coalesce(txt IS NOT NULL AND json_valid(txt), false)"
    " AND json_type(txt) = 'OBJECT'),"
    " occurrences AS (SELECT o.topic, o.partition AS kafka_partition, o.\"offset\" AS kafka_offset, e.type AS t,"
    " e.value AS v, row_number() OVER (PARTITION BY o.topic, o.partition, o.\"offset\" ORDER BY e.id DESC) AS rn"
    " FROM objects o, json_each(o.txt) e WHERE e.key = 'channel'),"
    " channels AS (SELECT topic, kafka_partition, kafka_offset,"
    " CASE WHEN t = 'VARCHAR' THEN json_extract_string(v, '$')"
    " WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(v AS VARCHAR) END AS channel"
    " FROM occurrences WHERE rn = 1),"
    " decoded AS (SELECT d.*, c.channel FROM decoded_base d LEFT JOIN channels c"
    " USING (topic, kafka_partition, kafka_offset))\n"
    "SELECT channel, product_id, CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day, sum(price) AS revenue_usd,"
    " count(*) AS orders FROM decoded WHERE price > 0 AND NOT isnan(price) AND product_id IS NOT NULL"
    " GROUP BY ALL"
)

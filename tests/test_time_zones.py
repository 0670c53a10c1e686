"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F

from tidemark import jobs


def _instants(df, cols):
    return sorted(tuple(r) for r in df.select(*[F.unix_micros(c) if c in ("window_start", "day_start", "hour_start", "event_time", "minute_start") else F.col(c) for c in cols]).collect())


def test_same_results_in_another_session_time_zone(spark, sf01):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = (
            _instants(jobs.windowed_revenue(spark, sf01), ["product_id", "window_start", "orders"]),
            sorted(tuple(r) for r in jobs.daily_product_revenue(spark, sf01).select("product_id", F.col("day").cast("string"), "orders").collect()),
            _instants(jobs.materialize_orders(spark, sf01), ["kafka_partition", "kafka_offset", "event_time"]),
            _instants(jobs.top_products_hourly(spark, sf01), ["hour_start", "rank", "product_id"]),
        )
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        other = (
            _instants(jobs.windowed_revenue(spark, sf01), ["product_id", "window_start", "orders"]),
            sorted(tuple(r) for r in jobs.daily_product_revenue(spark, sf01).select("product_id", F.col("day").cast("string"), "orders").collect()),
            _instants(jobs.materialize_orders(spark, sf01), ["kafka_partition", "kafka_offset", "event_time"]),
            _instants(jobs.top_products_hourly(spark, sf01), ["hour_start", "rank", "product_id"]),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_zoneless_record_times_read_as_utc(spark, sf001):
    import tempfile

    from tidemark.sources.tables import load_topic

    topic = spark.read.parquet(f"{sf001}/order_topic.parquet")
    folder = tempfile.mkdtemp(prefix="ntz-", dir="/tmp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        # The same messages with the record time stored as UTC wall-clock time without a zone.
        topic.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).write.parquet(f"{folder}/order_topic.parquet")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = sorted(r[0] for r in load_topic(spark, folder).select(F.unix_micros("timestamp")).collect())
        want = sorted(r[0] for r in load_topic(spark, sf001).select(F.unix_micros("timestamp")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want

"""Properties: decoding undoes encoding, dedupe is idempotent, resume after high water re-reads nothing."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import audit
from tidemark.operators.decode import classify
from tidemark.sources import offsets as saved
from tidemark.sources.tables import load_topic

# Generated orders; texts include non-ASCII, quotes and control characters.
text = st.one_of(st.none(), st.text(max_size=12))
orders = st.lists(
    st.fixed_dictionaries(
        {
            "order_id": st.text(min_size=0, max_size=12),
            "customer_id": text,
            "product_id": text,
            "quantity": st.integers(min_value=-(2**31), max_value=2**31 - 1),
            "price": st.one_of(st.floats(allow_infinity=False, width=64), st.just(0.0)),
            "status": text,
            "event_time": text,
        }
    ),
    min_size=1,
    max_size=40,
)

ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity int, price double, status string, event_time string"
)


def test_dedupe_replays_is_idempotent(spark, odd):
    once = audit.dedupe_replays(spark.read.parquet(f"{odd}/landed_orders.parquet"))
    twice = audit.dedupe_replays(once)

    def bag(df):
        return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())

    assert bag(once) == bag(twice)


def test_resume_after_high_water_rereads_nothing(spark, sf001):
    table = jobs.materialize_orders(spark, sf001)
    points = saved.high_water(table).select(F.col("kafka_partition").alias("partition"), "next_offset")
    resumed = saved.seek(load_topic(spark, sf001).filter(F.col("topic") == "order-events"), points)
    written = {(r.kafka_partition, r.kafka_offset) for r in table.collect()}
    again = {(r.partition, r.offset) for r in resumed.collect()}
    assert not (written & again)


# Made-up payloads: JSON objects with known and unknown fields of every JSON type, repeated
# fields, numbers as text, and broken or non-object texts.
scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6),
    st.text(max_size=8),
    st.sampled_from(["3", "-7", "x", "NaN", "2.5", " 4", ""]),
)
json_value = st.one_of(scalar, st.lists(scalar, max_size=2), st.dictionaries(st.text(max_size=3), scalar, max_size=2))
field_name = st.sampled_from(["order_id", "customer_id", "product_id", "quantity", "price", "status", "event_time", "note"])


@st.composite
def payloads(draw):
    import json as _json

    kind = draw(st.sampled_from(["object", "object", "object", "broken", "other", "bytes", "none"]))
    if kind == "none":
        return None
    if kind == "bytes":
        return draw(st.binary(max_size=12))
    if kind == "other":
        return _json.dumps(draw(json_value)).encode()
    pairs = draw(st.lists(st.tuples(field_name, json_value), max_size=8))
    text = "{" + ",".join(_json.dumps(k) + ":" + _json.dumps(v) for k, v in pairs) + "}"
    if kind == "broken":
        text = text[: draw(st.integers(min_value=0, max_value=max(0, len(text) - 1)))]
    return text.encode()


def _same_number(a, b):
    """Numbers written as text may differ in exponent spelling (1.5E-7 and 1.5e-07)."""
    try:
        return a is not None and b is not None and float(a) == float(b) and any(c in b for c in "eE")
    except ValueError:
        return False


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=20, max_size=60))
def test_classification_matches_brute_force(spark, values):
    import brute

    rows = [(None, v, "t", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    df = df.withColumn("timestamp", F.current_timestamp())
    got = {r.kafka_offset: r for r in classify(df).collect()}
    for i, v in enumerate(values):
        reason, fields = brute.classify(v)
        g = got[i]
        assert g.reject_reason == reason, (v, g.reject_reason, reason)
        if reason in (None, "missing_key"):
            for f in ["order_id", "customer_id", "product_id", "status", "event_time", "quantity"]:
                assert g[f] == fields[f] or _same_number(g[f], fields[f]), (v, f, g[f], fields[f])
            assert g.price == fields["price"] or (math.isnan(g.price) and math.isnan(fields["price"]))

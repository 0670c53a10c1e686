import pytest
from pyspark.sql import functions as F

import brute
import oracle
from tidemark import jobs


def _collect(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_orders_matches_brute_force(spark, folder):
    d = f"{oracle.data_root()}/{folder}"
    expected = brute.decoded(d)
    got = _collect(jobs.decode_orders(spark, d), ["kafka_partition", "kafka_offset"])
    assert len(got) == len(expected)
    for (topic, part, off), e in expected.items():
        g = got[(part, off)]
        for f in ["order_id", "customer_id", "product_id", "quantity", "status", "event_time"]:
            assert g[f] == e[f], (part, off, f, g[f], e[f])
        assert (g["price"] == e["price"]) or (g["price"] != g["price"] and e["price"] != e["price"])
        assert g["record_time"].replace(tzinfo=None) == e["record_time"].replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_and_table_cover_every_position_once(spark, folder):
    d = f"{oracle.data_root()}/{folder}"
    msgs = brute.messages(d)
    expected_rejects = {}
    expected_table = set()
    for (topic, part, off), m in msgs.items():
        if topic != "order-events":
            continue
        reason, _ = brute.classify(m["value"])
        if reason is None:
            expected_table.add((part, off))
        else:
            expected_rejects[(part, off)] = reason
    rejects = {(r.kafka_partition, r.kafka_offset): r.reject_reason for r in jobs.ingest_rejects(spark, d).collect()}
    table = [(r.kafka_partition, r.kafka_offset) for r in jobs.materialize_orders(spark, d).collect()]
    assert rejects == expected_rejects
    assert sorted(table) == sorted(expected_table)
    assert not (set(rejects) & set(table))


def test_table_event_time_rules(spark, odd):
    table = {(r.kafka_partition, r.kafka_offset): r for r in jobs.materialize_orders(spark, odd).collect()}
    decoded = brute.decoded(odd)
    for (topic, part, off), e in decoded.items():
        if e["order_id"] is None:
            continue
        got = table[(part, off)].event_time
        if e["event_time"] is None:
            want = e["record_time"]
        else:
            want = brute.to_utc(e["event_time"])
        if want is None:
            assert got is None
        else:
            assert got.replace(tzinfo=None) == want.replace(tzinfo=None), (e["event_time"], got, want)


def test_handmade_payloads(spark):
    # Made-up messages covering each decoding rule.
    values = [
        b'{"order_id":"a","quantity":"3","price":"1.5","extra":1}',
        b'{"order_id":7,"quantity":2.9,"price":"NaN","status":null}',
        b'{"order_id":"b","quantity":"x"}',
        b'{"order_id":"c","quantity":true}',
        b'{"order_id":{"k":1}}',
        b'{"order_id":"d","quantity":3000000000}',
        b"{}",
        b"null",
        b"[1]",
        b"",
        b'{"order_id":"e","price":',
        None,
        b'{"order_id":"f","customer_id":"c\xff"}',
        b'{"order_id":"g","status":"CONFIRMED","status":"PLACED"}',
        b'{"order_id":"h","price":true}',
        b'{"order_id":"i","customer_id":["x"]}',
    ]
    rows = [(None, v, "order-events", 0, i, "2026-05-04 00:00:00") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp string")
    df = df.withColumn("timestamp", F.to_timestamp("timestamp"))
    from tidemark.operators.decode import classify

    got = {r.kafka_offset: r for r in classify(df).collect()}
    reasons = [got[i].reject_reason for i in range(len(values))]
    assert reasons == [
        None,
        None,
        "bad_field",
        "bad_field",
        "bad_field",
        "bad_field",
        "missing_key",
        "not_object",
        "not_object",
        "malformed",
        "malformed",
        "tombstone",
        "malformed",
        None,
        "bad_field",
        "bad_field",
    ]
    assert (got[0].quantity, got[0].price) == (3, 1.5)
    assert got[1].order_id == "7" and got[1].quantity == 2 and got[1].price != got[1].price and got[1].status is None
    assert got[13].status == "PLACED"


# Payloads made up for this test.
PAYLOADS = [
    (b'{"order_id":"a"} trailing', None, None, True),
    (b'{"order_id":"a"}{"order_id":"b"}', None, None, True),
    (b'{"order_id":"a"},7', None, None, True),
    (b'{"order_id":"a","price":"12.5d"}', "a", None, True),
    (b'{"order_id":"a","price":"1f"}', "a", None, True),
    (b'{"order_id":"a","price":"0x1p3"}', "a", None, True),
    (b'{"order_id":12345678.5,"price":"1e2"}', "12345678.5", 100.0, False),
    (b'{"order_id":0.0001,"price":" 12.5"}', "0.0001", 12.5, False),
    (b'{"order_id":2.0}', "2.0", 0.0, False),
    (b'{"a":1},11]', None, None, True),
    (b'{"order_id":12.50,"note":"x"}', "12.50", 0.0, False),
    (b'{"order_id" : 1e3 }', "1e3", 0.0, False),
    (b'{"order_id":7.50,"more":{"order_id":8.50}}', "7.5", 0.0, False),
    (b'{"order_id":7.50,"order_id":1.10}', "1.10", 0.0, False),
]


@pytest.mark.parametrize("value,order_id,price,refused", PAYLOADS)
def test_trailing_text_and_numbers_as_text(spark, value, order_id, price, refused):
    from tidemark import configure_session
    from tidemark.functions import payload

    configure_session(spark)
    parsed = spark.createDataFrame([(value,)], "v binary").withColumn("p", payload.parse_payload(F.col("v")))
    fields = payload.decoded_fields(F.col("p"), F.col("v").cast("string"))
    row = parsed.select(F.col("p").isNull().alias("none"), fields["order_id"].alias("id"), fields["price"].alias("price"), fields["_bad"].alias("bad")).first()
    assert (row["none"] or row["bad"]) == refused
    assert row["id"] == order_id
    if not refused:
        assert row["price"] == price


def test_event_time_forms(spark):
    from tidemark.functions.event_time import to_utc_timestamp

    forms = {
        "2026-05-04T10:00Z": "2026-05-04 10:00:00",
        "2026-05-04T10:00:00+0200": "2026-05-04 08:00:00",
        "2026-05-04T10:00+02:00": "2026-05-04 08:00:00",
        "2026-05-04T10:00:00Z\n": None,
        "2026-05-04T10:00:00": None,
    }
    rows = spark.createDataFrame([(t,) for t in forms], "t string").select("t", to_utc_timestamp(F.col("t")).cast("string").alias("utc"))
    assert {r.t: r.utc for r in rows.collect()} == forms


def test_sketch_counts_empty_customer(spark):
    from tidemark.operators.sketches import distinct_customers

    rows = spark.sql("SELECT 'p' product_id, explode(array('', 'a', 'b', 'b')) customer_id, timestamp'2026-05-04 10:00:00' record_time")
    assert distinct_customers(rows).first()["customers"] == 3

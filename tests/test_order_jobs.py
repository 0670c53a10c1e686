"""Decode-based jobs compared with brute-force restatements over the small landed tables."""

import math
from collections import Counter, defaultdict

import pytest

import brute
import oracle
from tidemark import jobs
from tidemark.sources.topic import count_positions

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return f"{oracle.data_root()}/{folder}"


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def _close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_windowed_revenue(spark, folder):
    d = _dir(folder)
    want = brute.windowed_revenue(d)
    got = {(r.product_id, _naive(r.window_start)): r for r in jobs.windowed_revenue(spark, d).collect()}
    assert len(got) == len(want)
    for (p, ws), (rev, n) in want.items():
        r = got[(p, _naive(ws))]
        assert _close(r.revenue_usd, rev) and r.orders == n
        assert (r.window_end - r.window_start).total_seconds() == 60


@pytest.mark.parametrize("folder", FOLDERS)
def test_zero_grace_revenue_and_late_rows(spark, folder):
    d = _dir(folder)
    on_time, late = brute.zero_grace(d)
    got = {(r.product_id, _naive(r.window_start)): r for r in jobs.product_revenue_stream(spark, d).collect()}
    assert len(got) == len(on_time)
    for (p, ws), (rev, n) in on_time.items():
        r = got[(p, _naive(ws))]
        assert _close(r.revenue_usd, rev) and r.orders == n
    late_got = {(r.kafka_partition, r.kafka_offset): r for r in jobs.late_rows(spark, d).collect()}
    assert set(late_got) == {(r["partition"], r["offset"]) for r, _, _ in late}
    for r, ws, clock in late:
        g = late_got[(r["partition"], r["offset"])]
        assert _naive(g.clock_time) == _naive(clock) and _naive(g.window_start) == _naive(ws)
    # on-time plus late equals the batch total
    total = sum(v[0] for v in brute.windowed_revenue(d).values())
    assert _close(sum(v[0] for v in on_time.values()) + sum(r["price"] for r, _, _ in late), total)


def test_zero_grace_chunks_agree(spark, sf01):
    """The chunked running clock gives the same late rows with tiny chunks as with one chunk."""
    from tidemark.operators import lateness
    from tidemark.operators.decode import decoded_orders
    from tidemark.sources.tables import load_topic

    decoded = decoded_orders(load_topic(spark, sf01), "order-events")
    big = {tuple(r) for r in lateness.late_rows(lateness.with_clock(decoded)).collect()}
    small = {tuple(r) for r in lateness.late_rows(lateness.with_clock(decoded, chunk_span=7)).collect()}
    assert big == small and big


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_customer_and_nonpositive(spark, folder):
    d = _dir(folder)
    dec = brute.decoded(d)
    daily = defaultdict(lambda: [0.0, 0])
    cust = defaultdict(lambda: [set(), 0, 0.0])
    nonpos = defaultdict(lambda: [0, 0, 0, 0.0])
    for r in dec.values():
        if brute.adds_revenue(r):
            a = daily[(r["product_id"], brute.day(r["record_time"]))]
            a[0] += r["price"]
            a[1] += 1
        if r["customer_id"] is not None:
            c = cust[r["customer_id"]]
            if r["order_id"] is not None:
                c[0].add(r["order_id"])
            c[1] += 1
            if r["price"] > 0 and not math.isnan(r["price"]):
                c[2] += r["price"]
        p = r["price"]
        if math.isnan(p) or p <= 0:
            n = nonpos[(r["product_id"], brute.day(r["record_time"]))]
            if math.isnan(p):
                n[2] += 1
            elif p == 0:
                n[0] += 1
            else:
                n[1] += 1
                n[3] += p
    got = {(r.product_id, r.day): r for r in jobs.daily_product_revenue(spark, d).collect()}
    assert len(got) == len(daily)
    for k, (rev, n) in daily.items():
        assert _close(got[k].revenue_usd, rev) and got[k].orders == n
    got = {r.customer_id: r for r in jobs.customer_revenue(spark, d).collect()}
    assert len(got) == len(cust)
    for k, (orders, n, rev) in cust.items():
        assert got[k].orders == len(orders) and got[k].messages == n and _close(got[k].revenue_usd, rev)
    got = {(r.product_id, r.day): r for r in jobs.nonpositive_price_orders(spark, d).collect()}
    assert len(got) == len(nonpos)
    for k, (z, neg, nan, tot) in nonpos.items():
        g = got[k]
        assert (g.zero_price, g.negative_price, g.nan_price) == (z, neg, nan) and _close(g.negative_total, tot)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_hourly(spark, folder):
    d = _dir(folder)
    hourly = defaultdict(float)
    for r in brute.decoded(d).values():
        if brute.adds_revenue(r):
            hourly[(brute.hour(r["record_time"]), r["product_id"])] += r["price"]
    by_hour = defaultdict(list)
    for (h, p), rev in hourly.items():
        by_hour[h].append((-rev, p))
    got = defaultdict(list)
    for r in jobs.top_products_hourly(spark, d).collect():
        got[_naive(r.hour_start)].append((r.rank, r.product_id))
    assert len(got) == len(by_hour)
    for h, items in by_hour.items():
        want = [p for _, p in sorted(items)[:10]]
        have = [p for _, p in sorted(got[_naive(h)])]
        # products tied on revenue up to rounding may swap; compare revenue sets instead of order
        assert len(have) == len(want)
        assert {round(hourly[(h, p)], 6) for p in have} == {round(hourly[(h, p)], 6) for p in want}


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_state_and_funnel(spark, folder):
    d = _dir(folder)
    best, counts = brute.latest_per_order(d)
    got = {r.order_id: r for r in jobs.order_state_upsert(spark, d).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        g = got[k]
        assert (g.kafka_partition, g.kafka_offset) == (r["partition"], r["offset"])
        assert g.messages == counts[k]
    best_t, _ = brute.latest_per_order(d, topic=None, per_topic=True)
    funnel = Counter((t, r["status"]) for (t, _), r in best_t.items())
    got = {(r.topic, r.status): r.orders for r in jobs.status_funnel(spark, d).collect()}
    assert got == dict(funnel)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeats_cross_topic_and_keys(spark, folder):
    d = _dir(folder)
    dec = brute.decoded(d)
    pos = defaultdict(list)
    for r in dec.values():
        if r["order_id"] is not None:
            pos[(r["order_id"], r["status"])].append((r["partition"], r["offset"]))
    want = {k: (len(v), min(v)) for k, v in pos.items() if len(v) >= 2}
    got = {(r.order_id, r.status): (r.positions, (r.first_offset_partition, r.first_offset)) for r in jobs.repeated_order_events(spark, d).collect()}
    assert got == want

    all_dec = brute.decoded(d, topic=None)
    per = defaultdict(Counter)
    for r in all_dec.values():
        if r["order_id"] is not None:
            per[r["order_id"]][r["topic"]] += 1
    want = {(o, t): (n, len(c)) for o, c in per.items() if len(c) >= 2 for t, n in c.items()}
    got = {(r.order_id, r.topic): (r.messages, r.topics) for r in jobs.cross_topic_duplicate_orders(spark, d).collect()}
    assert got == want

    want = {}
    for r in dec.values():
        key = r["key"]
        text = None if key is None else key.decode("utf-8", errors="replace")
        invalid = key is not None and text != key.decode("utf-8", errors="ignore")
        if invalid or text != r["customer_id"]:
            want[(r["partition"], r["offset"])] = (text, r["customer_id"])
    got = {(r.kafka_partition, r.kafka_offset): (r.key_text, r.customer_id) for r in jobs.key_payload_mismatch(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_forward_placed_orders(spark, folder):
    import json

    d = _dir(folder)
    want = {
        (r["partition"], r["offset"]): (r["key"], {f: r[f] for f in brute.FIELDS})
        for r in brute.decoded(d).values()
        if r["status"] == "PLACED"
    }
    got = {}
    for r in jobs.forward_placed_orders(spark, d).collect():
        got[(r.kafka_partition, r.kafka_offset)] = (None if r.key is None else bytes(r.key), json.loads(r.value))
    assert set(got) == set(want)
    for k, (key, payload) in want.items():
        assert got[k][0] == key
        g = got[k][1]
        assert set(g) == set(brute.FIELDS)
        for f in brute.FIELDS:
            if f == "price" and isinstance(payload[f], float) and math.isnan(payload[f]):
                continue
            assert g[f] == payload[f], (k, f, g[f], payload[f])


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_reports(spark, folder):
    d = _dir(folder)
    msgs = brute.messages(d)
    census = Counter()
    rejects = Counter()
    totals = Counter()
    for (t, p, o), m in msgs.items():
        types = brute.json_types(m["value"])
        if types:
            census.update(types)
        reason, _ = brute.classify(m["value"])
        totals[(t, p)] += 1
        if reason:
            rejects[(t, p, reason)] += 1
    got = {(r.field, r.json_type): r.messages for r in jobs.payload_field_census(spark, d).collect()}
    assert got == dict(census)
    got = {(r.topic, r.partition, r.reject_reason): (r.rejects, r.messages) for r in jobs.reject_summary(spark, d).collect()}
    assert got == {k: (n, totals[(k[0], k[1])]) for k, n in rejects.items()}
    quality = Counter((r["topic"], brute.outcome(r["event_time"])) for r in brute.decoded(d, topic=None).values())
    got = {(r.topic, r.outcome): r.messages for r in jobs.event_time_quality(spark, d).collect()}
    assert got == dict(quality)


def test_positions_are_counted_in_blocks(spark):
    # Made-up positions: each comes twice, offsets start below zero, and some rows have none.
    rows = [("t", p, o, "even" if o % 2 == 0 else "odd") for p in (0, None) for o in range(-100, 900)] * 2
    rows += [("t", 0, None, "even")] * 3 + [("u", 0, 1 << 40, "even")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, kind string")
    got = count_positions(df, "n").collect()
    assert len(got) < 80
    total = Counter()
    for r in got:
        total[r.kind] += r.n
    assert total == {"even": 1002, "odd": 1000}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_jobs_within_bounds(spark, folder):
    d = _dir(folder)
    dec = brute.decoded(d)
    groups = defaultdict(list)
    for r in dec.values():
        if r["product_id"] is not None and r["customer_id"] is not None:
            groups[(r["product_id"], brute.hour(r["record_time"]))].append(r["customer_id"])
    got = {(r.product_id, _naive(r.hour_start)): r for r in jobs.distinct_customers_approx(spark, d).collect()}
    assert len(got) == len(groups)
    within5 = 0
    for (p, h), cs in groups.items():
        g = got[(p, _naive(h))]
        exact = len(set(cs))
        assert g.messages == len(cs)
        if exact < 10:
            assert g.customers == exact
        assert abs(g.customers - exact) <= 0.15 * exact
        within5 += abs(g.customers - exact) <= 0.05 * exact
    assert within5 >= 0.95 * len(groups)

    prices = defaultdict(list)
    for r in dec.values():
        if brute.adds_revenue(r):
            prices[r["product_id"]].append(r["price"])
    got = {r.product_id: r for r in jobs.price_quantiles_approx(spark, d).collect()}
    assert len(got) == len(prices)
    for p, ps in prices.items():
        ps.sort()
        n = len(ps)
        g = got[p]
        assert g.messages == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(ps) if x == v]
            assert ranks, (p, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)

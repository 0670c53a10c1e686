"""More jobs checked against brute-force restatements or exact round trips."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

import brute
import oracle
from tidemark import jobs
from tidemark.operators import audit

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return f"{oracle.data_root()}/{folder}"


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def _table_positions(d, topic="order-events"):
    out = set()
    for (t, p, o), m in brute.messages(d).items():
        if t == topic and brute.classify(m["value"])[0] is None:
            out.add((p, o))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_messages_format(spark, folder):
    d = _dir(folder)
    rows = jobs.product_revenue_messages(spark, d).collect()
    final = {(r.product_id, r.window_start): r.revenue_usd for r in jobs.product_revenue_stream(spark, d).collect()}
    assert len(rows) == len(final)
    for r in rows:
        body = json.loads(r.value)
        assert list(body) == ["product", "window_start_ms", "revenue_usd"]
        assert body["product"] == r.key
        text = r.value.split('"revenue_usd":')[1].rstrip("}")
        assert len(text.split(".")[1]) == 2, r.value
        starts = [ws for (p, ws) in final if p == r.key and int(ws.timestamp() * 1000) == body["window_start_ms"]]
        assert len(starts) == 1
        assert abs(float(text) - final[(r.key, starts[0])]) <= 0.005 + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_commits_report(spark, folder):
    d = _dir(folder)
    oracle.assert_same(jobs.append_commits(spark, d), d, audit.APPEND_COMMITS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_compact_keeps_rows(spark, folder):
    d = _dir(folder)
    got = oracle.multiset(jobs.compact_table(spark, d).collect())
    want = oracle.multiset(spark.read.parquet(f"{d}/landed_orders.parquet").select(*jobs.table_columns()).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_registered_topics(spark, folder):
    d = _dir(folder)
    reg = brute.rows(d, "table_registry")
    targets = {
        (r["topic"], r["table_name"] or r["topic"].replace(".", "_").replace("-", "_"))
        for r in reg
        if r["status"] in ("starting", "running")
    }
    want = set()
    for topic, name in targets:
        for p, o in _table_positions(d, topic):
            want.add((name, p, o))
    got = [(r.table_name, r.kafka_partition, r.kafka_offset) for r in jobs.materialize_registered_topics(spark, d).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_resume_and_reconcile(spark, folder):
    d = _dir(folder)
    saves = {}
    for r in brute.rows(d, "offset_log"):
        if r["table_name"] == "orders" and r["topic"] == "order-events":
            k = (r["committed_at"], r["next_offset"])
            if r["partition"] not in saves or k > saves[r["partition"]]:
                saves[r["partition"]] = k
    want = {(p, o) for p, o in _table_positions(d) if p not in saves or o >= saves[p][1]}
    got = {(r.kafka_partition, r.kafka_offset) for r in jobs.resume_ingest_from_offsets(spark, d).collect()}
    assert got == want

    a = _table_positions(d)
    b = {(r["kafka_partition"], r["kafka_offset"]) for r in brute.rows(d, "landed_orders")}
    parts = {p for p, _ in a | b}
    want = {
        p: (
            len({x for x in a & b if x[0] == p}),
            len({x for x in a - b if x[0] == p}),
            len({x for x in b - a if x[0] == p}),
        )
        for p in parts
    }
    got = {r.kafka_partition: (r.in_both, r.topic_only, r.table_only) for r in jobs.topic_table_reconcile(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_time_revenue_and_late_impact(spark, folder):
    d = _dir(folder)
    acc = defaultdict(lambda: [0.0, 0])
    for r in brute.decoded(d).values():
        if brute.adds_revenue(r):
            et = brute.to_utc(r["event_time"])
            if et is not None:
                a = acc[(r["product_id"], brute.minute(et))]
                a[0] += r["price"]
                a[1] += 1
    got = {(r.product_id, _naive(r.window_start)): (r.revenue_usd, r.orders) for r in jobs.revenue_by_event_time(spark, d).collect()}
    assert len(got) == len(acc)
    for (p, ws), (rev, n) in acc.items():
        g = got[(p, _naive(ws))]
        assert abs(g[0] - rev) < 1e-6 and g[1] == n

    _, late = brute.zero_grace(d)
    impact = defaultdict(lambda: [0, 0.0])
    for r, _, _ in late:
        i = impact[(r["product_id"], brute.hour(r["record_time"]))]
        i[0] += 1
        i[1] += r["price"]
    got = {(r.product_id, _naive(r.hour_start)): (r.late_messages, r.late_revenue_usd) for r in jobs.late_revenue_impact(spark, d).collect()}
    assert set(got) == {(p, _naive(h)) for p, h in impact}
    for (p, h), (n, rev) in impact.items():
        assert got[(p, _naive(h))][0] == n and abs(got[(p, _naive(h))][1] - rev) < 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_placed_per_minute_stream_equals_batch(spark, folder):
    d = _dir(folder)
    want = Counter(
        (r["topic"], brute.minute(r["record_time"]))
        for r in brute.decoded(d, topic=None).values()
        if r["status"] == "PLACED"
    )
    got = {(r.topic, _naive(r.minute_start)): r.placed for r in jobs.placed_orders_per_minute_stream(spark, d).collect()}
    assert got == {(t, _naive(m)): n for (t, m), n in want.items()}
    batch = {(r.topic, _naive(r.minute_start)): r.placed for r in jobs.placed_orders_per_minute(spark, d).collect()}
    assert batch == got


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_lag_quantiles_within_rank_error(spark, folder):
    d = _dir(folder)
    delays = defaultdict(list)
    for r in brute.decoded(d, topic=None).values():
        et = brute.to_utc(r["event_time"])
        if et is not None:
            delays[r["topic"]].append((r["record_time"] - et) / timedelta(microseconds=1) / 1e6)
    got = {r.topic: r for r in jobs.event_lag_quantiles(spark, d).collect()}
    assert set(got) == set(delays)
    for topic, ds in delays.items():
        ds.sort()
        n = len(ds)
        g = got[topic]
        assert g.messages == n
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            exact = max(1, math.ceil(q * n))
            lo = sum(1 for x in ds if x < v - 1e-6) + 1
            hi = sum(1 for x in ds if x <= v + 1e-6)
            assert lo - max(1, 0.01 * n) <= exact <= hi + max(1, 0.01 * n), (topic, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_latency(spark, folder):
    d = _dir(folder)
    ts = {}
    for (t, p, o), m in brute.messages(d).items():
        if t == "order-events":
            ts[(p, o)] = m["timestamp"]
    per = defaultdict(list)
    rows = Counter()
    for r in brute.rows(d, "landed_orders"):
        rows[r["snapshot_id"]] += 1
        src = ts.get((r["kafka_partition"], r["kafka_offset"]))
        if src is not None:
            per[r["snapshot_id"]].append((r["committed_at"] - src) / timedelta(microseconds=1) / 1e6)
    got = {r.snapshot_id: r for r in jobs.ingest_latency(spark, d).collect()}
    assert set(got) == set(rows)
    for sid, n in rows.items():
        g = got[sid]
        assert g.rows == n and g.matched == len(per[sid])
        if per[sid]:
            ds = sorted(per[sid])
            assert ds[0] - 1e-6 <= g.p50_seconds <= ds[-1] + 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_status_times(spark, folder):
    d = _dir(folder)
    want = {}
    for r in brute.decoded(d).values():
        if r["order_id"] is None:
            continue
        w = want.setdefault(r["order_id"], {"messages": 0})
        w["messages"] += 1
        et = brute.table_event_time(r)
        if et is not None and r["status"] in ("PLACED", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"):
            k = r["status"].lower() + "_at"
            w[k] = et if k not in w else min(w[k], et)
    got = {r.order_id: r for r in jobs.order_status_times(spark, d).collect()}
    assert set(got) == set(want)
    for oid, w in want.items():
        g = got[oid]
        assert g.messages == w["messages"]
        for k in ("placed_at", "confirmed_at", "shipped_at", "delivered_at", "cancelled_at"):
            assert _naive(g[k]) == _naive(w.get(k)), (oid, k)
        if "placed_at" in w and "delivered_at" in w:
            assert abs(g.placed_to_delivered_seconds - (w["delivered_at"] - w["placed_at"]).total_seconds()) < 1e-6
        else:
            assert g.placed_to_delivered_seconds is None

"""Brute-force, single-process restatements of the jobs' rules, used only to check the Spark jobs.

Everything here reads a landed table with pyarrow and loops over rows in plain Python.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})$")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def messages(data_dir):
    out = {}
    for r in rows(data_dir, "order_topic"):
        r["timestamp"] = _utc(r["timestamp"])
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


class Bad(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Bad()
    if isinstance(v, str):
        return v
    return str(v)


def _quantity(v):
    if v is None:
        return 0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Bad()
    if isinstance(v, str):
        if not INT_TEXT.match(v):
            raise Bad()
        q = int(v)
    elif isinstance(v, int):
        q = v
    else:
        q = int(math.trunc(v))
    if not -(2**31) <= q < 2**31:
        raise Bad()
    return q


def _price(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Bad()
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            raise Bad()
    return float(v)


FIELDS = ["order_id", "customer_id", "product_id", "quantity", "price", "status", "event_time"]


def classify(value):
    """(reason, fields) for one message value; reason None when the table keeps it."""
    if value is None:
        return "tombstone", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=lambda kv: ("obj", dict(kv)), parse_constant=_reject_constant)
    except Exception:
        return "malformed", None
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return "not_object", None
    d = obj[1]

    def plain(v):
        if isinstance(v, tuple) and v[0] == "obj":
            return {}
        return v

    try:
        f = {
            "order_id": _text(plain(d.get("order_id"))),
            "customer_id": _text(plain(d.get("customer_id"))),
            "product_id": _text(plain(d.get("product_id"))),
            "status": _text(plain(d.get("status"))),
            "event_time": _text(plain(d.get("event_time"))),
            "quantity": _quantity(plain(d.get("quantity"))),
            "price": _price(plain(d.get("price"))),
        }
    except Bad:
        return "bad_field", None
    if f["order_id"] is None:
        return "missing_key", f
    return None, f


def to_utc(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def decoded(data_dir, topic="order-events"):
    """{(topic, partition, offset): row} of messages that decode."""
    out = {}
    for pos, m in messages(data_dir).items():
        if topic is not None and m["topic"] != topic:
            continue
        reason, f = classify(m["value"])
        if reason in (None, "missing_key"):
            out[pos] = dict(f, record_time=m["timestamp"], key=m["key"], topic=m["topic"], partition=pos[1], offset=pos[2])
    return out


def minute(ts):
    us = (ts - EPOCH) // timedelta(microseconds=1)
    return EPOCH + timedelta(microseconds=us - us % 60_000_000)


def hour(ts):
    us = (ts - EPOCH) // timedelta(microseconds=1)
    return EPOCH + timedelta(microseconds=us - us % 3_600_000_000)


def adds_revenue(r):
    p = r["price"]
    return p > 0 and not math.isnan(p) and r["product_id"] is not None


def windowed_revenue(data_dir, topic="order-events"):
    acc = defaultdict(lambda: [0.0, 0])
    for r in decoded(data_dir, topic).values():
        if adds_revenue(r):
            a = acc[(r["product_id"], minute(r["record_time"]))]
            a[0] += r["price"]
            a[1] += 1
    return acc


def zero_grace(data_dir, topic="order-events"):
    """(on-time sums per (product, window), late rows) with one clock per partition in offset order."""
    by_part = defaultdict(list)
    for r in decoded(data_dir, topic).values():
        if adds_revenue(r):
            by_part[r["partition"]].append(r)
    acc = defaultdict(lambda: [0.0, 0])
    late = []
    for part, rs in by_part.items():
        clock = None
        for r in sorted(rs, key=lambda x: x["offset"]):
            ws = minute(r["record_time"])
            we = ws + timedelta(minutes=1)
            if clock is not None and we <= clock:
                late.append((r, ws, clock))
            else:
                a = acc[(r["product_id"], ws)]
                a[0] += r["price"]
                a[1] += 1
            clock = r["record_time"] if clock is None else max(clock, r["record_time"])
    return acc, late


def day(ts):
    return ts.date()


def table_event_time(r):
    return r["record_time"] if r["event_time"] is None else to_utc(r["event_time"])


def recency(r):
    et = table_event_time(r)
    return (et is not None, et or EPOCH, r["record_time"], r["partition"], r["offset"])


def latest_per_order(data_dir, topic="order-events", per_topic=False):
    best = {}
    counts = defaultdict(int)
    for r in decoded(data_dir, topic).values():
        if r["order_id"] is None:
            continue
        k = (r["topic"], r["order_id"]) if per_topic else r["order_id"]
        counts[k] += 1
        if k not in best or recency(r) > recency(best[k]):
            best[k] = r
    return best, counts


def outcome(text):
    if text is None:
        return "missing"
    if to_utc(text) is None:
        return "unparsed"
    if text.endswith("Z") or text.endswith("+00:00"):
        return "utc"
    return "offset"


def json_types(value):
    """Set of (field, json type) of a message value that is a JSON object, else None."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        pairs = json.loads(text, object_pairs_hook=lambda kv: ("obj", kv), parse_constant=_reject_constant)
    except Exception:
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return None

    def jt(v):
        if isinstance(v, tuple) and v[0] == "obj":
            return "object"
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array"

    return {(k, jt(v)) for k, v in pairs[1]}

"""Seen positions as ranges of offsets, and topics whose keys stay together."""

import random
from collections import Counter, defaultdict

import pytest

import oracle
from tidemark import jobs
from tidemark.sources.tables import load_topic
from tidemark.sources.topic import topic_scan
from tidemark.streaming.positions import SEEN, unseen


def ranges_of(offsets):
    starts = [o for o in sorted(offsets) if o - 1 not in offsets]
    ends = [o for o in sorted(offsets) if o + 1 not in offsets]
    return list(zip(starts, ends, strict=True))


def test_ranges_grow_with_gaps(spark):
    """Made-up batches in any order, with copies; chunks of four offsets cut through the ranges."""
    pick, seen = random.Random(3), defaultdict(set)
    state = spark.createDataFrame([], SEEN)
    for _ in range(4):
        batch = [("t", pick.randrange(2), pick.randrange(40), b"v") for _ in range(30)]
        fresh, ranges = unseen(spark.createDataFrame(batch, "topic string, partition int, offset long, value binary"), state, span=4)
        assert Counter((r.partition, r.offset) for r in fresh.collect()) == Counter({(p, o) for _, p, o, _ in batch if o not in seen[p]})
        for _, p, o, _ in batch:
            seen[p].add(o)
        rows = ranges.collect()
        for p, offsets in seen.items():
            assert sorted((r["first"], r["last"]) for r in rows if r.partition == p) == ranges_of(offsets)
        state = spark.createDataFrame(rows, SEEN)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repartitioned_topic(spark, folder):
    d = f"{oracle.data_root()}/{folder}"
    rows = jobs.repartition_topic(spark, d, partitions=5).collect()
    want = topic_scan(load_topic(spark, d), "order-events").collect()
    envelope = lambda p, o, r: (p, o, r.key, r.value, r.timestamp)
    assert Counter(envelope(r.source_partition, r.source_offset, r) for r in rows) == Counter(envelope(r.partition, r.offset, r) for r in want)
    placed, partitions = defaultdict(list), defaultdict(set)
    for r in rows:
        placed[r.partition].append(r.offset)
        if r.key is not None:
            partitions[bytes(r.key)].add(r.partition)
    assert set(placed) == set(range(5)) and all(sorted(o) == list(range(len(o))) for o in placed.values())
    assert all(len(found) == 1 for found in partitions.values())
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.offset):
        by_key[r.key, r.source_partition].append(r.source_offset)
    assert all(offsets == sorted(offsets) for (key, _), offsets in by_key.items() if key is not None)

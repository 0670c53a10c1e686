"""Replayed commits built from real landed rows: audits agree with SQL, and dedupe removes them."""

import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from tidemark import jobs
from tidemark.operators import audit


@pytest.fixture(scope="module")
def replayed_dir(spark, sf01):
    landed = spark.read.parquet(f"{sf01}/landed_orders.parquet")
    first, last = landed.agg(F.min("committed_at"), F.max("committed_at")).first()
    # Made up for the test: commit 11 rewrites every 5th row of the table an hour after the
    # last commit, and commits 21..25 each rewrite the same ten positions again (a hot group).
    again = landed.filter(F.col("kafka_offset") % 5 == 0).withColumn("snapshot_id", F.lit(11).cast("long")).withColumn(
        "committed_at", F.lit(last) + F.expr("INTERVAL 1 HOUR")
    )
    hot = landed.orderBy("kafka_partition", "kafka_offset").limit(10)
    hot_copies = [
        hot.withColumn("snapshot_id", F.lit(20 + i).cast("long")).withColumn(
            "committed_at", F.lit(first) + F.expr(f"INTERVAL {i} DAYS")
        )
        for i in range(1, 6)
    ]
    out = landed.unionByName(again)
    for h in hot_copies:
        out = out.unionByName(h)
    folder = tempfile.mkdtemp(prefix="replays-", dir="/tmp")
    out.write.parquet(f"{folder}/landed_orders.parquet")
    return folder


@pytest.mark.parametrize(
    "name,sql",
    [
        ("replayed_commits", audit.REPLAYED_COMMITS_SQL),
        ("dedupe_replays", audit.DEDUPE_REPLAYS_SQL),
        ("batch_audit", audit.BATCH_AUDIT_SQL),
        ("offset_high_water", audit.OFFSET_HIGH_WATER_SQL),
        ("append_commits", audit.APPEND_COMMITS_SQL),
    ],
)
def test_replay_audits_match_sql(spark, replayed_dir, name, sql):
    oracle.assert_same(getattr(jobs, name)(spark, replayed_dir), replayed_dir, sql)


def test_dedupe_restores_original_positions(spark, replayed_dir, sf01):
    deduped = jobs.dedupe_replays(spark, replayed_dir)
    original = spark.read.parquet(f"{sf01}/landed_orders.parquet")
    assert deduped.count() == original.select("kafka_partition", "kafka_offset").distinct().count()
    assert jobs.replayed_commits(spark, replayed_dir).count() == 6


def test_offset_gaps_from_removed_rows(spark, sf01):
    landed = spark.read.parquet(f"{sf01}/landed_orders.parquet")
    # Made up for the test: drop runs of offsets so that gaps of several lengths appear.
    holes = landed.filter(~((F.col("kafka_offset") % 97).between(3, 7) | (F.col("kafka_offset") % 211 == 0)))
    folder = tempfile.mkdtemp(prefix="gaps-", dir="/tmp")
    holes.write.parquet(f"{folder}/landed_orders.parquet")
    got = jobs.offset_gaps_in_table(spark, folder)
    assert got.count() > 10
    oracle.assert_same(got, folder, audit.OFFSET_GAPS_IN_TABLE_SQL)
    from tidemark.operators.audit import offset_gaps

    small_chunks = offset_gaps(spark.read.parquet(f"{folder}/landed_orders.parquet"), chunk_span=50)
    assert sorted(tuple(r) for r in small_chunks.collect()) == sorted(tuple(r) for r in got.collect())

"""Changes of a table: whole versions, commits that stay readable, runs that stop halfway."""

import pytest
from pyspark.sql import functions as F

import oracle
from tidemark import jobs, work_dir
from tidemark.operators import audit
from tidemark.schemas import LANDED_COLUMNS
from tidemark.sources.versioned_table import VersionedTable


@pytest.fixture
def table(spark, odd):
    made = VersionedTable(spark, work_dir(spark, "orders") + "/table")
    made.rewrite(spark.read.parquet(f"{odd}/landed_orders.parquet").select(*LANDED_COLUMNS))
    return made


def rows(df):
    return oracle.multiset(df.collect())


def test_repair_appends_once(spark, odd, table):
    before = rows(table.read())
    added = jobs.repair_missing_rows(spark, odd, table=table.path)
    assert added.count() > 0 and table.versions() == [1]
    assert rows(table.read()) - before and not before - rows(table.read())
    assert table.read().count() == sum(before.values()) + added.count()
    folders = table._folders(table.folder())
    assert jobs.repair_missing_rows(spark, odd, table=table.path).count() == 0
    assert table._folders(table.folder()) == folders


def test_compaction_keeps_earlier_commits(spark, odd, table):
    jobs.repair_missing_rows(spark, odd, table=table.path)
    times = [r[0] for r in table.read().select("committed_at").distinct().orderBy("committed_at").collect()]
    as_of = str(times[len(times) // 2])
    before, earlier = rows(table.read()), rows(audit.as_of(table.read(), as_of))
    jobs.compact_table(spark, odd, table=table.path)
    assert table.versions() == [1, 2] and len(table.read().inputFiles()) == 1
    assert rows(table.read()) == before == rows(table.read(1))
    assert rows(audit.as_of(table.read(), as_of)) == earlier and earlier != before


def test_erased_rows_are_in_no_readable_version(spark, odd, table):
    someone = table.read().filter("customer_id like 'c-%'").first().customer_id
    kept = rows(table.read().filter(~F.col("customer_id").eqNullSafe(someone)))
    jobs.compact_table(spark, odd, table=table.path)
    jobs.erase_customer(spark, odd, someone, table=table.path)
    assert rows(table.read()) == kept and table.versions() == [3]
    with pytest.raises(LookupError):
        table.read(1)
    assert len(table.superseded()) == 2
    jobs.erase_customer(spark, odd, someone, table=table.path)
    assert table.versions() == [3]


def test_evolved_table_takes_old_and_new_batches(spark, odd, table):
    old = table.read().limit(1)
    jobs.evolve_order_table(spark, odd, table=table.path)
    n = table.read().count()
    table.append(old)
    table.append(old.withColumn("note", F.lit("hello")))
    assert table.read().count() == n + 2 and table.read().filter("note = 'hello'").count() == 1
    assert table.read(1).columns == LANDED_COLUMNS
    with pytest.raises(ValueError, match="colour"):
        table.append(old.withColumn("colour", F.lit("red")))
    jobs.evolve_order_table(spark, odd, table=table.path)
    assert table.versions() == [1, 2]


def test_stopped_rewrite_leaves_the_old_table(spark, table):
    before = rows(table.read())
    failing = table.read().withColumn("price", F.when(F.col("kafka_offset") >= 0, F.raise_error(F.lit("stopped"))).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(failing)
    assert table.versions() == [1] and rows(table.read()) == before
    assert table.append(table.read().limit(0)) is None


def test_reprocessing(spark, odd, table):
    """Rows whose values were spoilt for the test get them back; a row of an unusable message goes to the quarantine."""
    whole = {"from_ts": "2000-01-01 00:00:00+00:00", "to_ts": "2100-01-01 00:00:00+00:00"}
    jobs.reprocess_commits(spark, odd, table=table.path, **whole)
    good = rows(table.read())
    bad = spark.read.parquet(f"{odd}/order_topic.parquet").filter("topic = 'order-events' and value is null").first()
    extra = table.read().limit(1).withColumns({"kafka_partition": F.lit(bad.partition), "kafka_offset": F.lit(bad.offset)})
    table.rewrite(table.read().withColumn("status", F.when(F.col("kafka_offset") < -1, "").otherwise(F.lit("spoilt"))).union(extra))
    got = jobs.reprocess_commits(spark, odd, table=table.path, **whole)
    kept = table.read().join(got.filter("outcome = 'no_source'").select("kafka_partition", "kafka_offset"), ["kafka_partition", "kafka_offset"], "left_anti")
    assert not rows(kept.select(LANDED_COLUMNS)) - good
    rejects = spark.read.parquet(f"{table.path}-rejects/version={table.versions()[-1]}").collect()
    assert (bad.partition, bad.offset) in {(r.kafka_partition, r.kafka_offset) for r in rejects} and all(r.reject_reason for r in rejects)

"""The command-line runner writes a job's result."""

import tempfile

from tidemark.__main__ import _job_names, main


def test_runner_writes_a_job_result(spark, sf001):
    assert "hot_keys" in _job_names() and "decode_orders" in _job_names()
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/hot_keys"
    main(["hot_keys", sf001, "--param", "k=3", "--out", out])
    result = spark.read.parquet(out)
    assert result.count() > 0
    assert result.agg({"rank": "max"}).first()[0] <= 3

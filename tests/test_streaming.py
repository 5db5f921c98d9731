"""Streaming jobs equal their batch counterparts, also across a restart."""

from __future__ import annotations

import os
import tempfile

from tessera.jobs import rates
from tessera.streaming import rates as srates
from tessera.streaming import runs as sruns


def test_daily_stream_equals_history(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    srates.daily_rate_stream(spark, sf001, out)
    srates.daily_rate_stream(spark, sf001, out)
    got = srates.daily_stream_table(spark, out).select(
        "base_currency", "target_currency", "effective_date", "rate", "id")
    want = rates.rate_history(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_run_health_stream_totals(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    sruns.run_health_stream(spark, sf001, out)
    sruns.run_health_stream(spark, sf001, out)
    got = {(r.dag_id, r.state): r.run_count for r in sruns.run_health_table(spark, out).collect()}
    runs = spark.read.parquet(os.path.join(sf001, "pipeline_runs.parquet"))
    want = {(r.dag_id, r.state): r["count"] for r in runs.groupBy("dag_id", "state").count().collect()}
    assert got == want

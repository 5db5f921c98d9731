"""Streaming jobs run to completion over the landed data (``availableNow``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.session import new_run_dir
from tessera.streaming import rates, runs


def ingest_rate_stream(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream the landed rate responses into staging; return the staged rows."""
    open_warehouse(spark, root)
    out = new_run_dir(spark, "fx_ingest_stream")
    rates.ingest_rate_stream(spark, root, out, as_of)
    return rates.staged_stream_rows(spark, out)


def daily_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream staged quotes into the newest-quote-per-day table; return the table."""
    open_warehouse(spark, root)
    out = new_run_dir(spark, "fx_daily_stream")
    rates.daily_rate_stream(spark, root, out)
    return rates.daily_stream_table(spark, out).select(
        "base_currency", "target_currency", "effective_date", "rate", "id")


def run_health_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream run records into running per-job, per-state totals; return them."""
    open_warehouse(spark, root)
    out = new_run_dir(spark, "run_health_stream")
    runs.run_health_stream(spark, root, out)
    return runs.run_health_table(spark, out)

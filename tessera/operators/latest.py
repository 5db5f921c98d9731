"""Newest row per key.

``latest_per_key`` is a ``row_number() == 1`` filter over a window. Spark plans
it with ``WindowGroupLimit`` on both sides of the shuffle, so each map task
keeps only its newest row per key before anything is exchanged: a key holding a
third of all rows costs no more shuffle than any other key.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators.filters import lookback_filter


def latest_per_key(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (give a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def quote_order() -> list[Column]:
    """Newest first: greatest time, then greatest id, then greatest rate."""
    return [F.col("extraction_timestamp").desc(), F.col("id").desc(), F.col("rate").desc()]


def quotes_by_day(staging: DataFrame) -> DataFrame:
    """Staged quotes with a UTC ``effective_date``; quotes without a time are dropped."""
    return (staging.where(F.col("extraction_timestamp").isNotNull())
            .withColumn("effective_date", utc_date("extraction_timestamp")))


def newest_quote_per_day(staging: DataFrame) -> DataFrame:
    """The newest quote per (base, target, UTC day): greatest time, then id, then rate.

    Codes compare exactly, so 'eur' and 'EUR' are different targets.
    """
    return latest_per_key(quotes_by_day(staging),
                          ["base_currency", "target_currency", "effective_date"], quote_order())


def latest_quotes_per_day(staging: DataFrame, as_of: datetime,
                          lookback: timedelta = timedelta(days=2)) -> DataFrame:
    """After the lookback filter, the newest quote per currency pair and calendar day."""
    recent = lookback_filter(staging.select("id", "base_currency", "target_currency", "rate",
                                            "extraction_timestamp"),
                             "extraction_timestamp", as_of, lookback)
    return newest_quote_per_day(recent).select("base_currency", "target_currency",
                                               "effective_date", "rate")


def latest_board(daily: DataFrame, base: str) -> DataFrame:
    """Latest production rate per target currency for one base currency."""
    chosen = daily.where(F.col("base_currency") == base)
    return latest_per_key(chosen, ["target_currency"], [F.col("effective_date").desc()]).select(
        "base_currency", "target_currency", "rate", "effective_date")


def latest_snapshots(stats: DataFrame, require_size: bool = False) -> DataFrame:
    """Latest statistics snapshot per (schema_name, table_name).

    Only rows with a recorded time count (and a size, when ``require_size``);
    repeated snapshots tie on time and go to the greater id.
    """
    rows = stats.where(F.col("recorded_at").isNotNull())
    if require_size:
        rows = rows.where(F.col("table_size_bytes").isNotNull())
    return latest_per_key(rows, ["schema_name", "table_name"],
                          [F.col("recorded_at").desc(), F.col("id").desc()])

"""Exchange-rate jobs: lookback, latest quotes, history, board, freshness, refresh and replay."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.operators import filters, latest, reports, series, validate
from tessera.plans import ingest, refresh, replay

RATE_COLUMNS = ["id", "base_currency", "target_currency", "rate", "extraction_timestamp", "source"]


def lookback_quotes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                    interval: timedelta = timedelta(days=2)) -> DataFrame:
    """Staged quotes strictly newer than ``as_of - interval`` (raw payload column left out)."""
    wh = open_warehouse(spark, root)
    return filters.lookback_filter(wh.read("fx_staging").select(*RATE_COLUMNS),
                                   "extraction_timestamp", as_of, interval)


def latest_quotes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest quote per currency pair and UTC day over the last two days of staging."""
    wh = open_warehouse(spark, root)
    return latest.latest_quotes_per_day(wh.read("fx_staging"), as_of)


def rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Newest quote per currency pair and UTC day over all staging, with its id."""
    wh = open_warehouse(spark, root)
    staging = wh.read("fx_staging").select("id", "base_currency", "target_currency", "rate",
                                           "extraction_timestamp")
    return latest.newest_quote_per_day(staging).select(
        "base_currency", "target_currency", "effective_date", "rate", "id")


def rate_board(spark: SparkSession, root: str, base: str = "USD") -> DataFrame:
    """Latest production rate per target currency for one base currency."""
    wh = open_warehouse(spark, root)
    return latest.latest_board(wh.read("fx_daily"), base)


def rate_freshness(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                   max_age_hours: float = 48) -> DataFrame:
    """Per base currency: newest staged quote time and whether it is at most N hours old."""
    wh = open_warehouse(spark, root)
    return validate.freshness(wh.read("fx_staging"), "base_currency", "extraction_timestamp",
                              as_of, timedelta(hours=max_age_hours)).select("base_currency", "newest", "fresh")


def distinct_targets(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct target currencies per base currency and UTC day."""
    wh = open_warehouse(spark, root)
    return reports.distinct_targets_approx(wh.read("fx_staging"))


def upsert_rates(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Upsert the latest daily quotes into production rates and return the published table."""
    wh = open_warehouse(spark, root, writes="fx_upsert")
    refresh.refresh_rates(wh, as_of)
    return wh.read("fx_daily").select(*refresh.FX_COLUMNS)


def refresh_rates(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily rate refresh: upsert, statistics snapshot, and one row of counts."""
    wh = open_warehouse(spark, root, writes="fx_refresh")
    result = refresh.warehouse_refresh(spark, wh, as_of, steps=["fx_daily"])
    return result.select("rows_source", "rows_inserted", "rows_updated", "rows_after")


def rate_calendar(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A production rate for every currency pair and calendar day, carried forward over gaps."""
    return series.rate_calendar(open_warehouse(spark, root).read("fx_daily"), as_of)


def stale_pairs(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, max_age_days: int = 2) -> DataFrame:
    """Currency pairs whose newest production rate is too old."""
    return series.stale_pairs(open_warehouse(spark, root).read("fx_daily"), as_of, max_age_days)


def merged_feeds(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One daily rate table from the main feed and its mirror, with how far they are apart in percent.

    Both feeds go through the rate ingest, which sets aside what is invalid in either.
    """
    wh = open_warehouse(spark, root, writes="fx_feed_merge")
    keys = ["base_currency", "target_currency", "effective_date"]
    feeds = [latest.latest_per_key(latest.quotes_by_day(ingest.ingest_rates(spark, wh, as_of, landings=(landing,))), keys,
                                   [F.col("extraction_timestamp").desc(), F.col("response_id").desc()])
             .select(*keys, F.col("rate").alias(name))
             for landing, name in (("api_responses", "main_rate"), ("mirror_responses", "mirror_rate"))]
    return feeds[0].join(feeds[1], keys, "full_outer").select(
        *keys, F.coalesce("main_rate", "mirror_rate").alias("rate"), "main_rate", "mirror_rate",
        F.try_divide(100 * (F.col("mirror_rate") - F.col("main_rate")).cast("double"), F.col("main_rate").cast("double"))
        .alias("deviation"))


# Span of the daily replay: runs at 00:00 UTC on each day from the first to the last.
REPLAY_FIRST_DAY = date(2025, 12, 2)
REPLAY_LAST_DAY = date(2026, 3, 1)


def replay_daily_rates(spark: SparkSession, root: str, first: date = REPLAY_FIRST_DAY,
                       last: date = REPLAY_LAST_DAY) -> DataFrame:
    """The production rate table after running the daily refresh on every day of the span."""
    wh = open_warehouse(spark, root)
    target = wh.read("fx_daily").select(*refresh.FX_COLUMNS)
    return replay.fx_daily_replay(target, wh.read("fx_staging"), first, last)


# Reference SQL (DuckDB dialect) over the warehouse tables registered as views,
# stating what the jobs above return at the default as_of.

AS_OF_SQL = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"

LOOKBACK_QUOTES_SQL = f"""
SELECT id, base_currency, target_currency, rate, extraction_timestamp, source
FROM fx_staging
WHERE extraction_timestamp > {AS_OF_SQL} - INTERVAL 2 DAY
"""

LATEST_QUOTES_PER_DAY_SQL = f"""
SELECT base_currency, target_currency, effective_date, rate FROM (
  SELECT base_currency, target_currency, rate,
         CAST(extraction_timestamp AT TIME ZONE 'UTC' AS DATE) AS effective_date,
         row_number() OVER (PARTITION BY base_currency, target_currency,
                                         CAST(extraction_timestamp AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY extraction_timestamp DESC, id DESC, rate DESC) AS rn
  FROM fx_staging
  WHERE extraction_timestamp > {AS_OF_SQL} - INTERVAL 2 DAY)
WHERE rn = 1
"""

RATE_HISTORY_SQL = """
SELECT base_currency, target_currency, effective_date, rate, id FROM (
  SELECT base_currency, target_currency, rate, id,
         CAST(extraction_timestamp AT TIME ZONE 'UTC' AS DATE) AS effective_date,
         row_number() OVER (PARTITION BY base_currency, target_currency,
                                         CAST(extraction_timestamp AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY extraction_timestamp DESC, id DESC, rate DESC) AS rn
  FROM fx_staging
  WHERE extraction_timestamp IS NOT NULL)
WHERE rn = 1
"""

RATE_BOARD_SQL = """
SELECT base_currency, target_currency, rate, effective_date FROM (
  SELECT *, row_number() OVER (PARTITION BY target_currency ORDER BY effective_date DESC) AS rn
  FROM fx_daily WHERE base_currency = 'USD')
WHERE rn = 1
"""

RATE_FRESHNESS_SQL = f"""
SELECT base_currency, max(extraction_timestamp) AS newest,
       coalesce(max(extraction_timestamp) >= {AS_OF_SQL} - INTERVAL 48 HOUR, false) AS fresh
FROM fx_staging GROUP BY base_currency
"""

UPSERTED_RATES_SQL = f"""
WITH src AS ({LATEST_QUOTES_PER_DAY_SQL})
SELECT coalesce(t.base_currency, s.base_currency) AS base_currency,
       coalesce(t.target_currency, s.target_currency) AS target_currency,
       coalesce(t.effective_date, s.effective_date) AS effective_date,
       CASE WHEN s.base_currency IS NOT NULL THEN s.rate ELSE t.rate END AS rate,
       CASE WHEN s.base_currency IS NOT NULL THEN {AS_OF_SQL} ELSE t.loaded_at END AS loaded_at
FROM fx_daily t FULL OUTER JOIN src s
  ON t.base_currency = s.base_currency AND t.target_currency = s.target_currency
 AND t.effective_date = s.effective_date
"""

RATE_REFRESH_COUNTS_SQL = f"""
WITH src AS ({LATEST_QUOTES_PER_DAY_SQL}),
flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM fx_daily t WHERE t.base_currency = s.base_currency
                      AND t.target_currency = s.target_currency
                      AND t.effective_date = s.effective_date) AS present
  FROM src s)
SELECT count(*) AS rows_source,
       count(*) FILTER (WHERE NOT present) AS rows_inserted,
       count(*) FILTER (WHERE present) AS rows_updated,
       (SELECT count(*) FROM fx_daily) + count(*) FILTER (WHERE NOT present) AS rows_after
FROM flagged
"""

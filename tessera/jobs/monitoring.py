"""Monitoring jobs: run health, table-size checks, overall verdict, check log, staging gates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.operators import checks, operations, series, validate
from tessera.operators.catalog import union_all
from tessera.plans import monitoring, runs


def run_health(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per job and state over the last seven days of recorded runs."""
    wh = open_warehouse(spark, root)
    return checks.run_health_summary(wh.read("pipeline_runs"), as_of)


def run_state_checks(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One dag_health check per run-health group."""
    wh = open_warehouse(spark, root)
    return checks.run_state_checks(checks.run_health_summary(wh.read("pipeline_runs"), as_of), as_of)


def table_size_checks(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One size check per table from its latest sized snapshot."""
    wh = open_warehouse(spark, root)
    return checks.table_size_checks(wh.read("table_stats"), as_of)


def overall_health(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The overall verdict over this run's run-state and table-size checks."""
    wh = open_warehouse(spark, root)
    parts = checks.health_checks(wh.read("pipeline_runs"), wh.read("table_stats"), as_of)
    return parts.where(F.col("check_name") == "overall_pipeline_health")


def monitoring_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """This run's check rows, appended to the check log in one write."""
    wh = open_warehouse(spark, root, writes="monitoring")
    return monitoring.monitoring_health_report(spark, wh, as_of)


def check_log_after_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole check log after appending this run's checks."""
    wh = open_warehouse(spark, root, writes="health_report")
    return monitoring.health_report(spark, wh, as_of)


def staging_freshness(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per staging table: rows strictly newer than its age limit, and whether there are any."""
    wh = open_warehouse(spark, root)
    parts = []
    for table, hours in (("fx_staging", schemas.FX_MAX_AGE_HOURS),
                         ("indicator_staging", schemas.INDICATOR_MAX_AGE_HOURS)):
        counted = validate.recent_row_count(wh.read(table), "extraction_timestamp", as_of,
                                            timedelta(hours=hours))
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(hours).alias("max_age_hours"),
                                    "recent_rows", (F.col("recent_rows") > 0).alias("has_recent")))
    return union_all(parts)


def staging_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rule violation counts over both staging tables, one row per (table, rule), zeros included."""
    wh = open_warehouse(spark, root)
    return union_all([
        validate.rule_counts(wh.read("fx_staging"), "fx_staging", validate.fx_staging_audit_rules()),
        validate.rule_counts(wh.read("indicator_staging"), "indicator_staging",
                             validate.indicator_record_rules()),
    ])


def check_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Since when each check has been failing, for how many checks, and when it recovered."""
    return operations.check_incidents(open_warehouse(spark, root).read("quality_checks"))


def missed_runs(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled jobs with the times in the last seven days at which they were due, and how many they missed."""
    wh = open_warehouse(spark, root)
    return operations.missed_runs(wh.read("dag_schedules"), wh.read("pipeline_runs"), as_of)


def run_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """How many runs go on at once, hour by hour."""
    return operations.run_concurrency(open_warehouse(spark, root).read("pipeline_runs"))


def refresh_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the extracts that each warehouse refresh builds on had completed when it started."""
    return operations.refresh_readiness(open_warehouse(spark, root).read("pipeline_runs"), runs.REFRESH,
                                        [runs.RATE_INGEST, runs.INDICATOR_INGEST])


def table_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each table's rows and bytes at the end of every day with a snapshot, and their growth."""
    return series.table_growth_daily(open_warehouse(spark, root).read("table_stats"))


def table_size_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When each table will reach the size at which monitoring warns."""
    return series.table_size_forecast(open_warehouse(spark, root).read("table_stats"), schemas.TABLE_SIZE_LIMIT_BYTES)


# Reference SQL (DuckDB dialect) over the warehouse tables registered as views.

AS_OF_SQL = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"

# Mean duration per (job, state) in exact integer arithmetic: cents summed,
# divided by the count and rounded half away from zero.
RUN_HEALTH_SQL = f"""
WITH g AS (
  SELECT dag_id, state, count(*) AS run_count,
         sum(CAST(duration_seconds * 100 AS BIGINT)) AS c, count(duration_seconds) AS n,
         max(end_time) AS last_end
  FROM pipeline_runs WHERE recorded_at > {AS_OF_SQL} - INTERVAL 7 DAY
  GROUP BY dag_id, state)
SELECT dag_id, state, run_count,
       CAST(CASE WHEN n = 0 THEN 0
                 ELSE CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
            END AS DECIMAL(12,2)) AS avg_duration,
       CASE WHEN last_end IS NULL THEN 'N/A'
            ELSE strftime(last_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
                 || CASE WHEN microsecond(last_end AT TIME ZONE 'UTC') % 1000000 <> 0
                         THEN '.' || lpad(CAST(microsecond(last_end AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0')
                         ELSE '' END
                 || '+00:00' END AS last_run
FROM g
"""

RUN_STATE_CHECKS_SQL = f"""
SELECT dag_id, state, 'dag_health_' || dag_id AS check_name, 'pipeline_runs' AS table_name,
       CASE WHEN state = 'success' THEN 'PASS' ELSE 'WARN' END AS status,
       CAST(run_count AS VARCHAR) || ' runs, avg '
         || regexp_replace(CAST(avg_duration AS VARCHAR), '(\\.[0-9])0$', '\\1') || 's' AS message,
       {AS_OF_SQL} AS checked_at
FROM ({RUN_HEALTH_SQL})
"""

# Human-readable size: exact bytes below 10240, else the first unit whose
# half-up rounded value is below 10240.
PRETTY_SIZE_SQL = """
CASE WHEN b < 10240 THEN CAST(b AS VARCHAR) || ' bytes'
     WHEN (b + 512) // 1024 < 10240 THEN CAST((b + 512) // 1024 AS VARCHAR) || ' kB'
     WHEN (b + 524288) // 1048576 < 10240 THEN CAST((b + 524288) // 1048576 AS VARCHAR) || ' MB'
     WHEN (b + 536870912) // 1073741824 < 10240 THEN CAST((b + 536870912) // 1073741824 AS VARCHAR) || ' GB'
     WHEN (b + 549755813888) // 1099511627776 < 10240
          THEN CAST((b + 549755813888) // 1099511627776 AS VARCHAR) || ' TB'
     ELSE CAST((b + 562949953421312) // 1125899906842624 AS VARCHAR) || ' PB' END
"""

TABLE_SIZE_CHECKS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, table_size_bytes AS b,
           row_number() OVER (PARTITION BY schema_name, table_name ORDER BY recorded_at DESC, id DESC) AS rn
    FROM table_stats WHERE table_size_bytes IS NOT NULL AND recorded_at IS NOT NULL)
  WHERE rn = 1)
SELECT 'table_size_' || schema_name || '.' || table_name AS check_name,
       schema_name || '.' || table_name AS table_name,
       CASE WHEN table_size_bytes < 1000000000 THEN 'PASS' ELSE 'WARN' END AS status,
       'Size: ' || {PRETTY_SIZE_SQL} AS message,
       {AS_OF_SQL} AS checked_at
FROM latest
"""

OVERALL_HEALTH_SQL = f"""
WITH c AS (
  SELECT status FROM ({RUN_STATE_CHECKS_SQL})
  UNION ALL SELECT status FROM ({TABLE_SIZE_CHECKS_SQL}))
SELECT 'overall_pipeline_health' AS check_name, 'ALL' AS table_name,
       CASE WHEN count(*) FILTER (WHERE status = 'PASS') = count(*) THEN 'PASS' ELSE 'WARN' END AS status,
       'Health check: ' || CAST(count(*) FILTER (WHERE status = 'PASS') AS VARCHAR) || '/'
         || CAST(count(*) AS VARCHAR) || ' passed' AS message,
       {AS_OF_SQL} AS checked_at
FROM c
"""

MONITORING_REPORT_SQL = f"""
SELECT check_name, table_name, status, message, checked_at FROM ({RUN_STATE_CHECKS_SQL})
UNION ALL SELECT * FROM ({TABLE_SIZE_CHECKS_SQL})
UNION ALL SELECT * FROM ({OVERALL_HEALTH_SQL})
"""

CHECK_LOG_AFTER_REPORT_SQL = f"""
SELECT check_name, table_name, status, message, checked_at FROM quality_checks
UNION ALL SELECT * FROM ({MONITORING_REPORT_SQL})
"""

STAGING_FRESHNESS_SQL = f"""
SELECT 'fx_staging' AS table_name, 48 AS max_age_hours,
       count(*) FILTER (WHERE extraction_timestamp > {AS_OF_SQL} - INTERVAL 48 HOUR) AS recent_rows,
       count(*) FILTER (WHERE extraction_timestamp > {AS_OF_SQL} - INTERVAL 48 HOUR) > 0 AS has_recent
FROM fx_staging
UNION ALL
SELECT 'indicator_staging', 168,
       count(*) FILTER (WHERE extraction_timestamp > {AS_OF_SQL} - INTERVAL 168 HOUR),
       count(*) FILTER (WHERE extraction_timestamp > {AS_OF_SQL} - INTERVAL 168 HOUR) > 0
FROM indicator_staging
"""

STAGING_AUDIT_SQL = """
SELECT 'fx_staging' AS table_name, 'length:base_currency' AS rule,
       count(*) FILTER (WHERE length(base_currency) > 3) AS violations FROM fx_staging
UNION ALL SELECT 'fx_staging', 'length:target_currency',
       count(*) FILTER (WHERE length(target_currency) > 3) FROM fx_staging
UNION ALL SELECT 'fx_staging', 'range:rate', count(*) FILTER (WHERE abs(rate) >= 1000000000000) FROM fx_staging
UNION ALL SELECT 'fx_staging', 'null:extraction_timestamp',
       count(*) FILTER (WHERE extraction_timestamp IS NULL) FROM fx_staging
UNION ALL SELECT 'indicator_staging', 'country_code_missing',
       count(*) FILTER (WHERE country_code IS NULL OR country_code = '') FROM indicator_staging
UNION ALL SELECT 'indicator_staging', 'indicator_code_missing',
       count(*) FILTER (WHERE indicator_code IS NULL OR indicator_code = '') FROM indicator_staging
UNION ALL SELECT 'indicator_staging', 'year_missing', count(*) FILTER (WHERE year IS NULL) FROM indicator_staging
"""

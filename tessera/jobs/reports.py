"""Report jobs over the run log, the statistics log and the check log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import open_warehouse
from tessera.operators import filters, latest, reports


def run_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.run_overview_kpis(wh.read("pipeline_runs"))


def job_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.job_summary(wh.read("pipeline_runs"), wh.read("dag_schedules"))


def runs_by_state(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.runs_by_state(wh.read("pipeline_runs"), job)


def rows_by_schema(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.rows_by_schema(wh.read("table_stats"))


def latest_table_stats(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return latest.latest_snapshots(wh.read("table_stats"))


def largest_tables(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.largest_tables(wh.read("table_stats"), k)


def table_rankings(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.table_rankings(wh.read("table_stats"))


def quality_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.quality_kpis(wh.read("quality_checks"))


def checks_by_table(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.quality_checks_by_table(wh.read("quality_checks"))


def recent_checks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.recent_quality_checks(wh.read("quality_checks"), k)


def warning_checks(spark: SparkSession, root: str, statuses: list[str] | None = None) -> DataFrame:
    """Checks with a selected status, WARN and FAIL unless told otherwise."""
    wh = open_warehouse(spark, root)
    chosen = ["WARN", "FAIL"] if statuses is None else statuses
    return filters.checks_by_status(wh.read("quality_checks"), chosen)


def run_history(spark: SparkSession, root: str, job: str | None = None, k: int = 100) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.run_history(wh.read("pipeline_runs"), job, k)


def run_duration_series(spark: SparkSession, root: str, job: str | None = None, k: int = 30) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.run_duration_series(wh.read("pipeline_runs"), job, k)


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return reports.run_duration_quantiles(wh.read("pipeline_runs"))


# Reference SQL (DuckDB dialect) over the warehouse tables registered as views.

LATEST_SNAPSHOTS_SQL = """
SELECT id, schema_name, table_name, row_count, table_size_bytes, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY recorded_at DESC, id DESC) AS rn
  FROM table_stats WHERE recorded_at IS NOT NULL)
WHERE rn = 1
"""

LARGEST_TABLES_SQL = """
SELECT full_name, table_size_bytes, row_count,
       CAST(row_number() OVER (ORDER BY table_size_bytes DESC, full_name) AS INTEGER) AS size_rank
FROM (
  SELECT schema_name || '.' || table_name AS full_name, table_size_bytes, row_count FROM (
    SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY recorded_at DESC, id DESC) AS rn
    FROM table_stats WHERE recorded_at IS NOT NULL AND table_size_bytes IS NOT NULL)
  WHERE rn = 1)
ORDER BY table_size_bytes DESC, full_name LIMIT 5
"""

TABLE_RANKINGS_SQL = f"""
WITH l AS (SELECT schema_name || '.' || table_name AS full_name, row_count, table_size_bytes
           FROM ({LATEST_SNAPSHOTS_SQL}))
SELECT full_name, row_count,
       CASE WHEN table_size_bytes IS NULL THEN NULL
            ELSE CAST(CAST((2 * table_size_bytes * 100 + 1048576) // (2 * 1048576) AS DECIMAL(20,0))
                      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) END AS size_mb,
       CAST(row_number() OVER (ORDER BY row_count DESC NULLS LAST, full_name) AS INTEGER) AS row_rank,
       CAST(row_number() OVER (ORDER BY table_size_bytes DESC NULLS LAST, full_name) AS INTEGER) AS size_rank
FROM l
"""

ROWS_BY_SCHEMA_SQL = f"""
SELECT schema_name, CAST(sum(row_count) AS BIGINT) AS total_rows FROM ({LATEST_SNAPSHOTS_SQL})
GROUP BY schema_name
"""

QUALITY_KPIS_SQL = """
SELECT count(*) AS total_checks, count(*) FILTER (WHERE status = 'PASS') AS pass_checks,
       count(*) FILTER (WHERE status = 'WARN') AS warn_checks
FROM quality_checks
"""

CHECKS_BY_TABLE_SQL = """
SELECT table_name, count(*) AS total, count(*) FILTER (WHERE status = 'PASS') AS pass,
       count(*) FILTER (WHERE status = 'WARN') AS warn, count(*) FILTER (WHERE status = 'FAIL') AS fail,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PASS', 'WARN', 'FAIL')) AS other
FROM quality_checks GROUP BY table_name
"""

RECENT_CHECKS_SQL = """
SELECT id, check_name, table_name, status, message, checked_at FROM quality_checks
ORDER BY checked_at DESC NULLS LAST, id DESC LIMIT 10
"""

WARNING_CHECKS_SQL = """
SELECT id, check_name, table_name, status, message, checked_at FROM quality_checks
WHERE status IN ('WARN', 'FAIL')
"""

RUN_HISTORY_SQL = """
SELECT id, dag_id, state, start_time, duration_seconds FROM pipeline_runs
ORDER BY start_time DESC NULLS LAST, id DESC LIMIT 100
"""

RUN_DURATION_SERIES_SQL = """
SELECT id, strftime(start_time AT TIME ZONE 'UTC', '%m/%d %H:%M') AS label, duration_seconds
FROM pipeline_runs ORDER BY start_time DESC NULLS LAST, id DESC LIMIT 30
"""

RUN_KPIS_SQL = """
SELECT count(*) AS total_runs, count(*) FILTER (WHERE state = 'success') AS successful_runs,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST((2000 * count(*) FILTER (WHERE state = 'success') + count(*)) // (2 * count(*)) AS DOUBLE) / 10
       END AS success_rate,
       count(DISTINCT dag_id) AS active_jobs
FROM pipeline_runs
"""

JOB_SUMMARY_SQL = """
WITH g AS (
  SELECT dag_id, max(start_time) AS last_start, sum(CAST(duration_seconds * 100 AS BIGINT)) AS c,
         count(duration_seconds) AS n, count(*) FILTER (WHERE state = 'success') AS ok, count(*) AS total
  FROM pipeline_runs GROUP BY dag_id)
SELECT g.dag_id, s.schedule, g.last_start,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(c) * ((2 * abs(c) + 10 * n) // (20 * n)) AS DOUBLE) / 10 END AS avg_duration,
       CAST((200 * ok + total) // (2 * total) AS DOUBLE) AS success_pct,
       10 * ok > 9 * total AS healthy
FROM g LEFT JOIN dag_schedules s ON g.dag_id = s.dag_id
"""

RUNS_BY_STATE_SQL = """
SELECT state, count(*) AS run_count FROM pipeline_runs GROUP BY state
"""

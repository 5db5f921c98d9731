"""Report frames: headline figures, rankings and recent-row lists.

Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
are merged, so no full sort of the table happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import exact_mean, percent
from tessera.functions.text import qualified_name
from tessera.functions.time import utc_date, utc_text
from tessera.operators.latest import latest_snapshots
from tessera.operators.ranking import global_rank


def run_overview_kpis(runs: DataFrame) -> DataFrame:
    """Total runs, successful runs, success rate (1 place, NULL with no runs) and distinct jobs."""
    agg = runs.agg(F.count(F.lit(1)).alias("total_runs"),
                   F.count_if(F.col("state") == "success").alias("successful_runs"),
                   F.count_distinct("dag_id").alias("active_jobs"))
    return agg.select("total_runs", "successful_runs",
                      percent(F.col("successful_runs"), F.col("total_runs"), 1).cast("double").alias("success_rate"),
                      "active_jobs")


def job_summary(runs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per job: schedule label, last start, mean duration (1 place), success percent and health.

    Healthy means the unrounded success share is strictly above 90 percent. The
    schedule catalogue is joined after aggregation, when both sides hold one row per job.
    """
    agg = runs.groupBy("dag_id").agg(
        F.max("start_time").alias("last_start"),
        F.sum("duration_seconds").alias("_total"), F.count("duration_seconds").alias("_n"),
        F.count_if(F.col("state") == "success").alias("_ok"), F.count(F.lit(1)).alias("_all"))
    labels = schedules.select("dag_id", "schedule")
    return agg.join(labels, "dag_id", "left").select(
        "dag_id", "schedule", "last_start",
        exact_mean(F.col("_total"), F.col("_n"), 1).cast("double").alias("avg_duration"),
        percent(F.col("_ok"), F.col("_all"), 0).cast("double").alias("success_pct"),
        (F.col("_ok") * 10 > F.col("_all") * 9).alias("healthy"))


def runs_by_state(runs: DataFrame, job: str | None = None) -> DataFrame:
    """Run count per state (NULL its own row), most frequent first, for one job or all."""
    rows = runs if job is None else runs.where(F.col("dag_id") == job)
    return (rows.groupBy("state").agg(F.count(F.lit(1)).alias("run_count"))
            .orderBy(F.col("run_count").desc(), F.col("state").asc_nulls_last()))


def rows_by_schema(stats: DataFrame) -> DataFrame:
    """Per layer: summed row count of each table's latest snapshot (NULL counts skipped)."""
    return latest_snapshots(stats).groupBy("schema_name").agg(
        F.sum("row_count").cast("bigint").alias("total_rows"))


def quality_kpis(checks: DataFrame) -> DataFrame:
    """Total, PASS and WARN check counts over the whole log (exact status text)."""
    return checks.agg(F.count(F.lit(1)).alias("total_checks"),
                      F.count_if(F.col("status") == "PASS").alias("pass_checks"),
                      F.count_if(F.col("status") == "WARN").alias("warn_checks"))


def quality_checks_by_table(checks: DataFrame) -> DataFrame:
    """Per checked table: total, PASS, WARN, FAIL and any other status."""
    agg = checks.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "PASS").alias("pass"),
        F.count_if(F.col("status") == "WARN").alias("warn"),
        F.count_if(F.col("status") == "FAIL").alias("fail"))
    return agg.withColumn("other", F.col("total") - F.col("pass") - F.col("warn") - F.col("fail"))


def top_rows(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows under a total order."""
    return rows.orderBy(*order).limit(k)


def recent_quality_checks(checks: DataFrame, k: int = 10) -> DataFrame:
    """The k newest checks (NULL times last, ties to the greater id)."""
    return top_rows(checks, [F.col("checked_at").desc_nulls_last(), F.col("id").desc()], k)


def run_history(runs: DataFrame, job: str | None = None, k: int = 100) -> DataFrame:
    """Up to k most recent runs (job, state, start, duration), for one job or all."""
    rows = runs if job is None else runs.where(F.col("dag_id") == job)
    return top_rows(rows, [F.col("start_time").desc_nulls_last(), F.col("id").desc()], k).select(
        "id", "dag_id", "state", "start_time", "duration_seconds")


def run_duration_series(runs: DataFrame, job: str | None = None, k: int = 30) -> DataFrame:
    """Durations of the k most recent runs, labelled 'MM/dd HH:mm' (UTC) by start time."""
    rows = runs if job is None else runs.where(F.col("dag_id") == job)
    return top_rows(rows, [F.col("start_time").desc_nulls_last(), F.col("id").desc()], k).select(
        "id", utc_text("start_time", "MM/dd HH:mm").alias("label"), "duration_seconds")


def largest_tables(stats: DataFrame, k: int = 5) -> DataFrame:
    """The k largest tables by bytes of their latest sized snapshot, with rank 1..k."""
    latest = latest_snapshots(stats, require_size=True).select(
        qualified_name("schema_name", "table_name").alias("full_name"), "table_size_bytes", "row_count")
    top = top_rows(latest, [F.col("table_size_bytes").desc(), F.col("full_name").asc()], k)
    # at most k rows remain, so ranking them in one window is bounded
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(
        F.col("table_size_bytes").desc(), F.col("full_name").asc()))
    return top.withColumn("size_rank", rank.cast("int"))


def table_rankings(stats: DataFrame) -> DataFrame:
    """Every table by its latest snapshot, ranked by rows and by bytes (NULLs last, ties by name).

    The number of tables grows with the warehouse, so ranks are computed with
    :func:`global_rank` rather than a single-partition window.
    """
    latest = latest_snapshots(stats).select(
        qualified_name("schema_name", "table_name").alias("full_name"), "row_count",
        F.round(F.col("table_size_bytes").cast("decimal(30,0)") / F.lit(1048576), 2)
         .cast("decimal(20,2)").alias("size_mb"),
        "table_size_bytes")
    by_rows = global_rank(latest, [F.col("row_count").desc_nulls_last(), F.col("full_name").asc()], "row_rank")
    by_size = global_rank(by_rows, [F.col("table_size_bytes").desc_nulls_last(), F.col("full_name").asc()],
                          "size_rank")
    return by_size.select("full_name", "row_count", "size_mb", "row_rank", "size_rank")


def fetch_outcomes_daily(flags: DataFrame) -> DataFrame:
    """Per (source, UTC fetch day): responses, failed fetches and invalid rate payloads.

    ``flags`` holds every response with ``failed`` and, for rate payloads,
    ``valid``; ``invalid`` is NULL for the other sources.
    """
    agg = flags.groupBy("source", utc_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("failed")).alias("failed"),
        F.count_if(~F.col("failed") & (F.col("valid") == F.lit(False))).alias("_invalid"))
    return agg.select("source", "fetch_date", "responses", "failed",
                      F.when(F.col("source") == "exchange_rates", F.col("_invalid")).alias("invalid"))


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job with durations: exact run count and approximate p50/p95 (actual durations).

    ``percentile_approx`` keeps a bounded sketch per job and merges partial
    sketches across tasks; its rank error is ``1/accuracy`` of the job's runs.
    """
    rows = runs.where(F.col("duration_seconds").isNotNull())
    agg = rows.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("dag_id", "runs", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(10,2)").alias("p95"))


def distinct_targets_approx(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct target currencies per (base, UTC quote day), HyperLogLog++ with ``rsd``."""
    rows = staging.where(F.col("extraction_timestamp").isNotNull())
    return rows.groupBy("base_currency", utc_date("extraction_timestamp").alias("quote_date")).agg(
        F.approx_count_distinct("target_currency", rsd).alias("distinct_targets"))


def payload_rule_counts(verdicts: DataFrame) -> DataFrame:
    """Per UTC fetch day and broken rule: how many rate payloads broke it.

    ``verdicts`` holds one row per payload with ``fetched_at`` and its
    ``violations``; valid payloads contribute nothing.
    """
    return (verdicts.select(utc_date("fetched_at").alias("fetch_date"), F.explode("violations").alias("rule"))
            .groupBy("fetch_date", "rule").agg(F.count(F.lit(1)).alias("payloads")))


def indicator_revisions(staging: DataFrame) -> DataFrame:
    """Per (country, indicator, year): how staged values were revised over time.

    Over observations with a value, a year and a time: the count, the number of
    distinct values, the earliest and the latest value (by time, then id), the
    largest value, and ``revised_down`` when the latest value is below the
    largest -- a revision the largest-value pivot never shows. All aggregates
    combine partially on the map side, so a heavily re-staged key costs no more
    shuffle than any other.
    """
    rows = staging.where(F.col("value").isNotNull() & F.col("year").isNotNull()
                         & F.col("extraction_timestamp").isNotNull())
    order = F.struct("extraction_timestamp", "id")
    agg = rows.groupBy("country_code", "indicator_code", "year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("value").alias("distinct_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
        F.max("value").alias("max_value"))
    return agg.withColumn("revised_down", F.col("latest_value") < F.col("max_value"))

"""Staging to production: rates, indicators and derived metrics, then a catalogue snapshot.

Each step computes its source from staging, merges it into its production table and
replaces the table. Stored records keep their ids; inserted ones get new ids. The
counts of a step are observed during its write and logged in the same commit as the
table. Rerunning with the same ``as_of`` and steps resumes a run that stopped: steps
already logged are skipped. After a finished run the same call starts a new one, which
inserts nothing.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.time import instant, ts_literal
from tessera.operators import upsert as U
from tessera.operators.latest import latest_quotes_per_day
from tessera.operators.metrics import gdp_per_capita
from tessera.operators.pivot import indicator_pivot
from tessera.operators.validate import recent_row_count
from tessera.plans.ingest import snapshot_tables
from tessera.plans.runs import REFRESH, logged_run
from tessera.sources.tables import Warehouse

log = logging.getLogger(__name__)

FX_COLUMNS = ["base_currency", "target_currency", "effective_date", "rate", "loaded_at"]
INDICATOR_COLUMNS = ["country_code", "year", "country_name", *U.INDICATOR_MEASURES, "loaded_at"]
METRIC_COLUMNS = ["metric_name", "metric_value", "calculated_at", "source_tables"]
RESULT_SCHEMA = "table_name string, rows_source bigint, rows_inserted bigint, rows_updated bigint, rows_after bigint"
RESULT_COLUMNS = ["table_name", "rows_source", "rows_inserted", "rows_updated", "rows_after"]


def publish_counted(wh: Warehouse, table: str, merged: DataFrame, before: list[str], run: dict | None,
                    source_obs: Observation | None = None) -> dict:
    """Replace the folders ``before`` of a table by its merged rows (with ``_action``) and return the counts.

    The counts are observed during the write. ``source_obs`` (observing ``rows_source`` on
    the merge source) is needed when some source rows are ignored rather than inserted or
    updated. The step is logged under ``run``, if given.
    """
    obs = Observation(f"merge_{table}")
    observed = merged.observe(
        obs,
        F.count_if(F.col("_action") == "insert").alias("rows_inserted"),
        F.count_if(F.col("_action") == "update").alias("rows_updated"),
        F.count(F.lit(1)).alias("rows_after"))
    folders = {table: wh.write(table, observed.drop("_action"))}
    got = {name: int(n) for name, n in obs.get.items()}
    n_source = int(source_obs.get["rows_source"]) if source_obs else got["rows_inserted"] + got["rows_updated"]
    result = {"table_name": table, "rows_source": n_source, **got}
    if run:
        folders["refresh_log"] = wh.write("refresh_log", wh.spark.createDataFrame(
            [{**result, **run}], schemas.REFRESH_LOG))
    wh.commit(folders, replaced={table: before})
    return result


def staged_source(df: DataFrame, keys: list[str], check_unique: bool = True) -> DataFrame:
    """Materialise a merge source in the shared checkpoint folder and reject repeated keys."""
    df = df.checkpoint(eager=True)
    if check_unique:
        U.assert_unique(df, keys)
    return df


def refresh_rates(wh: Warehouse, as_of: datetime, run: dict | None = None) -> dict:
    source = staged_source(latest_quotes_per_day(wh.read("fx_staging"), as_of),
                           ["base_currency", "target_currency", "effective_date"])
    before = wh.paths("fx_daily")
    merged = U.fx_upsert(wh.read_folders("fx_daily", before), source, as_of, wh.new_ids("fx_daily"))
    return publish_counted(wh, "fx_daily", merged, before, run)


def refresh_indicators(wh: Warehouse, as_of: datetime, run: dict | None = None) -> dict:
    source = staged_source(indicator_pivot(wh.read("indicator_staging")), ["country_code", "year"])
    before = wh.paths("country_indicators")
    merged = U.indicator_upsert(wh.read_folders("country_indicators", before), source, as_of,
                                wh.new_ids("country_indicators"))
    return publish_counted(wh, "country_indicators", merged, before, run)


def refresh_metrics(wh: Warehouse, as_of: datetime, run: dict | None = None, keyed: bool = True) -> dict:
    """Derived metrics from the (already upserted) production indicators.

    With ``keyed`` a metric whose name is stored already is skipped (insert or
    ignore on the name); without it every computed metric is appended.
    """
    source_obs = Observation("metrics_source")
    source = gdp_per_capita(wh.read("country_indicators")).observe(
        source_obs, F.count(F.lit(1)).alias("rows_source"))
    before = wh.paths("derived_metrics")
    target, columns = wh.read_folders("derived_metrics", before), ["id", *METRIC_COLUMNS]
    stamp = {"id": wh.new_ids("derived_metrics"), "calculated_at": ts_literal(as_of)}
    if keyed:
        merged = U.insert_ignore(target, source, "metric_name", stamp, columns)
    else:
        merged = (target.withColumn("_action", F.lit("keep"))
                  .unionByName(source.withColumns(stamp).select(*columns, F.lit("insert").alias("_action"))))
    return publish_counted(wh, "derived_metrics", merged, before, run, source_obs)


STEPS = {"fx_daily": refresh_rates, "country_indicators": refresh_indicators,
         "derived_metrics": refresh_metrics}


#: The staging table each step reads and its age limit in hours.
STEP_STAGING = {"fx_daily": ("fx_staging", schemas.FX_MAX_AGE_HOURS),
                "country_indicators": ("indicator_staging", schemas.INDICATOR_MAX_AGE_HOURS)}


def freshness_warnings(wh: Warehouse, as_of: datetime, steps: list[str]) -> list[str]:
    """Warn, never stop, when a staging table the steps read has no recent row (counted in one job)."""
    limits = [STEP_STAGING[name] for name in steps if name in STEP_STAGING]
    if not limits:
        return []
    counted = None
    for table, hours in limits:
        part = recent_row_count(wh.read(table), "extraction_timestamp", as_of, timedelta(hours=hours)) \
            .select(F.lit(table).alias("table_name"), "recent_rows")
        counted = part if counted is None else counted.unionByName(part)
    recent = {r.table_name: r.recent_rows for r in counted.collect()}
    warnings = []
    for table, hours in limits:
        if recent[table] == 0:
            msg = f"{table} has no row newer than {hours} hours before {instant(as_of).isoformat()}"
            log.warning(msg)
            warnings.append(msg)
    return warnings


def warehouse_refresh(spark: SparkSession, wh: Warehouse, as_of: datetime,
                      steps: list[str] | None = None) -> DataFrame:
    """Refresh production from staging and return one result row per production table run.

    ``steps`` limits the run to some of 'fx_daily', 'country_indicators' and
    'derived_metrics'. The rate and indicator branches are independent, so
    their Spark jobs run concurrently; derived metrics follow the indicator
    upsert they read. The statistics snapshot of staging and production is
    taken even when a step fails.
    """
    selected = [name for name in STEPS if steps is None or name in steps]
    logged = (wh.read_or_empty("refresh_log")
              .where((F.col("run_as_of") == ts_literal(as_of)) & (F.col("steps") == ",".join(selected))).collect())
    # The latest run is finished once it has logged every step; then this is the next one.
    run_number = max((row["run_number"] for row in logged), default=1)
    results = {row["table_name"]: {k: row[k] for k in RESULT_COLUMNS} for row in logged
               if row["run_number"] == run_number}
    if len(results) == len(selected):
        run_number, results = run_number + 1, {}
    run = {"steps": ",".join(selected), "run_number": run_number, "run_as_of": instant(as_of)}

    def step(name: str) -> None:
        results[name] = STEPS[name](wh, as_of, run)

    with logged_run(wh, REFRESH, as_of):
        try:
            freshness_warnings(wh, as_of, selected)
            branches = [name for name in selected if name not in results and name != "derived_metrics"]
            if branches:
                with ThreadPoolExecutor(max_workers=len(branches)) as pool:
                    for future in [pool.submit(step, name) for name in branches]:
                        future.result()
            if "derived_metrics" in selected and "derived_metrics" not in results:
                step("derived_metrics")
        finally:
            tables = [("staging", t) for t in ("fx_staging", "indicator_staging")] + [("production", t) for t in STEPS]
            snapshot_tables(spark, tables, wh, as_of)
    return spark.createDataFrame([results[name] for name in selected if name in results], RESULT_SCHEMA)

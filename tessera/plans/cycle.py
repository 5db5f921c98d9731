"""A whole day on one warehouse: ingest, refresh, statistics, run log and health checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import ingest, monitoring, refresh
from tessera.sources.tables import Warehouse


def daily_cycle(spark: SparkSession, wh: Warehouse, as_of: datetime) -> DataFrame:
    """Ingest landed rates and indicators, refresh production and judge health, each on what came before.

    Every step appends its statistics and its run to the tables that the health checks
    read. A cycle that stopped is resumed by calling it again: responses that were
    staged are not staged again, and finished refresh steps are skipped. Returns one row
    per staging and production table with what this call added.
    """
    staged = {"fx_staging": ingest.ingest_rates(spark, wh, as_of).count(),
              "indicator_staging": ingest.ingest_indicators(spark, wh, as_of).count()}
    refreshed = refresh.warehouse_refresh(spark, wh, as_of).collect()
    monitoring.monitoring_health_report(spark, wh, as_of)
    rows = [(name, n, 0, wh.read(name).count()) for name, n in staged.items()]
    rows += [(row["table_name"], row["rows_inserted"], row["rows_updated"], row["rows_after"]) for row in refreshed]
    return spark.createDataFrame(
        rows, "table_name string, rows_inserted bigint, rows_updated bigint, rows_after bigint")

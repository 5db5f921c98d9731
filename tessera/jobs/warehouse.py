"""Jobs on the warehouse as a whole: the daily cycle, reconciliation, changes of a refresh, purging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.operators.catalog import union_all
from tessera.plans import cycle, purge, reconcile, refresh


def daily_cycle(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Run a whole day: ingest, refresh, statistics, run log, health checks; one row of counts per table.

    With ``out=root`` the day runs on the live warehouse.
    """
    return cycle.daily_cycle(spark, open_warehouse(spark, root, writes="daily_cycle", out=out), as_of)


def reconcile_production(spark: SparkSession, root: str) -> DataFrame:
    """Production records that are missing, differ from what staging implies, or that nothing explains."""
    return reconcile.reconcile(open_warehouse(spark, root))


def refresh_changes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Refresh production and list the records that this inserted or changed, under the ids they keep."""
    wh = open_warehouse(spark, root, writes="refresh_changes", out=out)
    before = {table: wh.read(table) for table in reconcile.RECORDS}
    refresh.warehouse_refresh(spark, wh, as_of)
    return union_all([reconcile.changes(rows, wh.read(table), table) for table, rows in before.items()])


def purge_staging(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, keep_days: int = 30,
                  out: str | None = None) -> DataFrame:
    """Purge old staging rows that no refresh needs; purged and kept rows per table and day."""
    return purge.purge_staging(open_warehouse(spark, root, writes="staging_purge", out=out), as_of, keep_days)

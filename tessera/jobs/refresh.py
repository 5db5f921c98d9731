"""The whole warehouse refresh: rates, indicators, derived metrics and catalogue snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.plans import refresh
from tessera.sources.tables import Warehouse


def warehouse_refresh(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      out: str | None = None, steps: list[str] | None = None) -> DataFrame:
    """Refresh production from staging; one row of counts per production table.

    ``out`` names the output root of an earlier run to resume it (steps already
    logged for this ``as_of`` are skipped); by default a fresh run folder is used.
    """
    wh = open_warehouse(spark, root, writes="warehouse_refresh", out=out)
    result = refresh.warehouse_refresh(spark, wh, as_of, steps=steps)
    return result.select("table_name", "rows_inserted", "rows_updated", "rows_after")


def refresh_output(spark: SparkSession, root: str, out: str) -> Warehouse:
    """The warehouse as a refresh run left it (published versions under ``out``)."""
    return Warehouse(spark, root, out)

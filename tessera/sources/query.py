"""Parameterised SELECT statements over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.sources.tables import Warehouse


def table_query(wh: Warehouse, query: str, args: dict | None = None) -> DataFrame:
    """Run ``query`` with named parameters (``:name``) over the warehouse tables registered as views.

    Parameters are bound by Spark as literals, never pasted into the text.
    """
    wh.register_views()
    return wh.spark.sql(query, args=args or {})

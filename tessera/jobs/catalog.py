"""Catalogue jobs: row counts, stored bytes, the size report, statistics snapshots, ad-hoc queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.operators import catalog as cat
from tessera.operators.catalog import row_count, stored_bytes, union_all
from tessera.plans.ingest import snapshot_tables
from tessera.session import new_run_dir
from tessera.sinks.tables import write_with_mode
from tessera.sources.csv_rows import read_csv_rows
from tessera.sources.query import table_query
from tessera.sources.tables import Warehouse


def _readable(wh, tables: list[str]) -> list[str]:
    return [t for t in tables if wh.exists(t)]


def row_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Exact row count of each warehouse table."""
    wh = open_warehouse(spark, root)
    names = _readable(wh, tables or list(schemas.WAREHOUSE_LAYERS))
    return union_all([row_count(wh.read(t), t) for t in names])


def size_bytes(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Total byte length of each warehouse table's data files."""
    wh = open_warehouse(spark, root)
    names = _readable(wh, tables or list(schemas.WAREHOUSE_LAYERS))
    return union_all([stored_bytes(spark, wh.paths(t), t) for t in names])


def size_report(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse table: layer-qualified name, bytes, readable size, rows, total and rank."""
    return cat.size_report(row_counts(spark, root), size_bytes(spark, root), schemas.WAREHOUSE_LAYERS)


def catalog_snapshot(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Record one statistics row per warehouse table (unreadable tables skipped) in one append."""
    wh = open_warehouse(spark, root, writes="catalog_snapshot")
    tables = [(layer, t) for t, layer in schemas.WAREHOUSE_LAYERS.items()]
    return snapshot_tables(spark, tables, wh, as_of)


# Tables the refresh and ingest jobs snapshot, plus a name that does not exist to show it is skipped.
SNAPSHOT_LIST = [("staging", "fx_staging"), ("staging", "indicator_staging"),
                 ("production", "fx_daily"), ("production", "no_such_table")]


def stats_snapshot(spark: SparkSession, root: str, tables: list[tuple[str, str]] | None = None,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append a statistics snapshot for caller-listed tables, skipping those that do not exist."""
    wh = open_warehouse(spark, root, writes="table_stats_snapshot")
    return snapshot_tables(spark, tables or SNAPSHOT_LIST, wh, as_of)


# A parameterised SELECT over the warehouse: rates of one base currency on or after a day.
RATES_SINCE_QUERY = (
    "SELECT base_currency, target_currency, effective_date, rate FROM fx_daily "
    "WHERE base_currency = :base AND effective_date >= :since"
)


def query_tables(spark: SparkSession, root: str, query: str = RATES_SINCE_QUERY,
                 args: dict | None = None) -> DataFrame:
    """Run a caller-given parameterised SELECT over the warehouse tables."""
    wh = open_warehouse(spark, root)
    return table_query(wh, query, args if args is not None else {"base": "USD", "since": date(2026, 2, 1)})


def ingest_csv(spark: SparkSession, path: str, source: str, as_of: datetime = DEFAULT_AS_OF,
               root: str | None = None) -> DataFrame:
    """Append every row of the CSV files under ``path`` to the CSV staging of a warehouse; return these rows.

    Without a warehouse ``root`` the staging table lies in a fresh run folder.
    """
    root = root or new_run_dir(spark, "csv_ingest")
    wh = Warehouse(spark, root, root)
    folder = wh.write("csv_staging", read_csv_rows(spark, path, source, as_of))
    wh.commit({"csv_staging": folder})
    return wh.read_folders("csv_staging", [folder])


def write_frame(spark: SparkSession, frame: DataFrame, table_path: str, mode: str) -> DataFrame:
    """Bulk-write ``frame`` to the table at ``table_path`` with mode append, replace or fail;
    return the table as it stands afterwards."""
    write_with_mode(frame, table_path, mode)
    return spark.read.parquet(table_path)


# Reference SQL (DuckDB dialect) over the warehouse tables registered as views.

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in schemas.WAREHOUSE_LAYERS)

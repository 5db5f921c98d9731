"""Row filters. All predicates are plain column comparisons, so they reach the Parquet scan."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import instant


def lookback_filter(rows: DataFrame, ts: str, as_of: datetime, interval: timedelta) -> DataFrame:
    """Rows with ``ts`` strictly after ``as_of - interval``; no upper bound, NULL times dropped.

    The boundary is computed on the driver, so the comparison is against a literal
    and is pushed into the Parquet scan as a row-group filter.
    """
    boundary = instant(as_of) - interval
    return rows.where(F.col(ts) > F.lit(boundary))


def drop_null_observations(rows: DataFrame, value: str = "value") -> DataFrame:
    """Drop observations whose value is NULL; zero and every other value stay."""
    return rows.where(F.col(value).isNotNull())


def scope_filter(rows: DataFrame, indicators: list[str], countries: list[str],
                 years: tuple[int, int]) -> DataFrame:
    """Rows of the chosen indicators and countries with a non-NULL year in the inclusive range.

    Codes match exactly (no case folding or trimming).
    """
    return rows.where(
        F.col("indicator_code").isin(list(indicators))
        & F.col("country_code").isin(list(countries))
        & F.col("year").isNotNull()
        & F.col("year").between(years[0], years[1])
    )


def checks_by_status(checks: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Checks whose status is one of ``statuses`` exactly; all checks when None, none when empty."""
    if statuses is None:
        return checks
    if not statuses:
        return checks.where(F.lit(False))
    return checks.where(F.col("status").isin(list(statuses)))

"""Long-to-wide pivot of staged indicator observations.

Written as one conditional aggregation (``max(when(code = c, value))`` per
indicator) rather than ``.pivot()``: one shuffle instead of two, with partial
aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas

MEASURE_TYPES = {
    "gdp_usd": "decimal(20,2)",
    "population_total": "bigint",
    "inflation_rate": "decimal(10,4)",
    "unemployment_rate": "decimal(10,4)",
}
PIVOT_COLUMNS = ["country_code", "year", "country_name", *MEASURE_TYPES]


def pivot_inputs(staging: DataFrame, indicator_columns: dict[str, str] | None = None) -> DataFrame:
    """Staged rows of the pivoted indicators with a year; '' is an ordinary country code."""
    codes = list((indicator_columns or schemas.INDICATOR_COLUMNS))
    return staging.where(F.col("indicator_code").isin(codes) & F.col("year").isNotNull())


def measure_maxima(indicator_columns: dict[str, str] | None = None) -> list:
    """Per-indicator maxima of the value as aggregate expressions named by production column."""
    mapping = indicator_columns or schemas.INDICATOR_COLUMNS
    return [F.max(F.when(F.col("indicator_code") == code, F.col("value"))).alias(column)
            for code, column in mapping.items()]


def finish_measures(df: DataFrame) -> DataFrame:
    """Round and type the maxima as production stores them.

    GDP is rounded half-up to 2 places and population to a whole number
    (``round`` before the cast: a bare cast would truncate). A value too wide
    for its production column fails the job rather than being altered.
    """
    return (df.withColumn("gdp_usd", F.round("gdp_usd", 2).cast("decimal(20,2)"))
            .withColumn("population_total", F.round("population_total", 0).cast("bigint"))
            .withColumn("inflation_rate", F.col("inflation_rate").cast("decimal(10,4)"))
            .withColumn("unemployment_rate", F.col("unemployment_rate").cast("decimal(10,4)")))


def indicator_pivot(staging: DataFrame, indicator_columns: dict[str, str] | None = None) -> DataFrame:
    """One row per (country_code, year) over all staged history.

    Each measure is the largest value ever staged (so a downward revision never
    shows); the name is the greatest non-NULL name across the four indicators.
    """
    rows = pivot_inputs(staging, indicator_columns)
    agg = rows.groupBy("country_code", "year").agg(
        F.max("country_name").alias("country_name"), *measure_maxima(indicator_columns))
    return finish_measures(agg).select(*PIVOT_COLUMNS)

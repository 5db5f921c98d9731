"""Derived metrics computed from production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas


def gdp_per_capita(indicators: DataFrame) -> DataFrame:
    """GDP per capita per country and year, with a lineage list.

    Named ``gdp_per_capita_<code>_<year>``; the value is rounded half-up to 4
    places and is NULL (the row still present) when the population is 0. Rows
    missing either input give no metric.
    """
    rows = indicators.where(F.col("gdp_usd").isNotNull() & F.col("population_total").isNotNull())
    ratio = F.try_divide(F.col("gdp_usd"), F.col("population_total").cast("decimal(20,0)"))
    return rows.select(
        F.concat(F.lit("gdp_per_capita_"), F.col("country_code"), F.lit("_"),
                 F.col("year").cast("string")).alias("metric_name"),
        F.round(ratio, 4).cast("decimal(20,4)").alias("metric_value"),
        F.array(*[F.lit(t) for t in schemas.METRIC_LINEAGE]).alias("source_tables"),
    )

"""Country-indicator jobs: filters, pivot, metrics, upserts, refreshes, coverage and replay."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.operators import filters, metrics, pivot, reports, series, validate
from tessera.plans import refresh, replay

STAGING_COLUMNS = ["id", "country_code", "country_name", "indicator_code", "indicator_name", "year",
                   "value", "extraction_timestamp", "source"]


def observed_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged observations with a value (zero included)."""
    wh = open_warehouse(spark, root)
    return filters.drop_null_observations(wh.read("indicator_staging").select(*STAGING_COLUMNS))


def scoped_observations(spark: SparkSession, root: str, indicators: list[str] | None = None,
                        countries: list[str] | None = None,
                        years: tuple[int, int] = schemas.YEARS) -> DataFrame:
    """Staged rows of the chosen indicators, countries and years (presets by default)."""
    wh = open_warehouse(spark, root)
    return filters.scope_filter(wh.read("indicator_staging").select(*STAGING_COLUMNS),
                                indicators or schemas.INDICATORS, countries or schemas.COUNTRIES, years)


def pivot_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One row per country and year with the largest value ever staged per indicator."""
    wh = open_warehouse(spark, root)
    return pivot.indicator_pivot(wh.read("indicator_staging"))


def gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """GDP per capita metrics from production indicators."""
    wh = open_warehouse(spark, root)
    return metrics.gdp_per_capita(wh.read("country_indicators"))


def upsert_indicators(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Upsert the pivot into production indicators and return the published table."""
    wh = open_warehouse(spark, root, writes="indicator_upsert")
    refresh.refresh_indicators(wh, as_of)
    return wh.read("country_indicators").select(*refresh.INDICATOR_COLUMNS)


def insert_new_metrics(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Insert GDP-per-capita metrics whose names are not stored yet; return the published table."""
    wh = open_warehouse(spark, root, writes="metrics_insert_ignore")
    refresh.refresh_metrics(wh, as_of)
    return wh.read("derived_metrics").select(*refresh.METRIC_COLUMNS)


def refresh_indicators(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Indicator refresh: pivot, upsert, statistics snapshot, and one row of counts."""
    wh = open_warehouse(spark, root, writes="indicator_refresh")
    result = refresh.warehouse_refresh(spark, wh, as_of, steps=["country_indicators"])
    return result.select("rows_source", "rows_inserted", "rows_updated", "rows_after")


def refresh_metrics(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Derived-metric refresh over production indicators as given: one row of counts."""
    wh = open_warehouse(spark, root, writes="derived_metrics_refresh")
    result = refresh.warehouse_refresh(spark, wh, as_of, steps=["derived_metrics"])
    return result.select(F.col("rows_source").alias("rows_computed"), "rows_inserted", "rows_after")


def coverage_gaps(spark: SparkSession, root: str, countries: list[str] | None = None,
                  indicators: list[str] | None = None,
                  years: tuple[int, int] = schemas.YEARS) -> DataFrame:
    """Requested (country, indicator, year) combinations with no non-NULL staged value.

    The request grid is generated by exploding the parameter lists (no join);
    staging is reduced to the distinct covered combinations before the anti-join.
    """
    wh = open_warehouse(spark, root)
    countries = countries or schemas.COUNTRIES
    indicators = indicators or schemas.INDICATORS
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(c) for c in countries])).alias("country_code"))
            .select("country_code", F.explode(F.array(*[F.lit(i) for i in indicators])).alias("indicator_code"))
            .select("country_code", "indicator_code",
                    F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year")))
    covered = (filters.scope_filter(wh.read("indicator_staging"), indicators, countries, years)
               .where(F.col("value").isNotNull())
               .select("country_code", "indicator_code", "year").distinct())
    return grid.join(covered, ["country_code", "indicator_code", "year"], "left_anti")


# Fields every staged observation should carry; 'region' is a field the feed never sends.
REQUIRED_FIELDS = ["country_code", "country_name", "year", "value", "region"]


def missing_required_fields(spark: SparkSession, root: str,
                            fields: list[str] | None = None) -> DataFrame:
    """One row per (staged row, required field) that is NULL or absent."""
    wh = open_warehouse(spark, root)
    return validate.required_fields(wh.read("indicator_staging"), "id", fields or REQUIRED_FIELDS)


def country_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly growth of GDP, population and GDP per capita per country."""
    return series.country_growth(open_warehouse(spark, root).read("country_indicators"))


def value_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of each staged indicator value, with the period in which it was current."""
    return series.value_vintages(open_warehouse(spark, root).read("indicator_staging"))


# Span of the weekly replay: 13 runs, 7 days apart, from the first run time.
WEEKLY_FIRST_RUN = datetime(2025, 12, 8, tzinfo=timezone.utc)
WEEKLY_RUNS = 13


def replay_weekly_indicators(spark: SparkSession, root: str, first: datetime = WEEKLY_FIRST_RUN,
                             runs: int = WEEKLY_RUNS) -> DataFrame:
    """The production indicator table after the weekly pivot-and-upsert runs of the span."""
    wh = open_warehouse(spark, root)
    target = wh.read("country_indicators").select(*refresh.INDICATOR_COLUMNS)
    return replay.indicator_weekly_replay(target, wh.read("indicator_staging"), first, runs,
                                          timedelta(days=7))


# Reference SQL (DuckDB dialect) over the warehouse tables registered as views.

AS_OF_SQL = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"

OBSERVED_VALUES_SQL = """
SELECT id, country_code, country_name, indicator_code, indicator_name, year, value,
       extraction_timestamp, source
FROM indicator_staging WHERE value IS NOT NULL
"""

SCOPED_OBSERVATIONS_SQL = """
SELECT id, country_code, country_name, indicator_code, indicator_name, year, value,
       extraction_timestamp, source
FROM indicator_staging
WHERE indicator_code IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS')
  AND country_code IN ('EGY', 'SAU', 'ARE', 'QAT', 'JOR', 'LBN', 'IRQ', 'OMN', 'KWT', 'BHR')
  AND year BETWEEN 2020 AND 2025
"""

# GDP per capita in exact integer arithmetic: the value in units of 1e-4,
# rounded half away from zero, from GDP in cents and the population.
GDP_PER_CAPITA_SQL = """
WITH x AS (
  SELECT country_code, year, CAST(gdp_usd * 100 AS HUGEINT) * 100 AS num, population_total AS pop
  FROM country_indicators WHERE gdp_usd IS NOT NULL AND population_total IS NOT NULL)
SELECT 'gdp_per_capita_' || country_code || '_' || CAST(year AS VARCHAR) AS metric_name,
       CASE WHEN pop = 0 THEN NULL
            ELSE CAST(CAST(sign(num) * ((2 * abs(num) + pop) // (2 * pop)) AS DECIMAL(24,0))
                      * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) END AS metric_value,
       ['production.country_indicators'] AS source_tables
FROM x
"""

INSERTED_METRICS_SQL = f"""
WITH src AS ({GDP_PER_CAPITA_SQL})
SELECT metric_name, metric_value, calculated_at, source_tables FROM derived_metrics
UNION ALL
SELECT metric_name, metric_value, {AS_OF_SQL} AS calculated_at, source_tables FROM src
WHERE metric_name NOT IN (SELECT metric_name FROM derived_metrics)
"""

METRIC_REFRESH_COUNTS_SQL = f"""
WITH src AS ({GDP_PER_CAPITA_SQL})
SELECT count(*) AS rows_computed,
       count(*) FILTER (WHERE metric_name NOT IN (SELECT metric_name FROM derived_metrics)) AS rows_inserted,
       (SELECT count(*) FROM derived_metrics)
         + count(*) FILTER (WHERE metric_name NOT IN (SELECT metric_name FROM derived_metrics)) AS rows_after
FROM src
"""

COVERAGE_GAPS_SQL = """
WITH grid AS (
  SELECT c.country_code, i.indicator_code, y.year
  FROM (SELECT unnest(['EGY', 'SAU', 'ARE', 'QAT', 'JOR', 'LBN', 'IRQ', 'OMN', 'KWT', 'BHR']) AS country_code) c,
       (SELECT unnest(['NY.GDP.MKTP.CD', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS']) AS indicator_code) i,
       (SELECT CAST(unnest(range(2020, 2026)) AS INTEGER) AS year) y)
SELECT * FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM indicator_staging s
                  WHERE s.country_code = g.country_code AND s.indicator_code = g.indicator_code
                    AND s.year = g.year AND s.value IS NOT NULL)
"""

MISSING_REQUIRED_FIELDS_SQL = """
SELECT id, field FROM (
  SELECT id, 'country_code' AS field FROM indicator_staging WHERE country_code IS NULL
  UNION ALL SELECT id, 'country_name' FROM indicator_staging WHERE country_name IS NULL
  UNION ALL SELECT id, 'year' FROM indicator_staging WHERE year IS NULL
  UNION ALL SELECT id, 'value' FROM indicator_staging WHERE value IS NULL
  UNION ALL SELECT id, 'region' FROM indicator_staging)
"""


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per (country, indicator, year): observation count, distinct values, first, latest and
    largest value, and whether the latest value is a downward revision."""
    wh = open_warehouse(spark, root)
    return reports.indicator_revisions(wh.read("indicator_staging"))


INDICATOR_REVISIONS_SQL = """
WITH r AS (
  SELECT * FROM indicator_staging
  WHERE value IS NOT NULL AND year IS NOT NULL AND extraction_timestamp IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                               ORDER BY extraction_timestamp, id) AS first_rank,
            row_number() OVER (PARTITION BY country_code, indicator_code, year
                               ORDER BY extraction_timestamp DESC, id DESC) AS last_rank
  FROM r)
SELECT country_code, indicator_code, year, count(*) AS observations,
       count(DISTINCT value) AS distinct_values,
       max(value) FILTER (WHERE first_rank = 1) AS first_value,
       max(value) FILTER (WHERE last_rank = 1) AS latest_value,
       max(value) AS max_value,
       max(value) FILTER (WHERE last_rank = 1) < max(value) AS revised_down
FROM ranked GROUP BY country_code, indicator_code, year
"""

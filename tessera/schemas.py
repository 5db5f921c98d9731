"""Table schemas, warehouse layers and the preset parameters of the FX and indicator jobs."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, type_, True) for name, type_ in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampType()

API_RESPONSES = _schema(("response_id", L), ("batch_id", L), ("source", S), ("request_key", S),
                        ("page", I), ("http_status", I), ("body", S), ("fetched_at", TS))
FX_STAGING = _schema(("id", L), ("base_currency", S), ("target_currency", S),
                     ("rate", DecimalType(20, 8)), ("extraction_timestamp", TS), ("source", S),
                     ("raw_response", S))
INDICATOR_STAGING = _schema(("id", L), ("country_code", S), ("country_name", S),
                            ("indicator_code", S), ("indicator_name", S), ("year", I),
                            ("value", DecimalType(20, 4)), ("extraction_timestamp", TS),
                            ("source", S))
USERS_STAGING = _schema(("id", L), ("user_id", L), ("username", S), ("email", S), ("phone", S),
                        ("company_name", S), ("extraction_timestamp", TS), ("raw_response", S))
CSV_STAGING = _schema(("filename", S), ("row_number", I), ("row_data", S), ("source", S),
                      ("ingestion_timestamp", TS))
PIPELINE_RUNS = _schema(("id", L), ("dag_id", S), ("run_id", S), ("state", S), ("start_time", TS),
                        ("end_time", TS), ("duration_seconds", DecimalType(10, 2)),
                        ("recorded_at", TS))
TABLE_STATS = _schema(("id", L), ("schema_name", S), ("table_name", S), ("row_count", L),
                      ("table_size_bytes", L), ("recorded_at", TS))
QUALITY_CHECKS = _schema(("id", L), ("check_name", S), ("table_name", S), ("status", S),
                         ("message", S), ("checked_at", TS))
DAG_SCHEDULES = _schema(("dag_id", S), ("schedule", S), ("owner", S), ("is_paused", BooleanType()))
FX_DAILY = _schema(("id", L), ("base_currency", S), ("target_currency", S),
                   ("rate", DecimalType(20, 8)), ("effective_date", DateType()), ("loaded_at", TS))
COUNTRY_INDICATORS = _schema(("id", L), ("country_code", S), ("country_name", S), ("year", I),
                             ("gdp_usd", DecimalType(20, 2)), ("population_total", L),
                             ("inflation_rate", DecimalType(10, 4)),
                             ("unemployment_rate", DecimalType(10, 4)), ("loaded_at", TS))
DERIVED_METRICS = _schema(("id", L), ("metric_name", S), ("metric_value", DecimalType(20, 4)),
                          ("calculated_at", TS), ("source_tables", ArrayType(S)))

# What the rate ingest sets aside, with the time of the fetch it came from.
FAILED_FETCHES = _schema(("response_id", L), ("request_key", S), ("http_status", I), ("fetched_at", TS))
INVALID_PAYLOADS = _schema(("response_id", L), ("fetched_at", TS), ("request_key", S), ("violations", ArrayType(S)))
REJECTED_QUOTES = _schema(("response_id", L), ("fetched_at", TS), ("base_currency", S), ("target_currency", S),
                          ("rate", DecimalType(20, 8)), ("reasons", ArrayType(S)))
INGEST_LOG = _schema(("response_id", L))
LANDED_PAGES = _schema(("batch_id", L), ("request_key", S), ("page", I), ("pages", I))
REFRESH_LOG = _schema(("table_name", S), ("rows_source", L), ("rows_inserted", L), ("rows_updated", L),
                      ("rows_after", L), ("steps", S), ("run_number", I), ("run_as_of", TS))

TABLES: dict[str, StructType] = {
    "api_responses": API_RESPONSES,
    "fx_staging": FX_STAGING,
    "indicator_staging": INDICATOR_STAGING,
    "users_staging": USERS_STAGING,
    "csv_staging": CSV_STAGING,
    "fx_daily": FX_DAILY,
    "country_indicators": COUNTRY_INDICATORS,
    "derived_metrics": DERIVED_METRICS,
    "pipeline_runs": PIPELINE_RUNS,
    "table_stats": TABLE_STATS,
    "quality_checks": QUALITY_CHECKS,
    "dag_schedules": DAG_SCHEDULES,
    "mirror_responses": API_RESPONSES,
    "failed_fetches": FAILED_FETCHES,
    "invalid_payloads": INVALID_PAYLOADS,
    "rejected_quotes": REJECTED_QUOTES,
    "fx_ingest_log": INGEST_LOG,
    "indicator_ingest_log": INGEST_LOG,
    "users_ingest_log": INGEST_LOG,
    "landed_pages": LANDED_PAGES,
    "refresh_log": REFRESH_LOG,
}

# The ten warehouse tables and the layer each belongs to.
WAREHOUSE_LAYERS: dict[str, str] = {
    "api_responses": "staging",
    "fx_staging": "staging",
    "indicator_staging": "staging",
    "fx_daily": "production",
    "country_indicators": "production",
    "derived_metrics": "production",
    "pipeline_runs": "monitoring",
    "table_stats": "monitoring",
    "quality_checks": "monitoring",
    "dag_schedules": "monitoring",
}

# Presets of the FX job: the requested base currencies.
BASE_CURRENCIES = ["USD", "EUR", "EGP"]

# Presets of the indicator job: requested countries, years, and the four pivoted
# indicators with the production column each one fills.
COUNTRIES = ["EGY", "SAU", "ARE", "QAT", "JOR", "LBN", "IRQ", "OMN", "KWT", "BHR"]
YEARS = (2020, 2025)
INDICATOR_COLUMNS = {
    "NY.GDP.MKTP.CD": "gdp_usd",
    "SP.POP.TOTL": "population_total",
    "FP.CPI.TOTL.ZG": "inflation_rate",
    "SL.UEM.TOTL.ZS": "unemployment_rate",
}
INDICATORS = list(INDICATOR_COLUMNS)

# Default source labels stamped on staged rows.
FX_SOURCE_LABEL = "open.er-api.com"
INDICATOR_SOURCE_LABEL = "worldbank.org"

# Freshness limits in hours for the staging gate, and the table-size warning threshold.
FX_MAX_AGE_HOURS = 48
INDICATOR_MAX_AGE_HOURS = 168
TABLE_SIZE_LIMIT_BYTES = 1_000_000_000

# Lineage recorded on derived metrics.
METRIC_LINEAGE = ["production.country_indicators"]

"""Jobs over landed API responses: scanning, decoding, validation and conformance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.jobs import DEFAULT_AS_OF, open_warehouse
from tessera.operators import conform, reports, validate
from tessera.plans import ingest
from tessera.sources import payloads as P


def scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response with its identifying columns and whether the fetch failed."""
    wh = open_warehouse(spark, root)
    return P.scan_flags(wh.read("api_responses"))


def _rate_payloads(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return P.decode_fx(spark, P.usable(wh.read("api_responses"), P.FX_SOURCE))


def parse_rate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each usable rate response decoded: parsed flag, result, error flag, base code, time, rate count."""
    return P.fx_payload_fields(_rate_payloads(spark, root))


def validate_rate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each usable rate response with its broken shape rules and a validity flag."""
    return P.validate_fx(_rate_payloads(spark, root))


def explode_rate_payloads(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per rate entry of every decodable payload (no validation)."""
    rows = P.explode_rates(_rate_payloads(spark, root), as_of)
    return rows.select("response_id", "base_currency", "target_currency",
                       F.col("rate_wide").try_cast("decimal(20,8)").alias("rate"), "extraction_timestamp")


def conform_rate_rows(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exploded rate rows checked against the rate-staging rules, with reasons."""
    rows = conform.with_reasons(P.explode_rates(_rate_payloads(spark, root), as_of), conform.fx_quote_rules())
    return rows.select("response_id", "base_currency", "target_currency",
                       F.col("rate_wide").try_cast("decimal(20,8)").alias("rate"), "accepted", "reasons")


def _records(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return ingest.indicator_records(spark, wh.read("api_responses"))


RECORD_COLUMNS = ["response_id", "record_index", "country_code", "country_name", "indicator_code",
                  "indicator_name", "year", "value"]


def parse_indicator_pages(spark: SparkSession, root: str) -> DataFrame:
    """Indicator pages flattened to observation rows, null values included."""
    return _records(spark, root).select(*RECORD_COLUMNS)


def conform_indicator_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flattened indicator rows checked against the indicator-staging rules, with reasons."""
    rows = conform.with_reasons(_records(spark, root), conform.indicator_rules())
    return rows.select("response_id", "record_index", "accepted", "reasons")


def indicator_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per (record, broken rule) of the flattened indicator records."""
    return validate.record_violations(_records(spark, root), ["response_id", "record_index"],
                                      validate.indicator_record_rules())


def indicator_batch_verdict(spark: SparkSession, root: str) -> DataFrame:
    """One row judging all flattened indicator records as one merged batch."""
    return validate.batch_verdict(_records(spark, root), validate.indicator_record_rules())


class EmptyBatchError(RuntimeError):
    """A merge of record batches produced no rows at all."""


def merged_batches(spark: SparkSession, root: str) -> DataFrame:
    """All observed records of all indicator fetches as one batch; an empty result is an error."""
    rows = _records(spark, root).where(F.col("value").isNotNull()).select(*RECORD_COLUMNS)
    if rows.isEmpty():
        raise EmptyBatchError("no indicator records in any batch")
    return rows


def pending_indicator_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages announced by indicator page metadata that have not landed successfully."""
    wh = open_warehouse(spark, root)
    responses = wh.read("api_responses").where(F.col("source") == P.INDICATOR_SOURCE)
    return P.pending_pages(P.landed_pages(P.decode_pages(spark, responses)))


def catalog_countries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct country codes offered by the landed country catalogue."""
    return ingest.catalog_countries(spark, open_warehouse(spark, root))


def missing_countries(spark: SparkSession, root: str, requested: list[str] | None = None) -> DataFrame:
    """Requested country codes the catalogue does not offer (a warning list)."""
    return ingest.missing_countries(spark, open_warehouse(spark, root), requested or schemas.COUNTRIES)


def flatten_users(spark: SparkSession, root: str) -> DataFrame:
    """One row per user object of every landed user-directory array."""
    wh = open_warehouse(spark, root)
    return P.flatten_users(spark, P.usable(wh.read("api_responses"), P.USERS_SOURCE))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per source and UTC fetch day: responses, failed fetches and invalid rate payloads.

    One scan: only bodies of usable rate responses are parsed, the rest are
    counted as they are, and a single aggregation produces the daily rows.
    """
    wh = open_warehouse(spark, root)
    responses = wh.read("api_responses")
    eligible = (F.col("source") == P.FX_SOURCE) & ~P.failed()
    decoded = P.decode_fx(spark, responses.withColumn("body", F.when(eligible, F.col("body"))))
    flags = decoded.select("source", "fetched_at", P.failed().alias("failed"),
                           (F.size(P.fx_violations(decoded)) == 0).alias("valid"))
    return reports.fetch_outcomes_daily(flags)


# Reference SQL (DuckDB dialect) over the warehouse tables registered as views.

SCAN_SQL = """
SELECT response_id, batch_id, source, request_key, page, fetched_at,
       http_status IS NULL OR http_status >= 400 AS failed
FROM api_responses
"""


def payload_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC fetch day and shape rule: how many usable rate payloads broke it."""
    wh = open_warehouse(spark, root)
    decoded = P.decode_fx(spark, P.usable(wh.read("api_responses"), P.FX_SOURCE))
    verdicts = decoded.select("fetched_at", P.fx_violations(decoded).alias("violations"))
    return reports.payload_rule_counts(verdicts)

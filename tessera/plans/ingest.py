"""Landed responses to staging rows.

Failed fetches, invalid payloads and rows that break the staging rules are set
aside in quarantine tables with their reasons; accepted rows are appended to
staging, and the responses they came from are logged. One commit makes all of
these visible together, so a run that stops before it has changed nothing, and the
next run takes exactly the responses that no commit has logged.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.time import ts_literal, utc_date
from tessera.operators import conform
from tessera.operators.catalog import row_count, snapshot_rows, stored_bytes, union_all
from tessera.operators.filters import drop_null_observations
from tessera.operators.validate import batch_verdict, indicator_record_rules, record_violations
from tessera.plans.runs import INDICATOR_INGEST, RATE_INGEST, logged_run
from tessera.sources import payloads as P
from tessera.sources.tables import Warehouse

log = logging.getLogger(__name__)


def unseen(wh: Warehouse, responses: DataFrame, source: str, ingest_log: str) -> DataFrame:
    """Responses of one source that no ingest has logged, dealt over the cluster for parsing.

    Only ids are compared with the log. Ids follow the order of landing, so the range of
    new ones, pushed down to the scan, leaves out the bodies of earlier days.
    """
    found = responses.where(F.col("source") == source)
    if wh.exists(ingest_log):
        new = found.select("response_id").join(wh.read(ingest_log), "response_id", "left_anti")
        first, last = new.agg(F.min("response_id"), F.max("response_id")).first()
        found = (found.where(F.col("response_id").between(first, last)).join(new, "response_id", "left_semi")
                 if first is not None else found.where(F.lit(False)))
    return found.repartition(int(wh.spark.conf.get("spark.sql.shuffle.partitions")), "response_id")


def write_all(wh: Warehouse, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write new rows of several tables side by side; the folders, not yet visible, by table."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = {name: pool.submit(wh.write, name, rows) for name, rows in tables.items()}
    return {name: write.result() for name, write in writes.items()}


@dataclass
class RateBatch:
    failed: DataFrame
    invalid: DataFrame
    rejected: DataFrame
    accepted: DataFrame


FX_ROW_COLUMNS = ["response_id", "base_currency", "target_currency", "rate", "extraction_timestamp"]


def rate_batch(spark: SparkSession, responses: DataFrame, as_of: datetime,
               materialize: bool = False) -> RateBatch:
    """Split rate responses into failed fetches, invalid payloads, rejected rows and staged rows.

    With ``materialize`` the decoded payloads and the conformed rows are
    checkpointed to the shared folder, so writing the four outputs parses every
    body once instead of once per output.
    """
    rates = responses.where(F.col("source") == P.FX_SOURCE)
    good, failed = P.scan_payloads(rates)
    decoded = P.decode_fx(spark, good, is_spread=materialize)
    decoded = decoded.select("response_id", "fetched_at", "request_key", "v", "rates_v", "rates",
                             P.fx_violations(decoded).alias("violations"))
    if materialize:
        decoded = decoded.checkpoint(eager=True)
    invalid = decoded.where(F.size("violations") > 0).select(
        "response_id", "fetched_at", "request_key", "violations")
    valid = decoded.where(F.size("violations") == 0)
    rows = conform.with_reasons(P.explode_rates(valid, as_of, keep=("fetched_at",)), conform.fx_quote_rules())
    rows = rows.withColumn("rate", F.col("rate_wide").try_cast("decimal(20,8)")).drop("rate_wide")
    if materialize:
        rows = rows.checkpoint(eager=True)
    accepted, rejected = conform.split(rows)
    return RateBatch(
        failed=failed.select("response_id", "request_key", "http_status", "fetched_at"),
        invalid=invalid,
        rejected=rejected.select("response_id", "fetched_at", "base_currency", "target_currency", "rate", "reasons"),
        accepted=accepted.select(*FX_ROW_COLUMNS),
    )


def rate_outputs(wh: Warehouse, responses: DataFrame, batch: RateBatch, as_of: datetime,
                 source_label: str) -> dict[str, DataFrame]:
    """The rows one rate ingest adds, by table.

    Staged rows keep ``response_id`` for lineage; readers of rate staging see its declared columns.
    """
    return {
        "failed_fetches": batch.failed, "invalid_payloads": batch.invalid, "rejected_quotes": batch.rejected,
        "fx_staging": batch.accepted.select(wh.new_ids("fx_staging").alias("id"), *FX_ROW_COLUMNS,
                                            F.lit(source_label).alias("source"), ts_literal(as_of).alias("loaded_at")),
        "fx_ingest_log": responses.select("response_id")}


def ingest_rates(spark: SparkSession, wh: Warehouse, as_of: datetime, source_label: str = schemas.FX_SOURCE_LABEL,
                 landings: tuple[str, ...] = ("api_responses",)) -> DataFrame:
    """Run the rate ingest over the tables of landed responses and return the rows it staged."""
    with logged_run(wh, RATE_INGEST, as_of):
        landed = union_all([wh.read(name) for name in landings])
        responses = unseen(wh, landed, P.FX_SOURCE, "fx_ingest_log")
        batch = rate_batch(spark, responses, as_of, materialize=True)
        folders = write_all(wh, rate_outputs(wh, responses, batch, as_of, source_label))
        wh.commit(folders)
        snapshot_tables(spark, [("staging", "fx_staging")], wh, as_of)
    return spark.read.schema(batch.accepted.schema).parquet(folders["fx_staging"]).select(*FX_ROW_COLUMNS)


def quarantine_counts(wh: Warehouse) -> DataFrame:
    """Invalid payloads and rejected rate rows in quarantine, per UTC day of fetch and broken rule."""
    return union_all([
        wh.read(table).select(utc_date("fetched_at").alias("fetch_date"), F.lit(kind).alias("kind"),
                              F.explode(F.array_distinct(rules)).alias("rule"))
        .groupBy("fetch_date", "kind", "rule").agg(F.count(F.lit(1)).alias("quarantined"))
        for table, kind, rules in (("invalid_payloads", "payload", "violations"), ("rejected_quotes", "row", "reasons"))])


@dataclass
class IndicatorBatch:
    failed: DataFrame
    landed: DataFrame
    violations: DataFrame
    verdict: DataFrame
    rejected: DataFrame
    accepted: DataFrame


INDICATOR_ROW_COLUMNS = ["response_id", "country_code", "country_name", "indicator_code",
                         "indicator_name", "year", "value"]


def indicator_records(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Flattened records of usable indicator pages (``value`` typed as staged)."""
    pages = P.decode_pages(spark, P.usable(responses, P.INDICATOR_SOURCE))
    return P.flatten_records(pages).withColumn("value", F.col("value_wide").try_cast("decimal(20,4)"))


def indicator_batch(spark: SparkSession, responses: DataFrame, materialize: bool = False) -> IndicatorBatch:
    """Split indicator pages into failed pages, landed pages, violations, rejected and staged rows.

    With ``materialize`` the decoded pages and the flattened records are
    checkpointed to the shared folder, so every page is parsed once for all outputs.
    """
    pages_all = responses.where(F.col("source") == P.INDICATOR_SOURCE)
    good, failed = P.scan_payloads(pages_all)
    pages = P.decode_pages(spark, pages_all, is_spread=materialize).select(
        "response_id", "batch_id", "request_key", "page", "http_status", "meta", "records")
    if materialize:
        pages = pages.checkpoint(eager=True)
    records = P.flatten_records(pages.where(~P.failed())).withColumn(
        "value", F.col("value_wide").try_cast("decimal(20,4)"))
    if materialize:
        records = records.checkpoint(eager=True)
    rules = indicator_record_rules()
    violations = record_violations(records, ["response_id", "record_index"], rules)
    verdict = batch_verdict(records, rules)
    kept = conform.with_reasons(drop_null_observations(records, "value_wide"), conform.indicator_rules())
    accepted, rejected = conform.split(kept)
    return IndicatorBatch(
        failed=failed.select("response_id", "batch_id", "request_key", "page", "http_status"),
        landed=P.landed_pages(pages), violations=violations, verdict=verdict,
        rejected=rejected.select("response_id", "record_index", "reasons"),
        accepted=accepted.select(*INDICATOR_ROW_COLUMNS))


def ingest_indicators(spark: SparkSession, wh: Warehouse, as_of: datetime,
                      source_label: str = schemas.INDICATOR_SOURCE_LABEL) -> DataFrame:
    """Run the indicator ingest and return the rows it staged."""
    with logged_run(wh, INDICATOR_INGEST, as_of):
        absent = [row[0] for row in missing_countries(spark, wh, schemas.COUNTRIES).collect()]
        if absent:
            log.warning("requested countries missing from the catalogue: %s", ", ".join(sorted(absent)))
        responses = unseen(wh, wh.read("api_responses"), P.INDICATOR_SOURCE, "indicator_ingest_log")
        batch = indicator_batch(spark, responses, materialize=True)
        landed = wh.read_or_empty("landed_pages").unionByName(batch.landed)
        pending = wh.paths("pending_pages")
        folders = write_all(wh, {
            "failed_pages": batch.failed, "landed_pages": batch.landed, "pending_pages": P.pending_pages(landed),
            "indicator_violations": batch.violations, "indicator_batch_verdicts": batch.verdict,
            "rejected_observations": batch.rejected,
            "indicator_staging": batch.accepted.select(
                wh.new_ids("indicator_staging").alias("id"), *INDICATOR_ROW_COLUMNS,
                ts_literal(as_of).alias("extraction_timestamp"), F.lit(source_label).alias("source"),
                ts_literal(as_of).alias("loaded_at")),
            "indicator_ingest_log": responses.select("response_id")})
        wh.commit(folders, replaced={"pending_pages": pending})
        snapshot_tables(spark, [("staging", "indicator_staging")], wh, as_of)
    return (spark.read.schema(batch.accepted.schema).parquet(folders["indicator_staging"])
            .select(*INDICATOR_ROW_COLUMNS))


def catalog_countries(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Distinct country codes offered by the landed country catalogue."""
    return P.catalog_codes(P.decode_pages(spark, P.usable(wh.read("api_responses"), P.CATALOG_SOURCE)))


def missing_countries(spark: SparkSession, wh: Warehouse, requested: list[str]) -> DataFrame:
    """Requested country codes the catalogue does not offer."""
    wanted = spark.createDataFrame([(c,) for c in requested], "country_code string")
    return wanted.join(catalog_countries(spark, wh), "country_code", "left_anti")


USER_COLUMNS = ["response_id", "user_id", "username", "email", "phone", "company_name"]


def user_rows(spark: SparkSession, responses: DataFrame, is_spread: bool = False) -> DataFrame:
    """Flattened user elements conformed to the user-staging rules (``accepted``, ``reasons``)."""
    users = P.flatten_users(spark, P.usable(responses, P.USERS_SOURCE), is_spread)
    return conform.with_reasons(users, conform.user_rules())


def ingest_users(spark: SparkSession, wh: Warehouse, as_of: datetime) -> DataFrame:
    """Run the user ingest and return the rows it staged."""
    responses = unseen(wh, wh.read("api_responses"), P.USERS_SOURCE, "users_ingest_log")
    accepted, rejected = conform.split(user_rows(spark, responses, is_spread=True))
    staged = accepted.select(wh.new_ids("users_staging").alias("id"), *USER_COLUMNS,
                             F.col("raw_json").alias("raw_response"), ts_literal(as_of).alias("extraction_timestamp"))
    folders = write_all(wh, {"rejected_users": rejected.select("response_id", "element_index", "raw_json", "reasons"),
                             "users_staging": staged, "users_ingest_log": responses.select("response_id")})
    wh.commit(folders)
    return spark.read.schema(staged.schema).parquet(folders["users_staging"]).select(*USER_COLUMNS)


def measure(spark: SparkSession, tables: dict[str, str], wh: Warehouse, as_of: datetime) -> list[Row]:
    """Row count and stored bytes of each table (name to layer); one that cannot be read is left out."""
    try:
        counts = union_all([row_count(wh.read(t), t) for t in tables])
        sizes = union_all([stored_bytes(spark, wh.paths(t), t) for t in tables])
        return snapshot_rows(counts, sizes, tables, as_of).collect()
    except (Py4JJavaError, PySparkException) as error:
        if len(tables) > 1:
            return [row for t, layer in tables.items() for row in measure(spark, {t: layer}, wh, as_of)]
        log.warning("no statistics of %s, which cannot be read: %s", *tables, str(error).split("\n")[0])
        return []


def snapshot_tables(spark: SparkSession, tables: list[tuple[str, str]], wh: Warehouse, as_of: datetime) -> DataFrame:
    """Append one statistics row per (layer, table) to the table statistics and return them.

    Tables that are missing or cannot be read are skipped.
    """
    present = {t: layer for layer, t in tables if wh.exists(t)}
    columns = "schema_name string, table_name string, row_count bigint, table_size_bytes bigint, recorded_at timestamp"
    rows = spark.createDataFrame(measure(spark, present, wh, as_of) if present else [], columns)
    wh.append("table_stats", rows)
    return rows

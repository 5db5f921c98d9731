"""Landed API responses: scanning and decoding.

Responses land as rows of ``api_responses`` (one HTTP response each, the body
kept as text). Every decoder here is a narrow, shuffle-free projection over
those rows: the body is parsed once to VARIANT and read with
``try_variant_get``, so a malformed body yields NULLs instead of a failed job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions import json as J
from tessera.functions.time import provider_time, ts_literal

FX_SOURCE = "exchange_rates"
INDICATOR_SOURCE = "worldbank_indicators"
CATALOG_SOURCE = "worldbank_countries"
USERS_SOURCE = "users"
#: Most page numbers, and most blocks of them, expanded at once.
PAGE_BLOCK = 50_000


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses with their fixed schema (never inferred)."""
    return spark.read.schema(schemas.API_RESPONSES).parquet(path)


def failed(status: Column | str = "http_status") -> Column:
    """A fetch failed when it has no HTTP status or one of 400 and above."""
    status = F.col(status) if isinstance(status, str) else status
    return status.isNull() | (status >= 400)


def scan_payloads(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into usable payloads and failed fetches (the side output).

    A NULL body with a good status is usable here; the decoders treat it as malformed.
    """
    flagged = responses.withColumn("failed", failed())
    return flagged.where(~F.col("failed")), flagged.where(F.col("failed"))


def scan_flags(responses: DataFrame) -> DataFrame:
    """Every response with its identifying columns and the ``failed`` flag."""
    return responses.select("response_id", "batch_id", "source", "request_key", "page",
                            "fetched_at", failed().alias("failed"))


def spread(responses: DataFrame) -> DataFrame:
    """Spread responses over all task slots before decoding.

    Parsing a body costs far more than reading it, and a small landing file is a
    single Parquet row group, hence a single task. When the scan yields fewer
    partitions than the cluster has slots, the rows are redistributed round-robin
    (a cheap shuffle of the raw text) so every core parses; large inputs already
    arrive split and are left as they are.
    """
    slots = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < slots:
        return responses.repartition(slots)
    return responses


def usable(responses: DataFrame, source: str) -> DataFrame:
    """Responses of one source whose fetch succeeded (status present and below 400)."""
    return responses.where((F.col("source") == source) & ~failed())


# ---------------------------------------------------------------- exchange rates

def decode_fx(spark: SparkSession, responses: DataFrame, is_spread: bool = False) -> DataFrame:
    """Parse rate payload bodies (``is_spread``: they are dealt over the cluster already).

    Adds ``v`` (the body as VARIANT, NULL when malformed), ``parsed`` (the body
    is one complete JSON object), ``rates_v`` (the rates value) and ``rates``
    (the rates object as a map; a key repeated in the object keeps its last value).
    """
    with J.last_key_wins(spark):
        df = responses if is_spread else spread(responses)
        df = df.withColumn("v", J.parse(F.col("body")))
        df = df.withColumn("parsed", J.is_object(F.col("v")))
        df = df.withColumn("rates_v", F.when(F.col("parsed"), J.get(F.col("v"), "$.rates")))
        df = df.withColumn(
            "rates",
            F.when(J.is_object(F.col("rates_v")),
                   J.get(F.col("rates_v"), "$", "map<string,variant>")),
        )
        return df


def fx_payload_fields(decoded: DataFrame) -> DataFrame:
    """Classify decoded rate payloads: result text, error flag, base code, update time, rate count."""
    v = F.col("v")
    result = F.when(F.col("parsed"), J.text(J.get(v, "$.result")))
    return decoded.select(
        "response_id",
        "request_key",
        "parsed",
        result.alias("result"),
        ~(F.col("parsed") & F.coalesce(result == "success", F.lit(False))).alias("is_error"),
        F.when(F.col("parsed"), J.text(J.get(v, "$.base_code"))).alias("base_code"),
        F.when(F.col("parsed"), J.text(J.get(v, "$.time_last_update_utc"))).alias("time_last_update_utc"),
        F.when(F.col("rates").isNotNull(), F.size("rates")).cast("int").alias("rate_count"),
    )


def fx_violations(decoded: DataFrame | None = None) -> Column:
    """The broken shape rules of a decoded rate payload, in rule order.

    ``malformed`` alone when the body is not one JSON object; otherwise any of
    base_code_missing, rates_missing, result_not_success, rates_not_object,
    too_few_rates (1 to 9 distinct keys) and non_numeric_rate (reported once;
    strings and nulls are not numbers, booleans pass).
    """
    v, r, rates = F.col("v"), F.col("rates_v"), F.col("rates")
    base = J.get(v, "$.base_code")
    base_missing = base.isNull() | F.is_variant_null(base) | (F.coalesce(J.text(base), F.lit("")) == "")
    r_type = J.json_type(r)
    empty_value = (
        (J.is_object(r) & (F.size(rates) == 0))
        | (J.is_array(r) & (F.size(J.get(r, "$", "array<variant>")) == 0))
        | ((r_type == "STRING") & (J.text(r) == ""))
    )
    rates_missing = r.isNull() | F.is_variant_null(r) | F.coalesce(empty_value, F.lit(False))
    not_success = F.coalesce(J.text(J.get(v, "$.result")) != "success", F.lit(True))
    not_object = ~rates_missing & ~J.is_object(r)
    n = F.size(rates)
    too_few = J.is_object(r) & (n >= 1) & (n <= 9)
    non_numeric = J.is_object(r) & F.exists(
        F.map_values(rates), lambda x: ~J.scalar_kind(x).isin("number", "boolean"))
    rules = F.array_compact(F.array(
        F.when(base_missing, F.lit("base_code_missing")),
        F.when(rates_missing, F.lit("rates_missing")),
        F.when(not_success, F.lit("result_not_success")),
        F.when(not_object, F.lit("rates_not_object")),
        F.when(too_few, F.lit("too_few_rates")),
        F.when(F.coalesce(non_numeric, F.lit(False)), F.lit("non_numeric_rate")),
    ))
    return F.when(F.col("parsed"), rules).otherwise(F.array(F.lit("malformed")))


def validate_fx(decoded: DataFrame) -> DataFrame:
    """One row per decoded rate payload: response_id, valid, violations."""
    return (decoded.withColumn("violations", fx_violations(decoded))
            .select("response_id", (F.size("violations") == 0).alias("valid"), "violations"))


def explode_rates(decoded: DataFrame, as_of: datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of each payload's rates object.

    The base is the *requested* currency (``request_key``), never the payload's
    ``base_code``. ``rate_wide`` is the value as written rounded half-up to 8
    places (true is 1, false 0, anything else NULL) and ``rate_magnitude`` its
    absolute size as a double for range checks. The timestamp is the provider's
    update time, ``as_of`` when that key is absent and NULL when it is null. ``keep``
    names columns of the response to carry along.
    """
    t = J.get(F.col("v"), "$.time_last_update_utc")
    ts = (F.when(t.isNull(), ts_literal(as_of))
          .when(F.is_variant_null(t), F.lit(None).cast("timestamp"))
          .otherwise(provider_time(J.text(t))))
    # variant_explode walks the VARIANT object directly (no map is built); a NULL
    # input, used for anything that is not an object, yields no rows
    obj = F.when(J.is_object(F.col("rates_v")), F.col("rates_v"))
    payloads = decoded.select("response_id", *keep, F.col("request_key").alias("base_currency"),
                              ts.alias("extraction_timestamp"), obj.alias("_obj"))
    entries = payloads.lateralJoin(
        decoded.sparkSession.tvf.variant_explode(F.col("_obj").outer())).select(
        "response_id", *keep, "base_currency", "extraction_timestamp",
        F.col("key").alias("target_currency"), "value")
    entries = entries.withColumn("kind", J.scalar_kind(F.col("value")))
    value, number, is_bool = F.col("value"), F.col("kind") == "number", F.col("kind") == "boolean"
    boolean = J.get(value, "$", "boolean")
    wide = F.when(is_bool, F.when(boolean, F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,8)")) \
        .otherwise(J.exact_number(value, 8, number))
    magnitude = F.when(is_bool, F.when(boolean, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise(F.abs(J.approx_number(value, number)))
    return entries.select("response_id", *keep, "base_currency", "target_currency",
                          wide.alias("rate_wide"), magnitude.alias("rate_magnitude"),
                          "extraction_timestamp")


# ---------------------------------------------------------------- indicator pages

def decode_pages(spark: SparkSession, responses: DataFrame, is_spread: bool = False) -> DataFrame:
    """Parse indicator or catalogue pages shaped ``[metadata, records]`` (``is_spread`` as in :func:`decode_fx`).

    Adds ``v`` (the body), ``meta`` (first element when the body is an array) and
    ``records`` (the second element as an array of VARIANT, NULL unless it is an array).
    """
    with J.last_key_wins(spark):
        df = responses if is_spread else spread(responses)
        df = df.withColumn("v", J.parse(F.col("body")))
        is_arr = J.is_array(F.col("v"))
        second = J.get(F.col("v"), "$[1]")
        df = df.withColumn("meta", F.when(is_arr, J.get(F.col("v"), "$[0]")))
        df = df.withColumn("records", F.when(is_arr & J.is_array(second),
                                             J.get(F.col("v"), "$[1]", "array<variant>")))
        return df


def flatten_records(pages: DataFrame) -> DataFrame:
    """One observation row per element of each page's record array.

    Absent strings become ''; the indicator code is the requested one; year is
    the date as a whole integer (NULL when empty or e.g. '2023Q1'); ``value_wide``
    is the number as written rounded half-up to 4 places (NULL when null or absent).
    """
    rows = pages.select(
        "response_id", "batch_id", "request_key",
        F.posexplode("records").alias("record_index", "rec"))
    rec = F.col("rec")
    value = J.get(rec, "$.value")
    return rows.select(
        "response_id",
        "batch_id",
        F.col("record_index").cast("int").alias("record_index"),
        J.text_or_empty(J.get(rec, "$.countryiso3code")).alias("country_code"),
        J.text_or_empty(J.get(rec, "$.country.value")).alias("country_name"),
        F.col("request_key").alias("indicator_code"),
        J.text_or_empty(J.get(rec, "$.indicator.value")).alias("indicator_name"),
        J.text(J.get(rec, "$.date")).try_cast("int").alias("year"),
        J.exact_number(value, 4).alias("value_wide"),
        F.abs(J.approx_number(value)).alias("value_magnitude"),
    )


def landed_pages(pages: DataFrame) -> DataFrame:
    """Pages that landed, with the number of pages their metadata announces (1 where missing).

    A landed page has a good status and a body that is an array with an object first.
    """
    return pages.where(~failed() & J.is_object(F.col("meta"))).select(
        "batch_id", "request_key", "page",
        F.coalesce(J.get(F.col("meta"), "$.pages", "int"), F.lit(1)).alias("pages"))


def pending_pages(landed: DataFrame) -> DataFrame:
    """Pages announced by the metadata of landed ones that have not landed themselves.

    Per (batch_id, request_key) with a landed page, the largest announced count
    holds; page numbers from 1 to it without a landed page are listed. The count comes
    from the provider, so it is expanded in blocks: however large it is, no task holds
    more than ``PAGE_BLOCK`` numbers, or blocks, at once.
    """
    largest = (landed.groupBy("batch_id", "request_key").agg(F.max("pages").alias("pages"))
               .where(F.col("pages") >= 1))
    blocks = largest.select("*", F.explode(F.sequence(F.lit(1), F.col("pages"), F.lit(PAGE_BLOCK))).alias("first"))
    last = F.least(F.col("pages"), (F.col("first").cast("bigint") + PAGE_BLOCK - 1)).cast("int")
    announced = blocks.select("batch_id", "request_key", F.explode(F.sequence("first", last)).alias("page"))
    return announced.join(landed.select("batch_id", "request_key", "page"),
                          ["batch_id", "request_key", "page"], "left_anti")


def catalog_codes(pages: DataFrame) -> DataFrame:
    """Distinct country codes offered by catalogue pages: the first three characters of each id."""
    entries = pages.select(F.explode("records").alias("e"))
    ident = J.get(F.col("e"), "$.id")
    code = F.when(ident.isNull(), F.lit("")).otherwise(F.substring(J.text(ident), 1, 3))
    return (entries.where(J.is_object(F.col("e")))
            .select(code.alias("country_code"))
            .where(F.col("country_code").isNotNull())
            .distinct())


# ---------------------------------------------------------------- users

def flatten_users(spark: SparkSession, responses: DataFrame, is_spread: bool = False) -> DataFrame:
    """One row per object element of each user-directory array.

    ``user_id`` is the id only when it is an integer; contact fields are kept as
    written (NULL when absent or null); ``raw_json`` is the element as JSON text.
    """
    with J.last_key_wins(spark):
        parsed = (responses if is_spread else spread(responses)).withColumn("v", J.parse(F.col("body")))
        arrays = parsed.where(J.is_array(F.col("v"))).select(
            "response_id",
            F.posexplode(J.get(F.col("v"), "$", "array<variant>")).alias("element_index", "e"))
    e = F.col("e")
    ident = J.get(e, "$.id")
    return arrays.where(J.is_object(e)).select(
        "response_id",
        F.col("element_index").cast("int").alias("element_index"),
        F.when(J.is_integer(ident), J.get(ident, "$", "bigint")).alias("user_id"),
        J.text(J.get(e, "$.username")).alias("username"),
        J.text(J.get(e, "$.email")).alias("email"),
        J.text(J.get(e, "$.phone")).alias("phone"),
        J.text(J.get(e, "$.company.name")).alias("company_name"),
        F.to_json(e).alias("raw_json"),
    )

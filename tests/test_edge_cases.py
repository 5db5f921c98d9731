"""Operators on small invented rows, including the boundary and odd cases.

All payloads, runs and statistics here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import  latest, metrics, pivot, reports, upsert, validate
from tessera.operators.filters import checks_by_status, lookback_filter
from tessera.sinks.tables import current_version, publish
from tessera.sources import payloads as P
from tessera.sources.tables import Warehouse

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 1, tzinfo=UTC)


def responses(spark, bodies, source="exchange_rates", key="USD"):
    rows = [(i, 1, source, key, 1, 200, b, AS_OF) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def rates_body(n, **extra):
    body = {"result": "success", "base_code": "USD", "rates": {f"C{i:02d}": 1.5 for i in range(n)}}
    body.update(extra)
    return json.dumps(body)


def verdicts(spark, bodies):
    decoded = P.decode_fx(spark, responses(spark, bodies))
    return {r.response_id: list(r.violations) for r in P.validate_fx(decoded).collect()}


def broken(**changes):
    """A valid payload of twelve made-up currencies with some fields changed; None leaves a field out."""
    body = {"result": "success", "base_code": "USD", "rates": {f"Q{i:02d}": 0.25 * i + 2 for i in range(12)}} | changes
    return json.dumps({name: value for name, value in body.items() if value is not None})


@pytest.mark.parametrize("rule, body", [
    (None, broken()),
    ("base_code_missing", broken(base_code=None)),
    ("base_code_missing", broken(base_code="")),
    ("result_not_success", broken(result="failure")),
    ("rates_missing", broken(rates=None)),
    ("rates_missing", broken(rates={})),
    ("rates_not_object", broken(rates=["Q00", "Q01"])),
    ("too_few_rates", rates_body(9)),
    (None, rates_body(10)),
    ("non_numeric_rate", broken(rates={f"Q{i:02d}": "two" if i == 7 else 2 for i in range(12)})),
    ("non_numeric_rate", broken(rates={f"Q{i:02d}": None if i == 7 else 2 for i in range(12)})),
    (None, broken(rates={f"Q{i:02d}": True if i == 7 else 2 for i in range(12)})),
    ("malformed", broken()[:-9]),
    ("malformed", None),
])
def test_each_rate_payload_rule(spark, rule, body):
    assert verdicts(spark, [body])[0] == ([rule] if rule else [])


def test_last_repeated_key_of_a_payload_wins(spark):
    assert verdicts(spark, [broken()[:-1] + ', "result": "failure"}'])[0] == ["result_not_success"]


def test_explode_uses_requested_base_and_as_of(spark):
    body = json.dumps({"result": "success", "base_code": "EUR",
                       "rates": {"AAA": 1.123456785, "BBB": True, "CCC": "x", "AAA ": 2}})
    decoded = P.decode_fx(spark, responses(spark, [body], key="USD"))
    rows = {r.target_currency: r for r in P.explode_rates(decoded, AS_OF).collect()}
    assert set(rows) == {"AAA", "BBB", "CCC", "AAA "}
    assert rows["AAA"].base_currency == "USD"
    assert rows["AAA"].rate_wide == Decimal("1.12345679")
    assert rows["BBB"].rate_wide == 1 and rows["CCC"].rate_wide is None
    assert rows["AAA"].extraction_timestamp.replace(tzinfo=UTC) == AS_OF


def test_provider_time_and_null_time(spark):
    with_time = rates_body(10, time_last_update_utc="Mon, 01 Dec 2025 00:02:31 +0000")
    null_time = rates_body(10, time_last_update_utc=None)
    decoded = P.decode_fx(spark, responses(spark, [with_time, null_time]))
    got = {r.response_id: r.extraction_timestamp for r in P.explode_rates(decoded, AS_OF).collect()}
    assert got[0].replace(tzinfo=UTC) == dt.datetime(2025, 12, 1, 0, 2, 31, tzinfo=UTC)
    assert got[1] is None


def test_indicator_pages_shapes(spark):
    bodies = ['[{"pages":0},null]', '[{"message":[]}]',
              json.dumps([{"pages": 1}, [{"countryiso3code": "EGY", "date": "2023Q1", "value": None,
                                          "country": {"value": "Egypt"}},
                                         {"date": "2023", "value": 7.5e9}]])]
    pages = P.decode_pages(spark, responses(spark, bodies, source="worldbank_indicators", key="NY.GDP.MKTP.CD"))
    rows = sorted(P.flatten_records(pages).collect(), key=lambda r: r.record_index)
    assert len(rows) == 2
    assert (rows[0].country_code, rows[0].country_name, rows[0].year, rows[0].value_wide) == ("EGY", "Egypt", None, None)
    assert (rows[1].country_code, rows[1].year, rows[1].value_wide) == ("", 2023, Decimal("7500000000.0000"))


def test_latest_per_day_boundaries(spark):
    t = lambda *a: dt.datetime(*a, tzinfo=UTC)
    rows = [(1, "USD", "EUR", Decimal("1"), t(2026, 2, 28, 9), "s", None),
            (2, "USD", "EUR", Decimal("2"), t(2026, 2, 28, 23, 59, 59), "s", None),
            (3, "USD", "EUR", Decimal("3"), t(2026, 3, 1), "s", None),
            (4, "USD", "eur", Decimal("4"), t(2026, 2, 27), "s", None),     # exactly at the boundary
            (5, "USD", "EUR", Decimal("5"), None, "s", None)]
    staging = spark.createDataFrame(rows, schemas.FX_STAGING)
    got = sorted((r.effective_date.isoformat(), r.rate) for r in latest.latest_quotes_per_day(staging, AS_OF).collect())
    assert got == [("2026-02-28", Decimal("2")), ("2026-03-01", Decimal("3"))]
    assert lookback_filter(staging, "extraction_timestamp", AS_OF, dt.timedelta(days=2)).count() == 3


def test_pivot_keeps_maximum_and_rounds(spark):
    rows = [(1, "EGY", "A", "NY.GDP.MKTP.CD", "", 2023, Decimal("200"), AS_OF, None),
            (2, "EGY", "B", "NY.GDP.MKTP.CD", "", 2023, Decimal("100"), AS_OF, None),
            (3, "EGY", None, "SP.POP.TOTL", "", 2023, Decimal("10.5"), AS_OF, None),
            (4, "EGY", "Z", "XX.OTHER", "", 2023, Decimal("1"), AS_OF, None)]
    r = pivot.indicator_pivot(spark.createDataFrame(rows, schemas.INDICATOR_STAGING)).first()
    assert (r.country_name, r.gdp_usd, r.population_total) == ("B", Decimal("200.00"), 11)


def test_indicator_upsert_keeps_name_and_nulls(spark):
    target = spark.createDataFrame([("EGY", 2023, "A", Decimal("5"), None, None, None, AS_OF)],
                                   "country_code string, year int, country_name string, gdp_usd decimal(20,2), "
                                   "population_total bigint, inflation_rate decimal(10,4), "
                                   "unemployment_rate decimal(10,4), loaded_at timestamp")
    source = target.select("country_code", "year", F.lit("B").alias("country_name"),
                           F.lit(None).cast("decimal(20,2)").alias("gdp_usd"), "population_total",
                           "inflation_rate", "unemployment_rate")
    r = upsert.indicator_upsert(target, source, AS_OF).first()
    assert (r.country_name, r.gdp_usd, r._action) == ("A", None, "update")


def test_duplicate_source_keys_rejected(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(upsert.DuplicateKeyError):
        upsert.assert_unique(df, ["k"])


def test_insert_ignore_twice_changes_nothing(spark):
    target = spark.createDataFrame([], "metric_name string, metric_value decimal(20,4)")
    source = spark.createDataFrame([("m1", Decimal("1")), ("m2", None)], "metric_name string, metric_value decimal(20,4)")
    once = upsert.insert_ignore(target, source, "metric_name", {}, ["metric_name", "metric_value"]).drop("_action")
    twice = upsert.insert_ignore(once, source, "metric_name", {}, ["metric_name", "metric_value"])
    assert twice.count() == 2 and twice.where("_action = 'insert'").count() == 0


def test_gdp_per_capita_zero_and_null(spark):
    df = spark.createDataFrame([("EGY", 2023, Decimal("250.00"), 8),
                                ("SAU", 2023, Decimal("1.00"), 0), ("ARE", 2023, Decimal("1.00"), None)],
                               "country_code string, year int, gdp_usd decimal(20,2), population_total bigint")
    got = {r.metric_name: r.metric_value for r in metrics.gdp_per_capita(df).collect()}
    assert got == {"gdp_per_capita_EGY_2023": Decimal("31.2500"), "gdp_per_capita_SAU_2023": None}


def test_batch_verdict_counts_null_code_once(spark):
    df = spark.createDataFrame([("EGY", "A", 2023), ("EGY", None, 2023)],
                               "country_code string, indicator_code string, year int")
    r = validate.batch_verdict(df, validate.indicator_record_rules()).first()
    assert (r.record_count, r.violation_count, r.distinct_indicators, r.valid) == (2, 1, 2, False)
    empty = validate.batch_verdict(df.limit(0), validate.indicator_record_rules()).first()
    assert (empty.record_count, empty.valid) == (0, False)


def test_required_fields_empty_string_passes(spark):
    df = spark.createDataFrame([(1, ""), (2, None)], "id bigint, country_code string")
    got = sorted(tuple(r) for r in validate.required_fields(df, "id", ["country_code", "region"]).collect())
    assert got == [(1, "region"), (2, "country_code"), (2, "region")]


def test_freshness_boundary(spark):
    df = spark.createDataFrame([("USD", AS_OF - dt.timedelta(hours=48)), ("EUR", None)],
                               "base_currency string, extraction_timestamp timestamp")
    got = {r.base_currency: r.fresh for r in validate.freshness(
        df, "base_currency", "extraction_timestamp", AS_OF, dt.timedelta(hours=48)).collect()}
    assert got == {"USD": True, "EUR": False}


def test_job_summary_nine_of_ten_is_not_healthy(spark):
    runs = spark.createDataFrame([(i, "j", None, "success" if i < 9 else "failed", AS_OF, None, Decimal("1.00"), AS_OF)
                                  for i in range(10)], schemas.PIPELINE_RUNS)
    sched = spark.createDataFrame([("j", "@daily", None, False)], schemas.DAG_SCHEDULES)
    r = reports.job_summary(runs, sched).first()
    assert (r.success_pct, r.healthy, r.schedule) == (90.0, False, "@daily")


def test_checks_by_status_selection(spark):
    df = spark.createDataFrame([("WARN",), ("warn",), ("PASS",)], "status string")
    assert checks_by_status(df, ["WARN"]).count() == 1
    assert checks_by_status(df, []).count() == 0
    assert checks_by_status(df, None).count() == 3


def test_unkeyed_metrics_append_every_run(spark):
    """Without a key on the metric name every refresh appends its metrics again."""
    import tempfile

    from tessera.plans import refresh
    from tessera.sources.tables import Warehouse

    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    spark.createDataFrame([(1, "EGY", "Egypt", 2023, Decimal("10.00"), 5, None, None, AS_OF)],
                          schemas.COUNTRY_INDICATORS).write.parquet(f"{root}/country_indicators.parquet")
    spark.createDataFrame([], schemas.DERIVED_METRICS).write.parquet(f"{root}/derived_metrics.parquet")
    wh = Warehouse(spark, root, f"{root}/out")
    first = refresh.refresh_metrics(wh, AS_OF, keyed=False)
    second = refresh.refresh_metrics(wh, AS_OF, keyed=False)
    assert (first["rows_after"], second["rows_after"]) == (1, 2)
    keyed = refresh.refresh_metrics(wh, AS_OF, keyed=True)
    assert (keyed["rows_inserted"], keyed["rows_after"]) == (0, 2)


def test_ingested_quotes_reach_the_refresh(spark):
    """Quotes staged by the ingest are read by the refresh of the same warehouse."""
    import tempfile

    from tessera.plans import ingest, refresh
    from tessera.sources.tables import Warehouse

    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    body = json.dumps({"result": "success", "base_code": "USD", "time_last_update_utc": "Sat, 28 Feb 2026 12:02:31 +0000",
                       "rates": {f"C{i:02d}": 1 + i for i in range(12)}})   # made-up payload
    responses(spark, [body]).write.parquet(f"{root}/api_responses.parquet")
    spark.createDataFrame([], schemas.FX_STAGING).write.parquet(f"{root}/fx_staging.parquet")
    spark.createDataFrame([], schemas.INDICATOR_STAGING).write.parquet(f"{root}/indicator_staging.parquet")
    spark.createDataFrame([], schemas.FX_DAILY).write.parquet(f"{root}/fx_daily.parquet")
    wh = Warehouse(spark, root, f"{root}/out")
    assert ingest.ingest_rates(spark, wh, AS_OF).count() == 12
    result = refresh.refresh_rates(wh, AS_OF)
    assert (result["rows_inserted"], result["rows_after"]) == (12, 12)
    daily = wh.read("fx_daily")
    assert {r.effective_date.isoformat() for r in daily.collect()} == {"2026-02-28"}


def test_pending_page_between_landed_pages(spark):
    meta = json.dumps([{"page": 1, "pages": 3}, []])
    rows = [(1, 7, "worldbank_indicators", "SP.POP.TOTL", 1, 200, meta, AS_OF),
            (2, 7, "worldbank_indicators", "SP.POP.TOTL", 3, 200, meta, AS_OF),
            (3, 7, "worldbank_indicators", "SP.POP.TOTL", 2, 503, None, AS_OF),    # failed fetch of page 2
            (4, 8, "worldbank_indicators", "SP.POP.TOTL", 1, 200, '[{"pages": 0}, null]', AS_OF)]
    pages = P.decode_pages(spark, spark.createDataFrame(rows, schemas.API_RESPONSES))
    assert [tuple(r) for r in P.pending_pages(P.landed_pages(pages)).collect()] == [(7, "SP.POP.TOTL", 2)]


def test_implausible_page_count_is_expanded_in_blocks(spark):
    landed = spark.createDataFrame([(7, "X", 2, 20_000_000), (7, "X", 50_001, 1), (8, "X", 1, 50_000), (9, "X", 1, 1)],
                                   "batch_id bigint, request_key string, page int, pages int")
    found = P.pending_pages(landed).groupBy("batch_id").agg(F.count("page"), F.min("page"), F.max("page"), F.sum("page"))
    total = 20_000_000 * 20_000_001 // 2 - 2 - 50_001
    assert {tuple(row) for row in found.collect()} == {
        (7, 19_999_998, 1, 20_000_000, total), (8, 49_999, 2, 50_000, 50_000 * 50_001 // 2 - 1)}


def test_staging_gate_is_strict(spark):
    df = spark.createDataFrame([(AS_OF - dt.timedelta(hours=48),), (AS_OF + dt.timedelta(days=1),), (None,)],
                               "extraction_timestamp timestamp")
    got = validate.recent_row_count(df, "extraction_timestamp", AS_OF, dt.timedelta(hours=48)).first()
    assert got.recent_rows == 1


def test_publishing_again_never_writes_over_the_live_version(spark, tmp_path):
    folder = f"{tmp_path}/fx_daily"
    first = publish(spark.range(3), folder, version="asof-1")
    second = publish(spark.read.parquet(first).where("id > 0"), folder, version="asof-1")
    assert first != second and spark.read.parquet(first).count() == 3
    assert current_version(spark, folder) == second and spark.read.parquet(second).count() == 2


def test_readers_of_a_root_see_versions_published_there(spark, tmp_path):
    rows = spark.createDataFrame([], schemas.TABLES["fx_daily"])
    rows.write.parquet(f"{tmp_path}/fx_daily.parquet")
    one = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields])
    writer = Warehouse(spark, str(tmp_path), str(tmp_path))
    writer.commit({"fx_daily": writer.write("fx_daily", one)}, {"fx_daily": writer.paths("fx_daily")})
    assert Warehouse(spark, str(tmp_path)).read("fx_daily").count() == 1

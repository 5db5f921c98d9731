"""Ingests and refreshes that run again, on later days or after a stop. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tessera import schemas
from tessera.jobs import refresh
from tessera.plans import ingest
from tessera.plans import refresh as plans_refresh
from tessera.sources.tables import ChangedTableError, Warehouse

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
NEXT = DAY + dt.timedelta(days=1)


def rates(ident: int, n: int = 12):
    body = {"result": "success", "base_code": "USD", "rates": {f"C{k:02d}": k + 0.5 for k in range(n)}}
    return (ident, ident, "exchange_rates", "USD", 1, 200, json.dumps(body), DAY)


def page(ident: int, number: int, pages: int = 3):
    record = {"countryiso3code": "EGY", "country": {"value": "Egypt"}, "indicator": {"value": "People"},
              "date": "2021", "value": number}
    return (ident, 7, "worldbank_indicators", "SP.POP.TOTL", number, 200, json.dumps([{"pages": pages}, [record]]), DAY)


def users(ident: int):
    return (ident, ident, "users", "all", 1, 200, json.dumps([{"id": ident, "username": "u"}]), DAY)


@pytest.fixture
def land(spark, tmp_path):
    def add(*rows):
        spark.createDataFrame(list(rows), schemas.API_RESPONSES).write.mode("append").parquet(
            f"{tmp_path}/api_responses.parquet")
        return Warehouse(spark, str(tmp_path), f"{tmp_path}/out")
    return add


@pytest.mark.parametrize("run, make, table, log, each", [
    (ingest.ingest_rates, rates, "fx_staging", "fx_ingest_log", 12),
    (ingest.ingest_indicators, lambda k: page(k, k), "indicator_staging", "indicator_ingest_log", 1),
    (ingest.ingest_users, users, "users_staging", "users_ingest_log", 1)])
def test_a_stopped_ingest_changes_nothing_and_the_next_one_takes_its_responses(
        spark, land, monkeypatch, run, make, table, log, each):
    write = Warehouse.write

    def stop_at_log(self, name, *args):
        if name == log:
            raise RuntimeError("stopped")
        return write(self, name, *args)

    wh = land(make(1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "write", stop_at_log)
        run(spark, wh, DAY)
    assert not wh.exists(table)
    land(make(2))
    assert {r.response_id for r in run(spark, wh, NEXT).collect()} == {1, 2}
    land(make(3))
    assert {r.response_id for r in run(spark, wh, NEXT).collect()} == {3}
    staged = wh.read(table)
    assert staged.count() == staged.select("id").distinct().count() == 3 * each


def test_pending_pages_count_those_landed_on_earlier_days(spark, land):
    wh = land(page(1, 1))
    ingest.ingest_indicators(spark, wh, DAY)
    assert sorted(r.page for r in wh.read("pending_pages").collect()) == [2, 3]
    land(page(2, 2))
    ingest.ingest_indicators(spark, wh, NEXT)
    assert [r.page for r in wh.read("pending_pages").collect()] == [3]


def test_first_ingest_without_accepted_rows_and_snapshot_of_all_staging(spark, land):
    wh = land(rates(1, 3))
    assert ingest.ingest_rates(spark, wh, DAY).count() == 0
    land(rates(2))
    ingest.ingest_rates(spark, wh, NEXT)
    stats = wh.read("table_stats")
    assert sorted(r.row_count for r in stats.where("table_name = 'fx_staging'").collect()) == [0, 12]
    assert stats.count() == stats.select("id").distinct().count() == 2


def test_unreadable_table_is_left_out_of_the_snapshot(spark, land, tmp_path):
    wh = land(rates(1))
    (tmp_path / "fx_daily.parquet").write_text("not a table")
    rows = ingest.snapshot_tables(spark, [("staging", "api_responses"), ("production", "fx_daily")], wh, DAY)
    assert [(r.table_name, r.row_count) for r in rows.collect()] == [("api_responses", 1)]


def test_second_refresh_inserts_nothing_and_reads_only_its_tables(spark, tmp_path):
    root = str(tmp_path)
    found = [(1, "EGY", "Egypt", 2021, 100, 10, None, None, DAY)]
    spark.createDataFrame([], schemas.DERIVED_METRICS).write.parquet(f"{root}/derived_metrics.parquet")
    spark.createDataFrame(found, "id long, country_code string, country_name string, year int, gdp long, people long, "
                          "a string, b string, loaded_at timestamp").selectExpr(
        "id", "country_code", "country_name", "year", "cast(gdp as decimal(20,2)) gdp_usd", "people population_total",
        "cast(a as decimal(10,4)) inflation_rate", "cast(b as decimal(10,4)) unemployment_rate", "loaded_at",
    ).write.parquet(f"{root}/country_indicators.parquet")
    run = lambda: refresh.warehouse_refresh(spark, root, DAY, out=f"{root}/out", steps=["derived_metrics"]).first()
    assert tuple(run()) == ("derived_metrics", 1, 0, 1)
    assert tuple(run()) == ("derived_metrics", 0, 0, 1)


def test_stored_records_keep_their_ids(spark, tmp_path):
    root = str(tmp_path)
    quotes = [(1, "USD", "EUR", 2.0, DAY), (2, "USD", "JPY", 3.0, DAY)]
    spark.createDataFrame(quotes, "id long, base_currency string, target_currency string, r double, "
                          "extraction_timestamp timestamp").selectExpr(
        "*", "cast(r as decimal(20,8)) rate").drop("r").write.parquet(f"{root}/fx_staging.parquet")
    stored = [(70, "USD", "EUR", Decimal(1), DAY.date(), DAY), (90, "EUR", "USD", Decimal(1), DAY.date(), DAY)]
    spark.createDataFrame(stored, schemas.FX_DAILY).write.parquet(f"{root}/fx_daily.parquet")
    wh = Warehouse(spark, root, root)
    for _ in range(2):
        plans_refresh.refresh_rates(wh, DAY + dt.timedelta(hours=1))
        ids = {(r.base_currency, r.target_currency): r.id for r in wh.read("fx_daily").collect()}
        assert len(ids) == 3 and ids["USD", "EUR"] == 70 and ids["EUR", "USD"] == 90 and ids["USD", "JPY"] > 90


def test_a_second_replacement_of_what_was_read_is_refused(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), str(tmp_path))
    wh.commit({"numbers": wh.write("numbers", spark.range(3))})
    read = wh.paths("numbers")
    wh.commit({"numbers": wh.write("numbers", spark.range(2))})            # an append meanwhile
    wh.commit({"numbers": wh.write("numbers", spark.range(1))}, {"numbers": read})
    assert wh.read("numbers").count() == 3
    with pytest.raises(ChangedTableError):
        wh.commit({"numbers": wh.write("numbers", spark.range(1))}, {"numbers": read})

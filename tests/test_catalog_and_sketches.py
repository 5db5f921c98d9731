"""Stored sizes, snapshots, appends and the approximate aggregates within their stated error."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
from tessera import schemas
from tessera.jobs import catalog, rates, reports


def test_sizes_equal_file_system(spark, sf001):
    got = {r.table_name: r.size_bytes for r in catalog.size_bytes(spark, sf001).collect()}
    want = {t: os.path.getsize(os.path.join(sf001, f"{t}.parquet")) for t in schemas.WAREHOUSE_LAYERS}
    assert got == want


def test_size_report_is_consistent(spark, sf001):
    rows = catalog.size_report(spark, sf001).collect()
    total = sum(r.size_bytes for r in rows)
    assert all(r.total_bytes == total for r in rows)
    ranked = sorted(rows, key=lambda r: r.size_rank)
    assert [r.size_rank for r in ranked] == list(range(1, len(rows) + 1))
    assert all(a.size_bytes >= b.size_bytes for a, b in zip(ranked, ranked[1:]))
    layers = {f"{layer}.{t}" for t, layer in schemas.WAREHOUSE_LAYERS.items()}
    assert {r.full_name for r in rows} == layers


def test_snapshots(spark, sf001):
    snap = {r.table_name: r for r in catalog.catalog_snapshot(spark, sf001).collect()}
    assert set(snap) == set(schemas.WAREHOUSE_LAYERS)
    for t, r in snap.items():
        assert r.schema_name == schemas.WAREHOUSE_LAYERS[t]
        assert r.row_count == len(pd.read_parquet(os.path.join(sf001, f"{t}.parquet"), columns=[]))
        assert r.table_size_bytes == os.path.getsize(os.path.join(sf001, f"{t}.parquet"))
    listed = {r.table_name for r in catalog.stats_snapshot(spark, sf001).collect()}
    assert listed == {"fx_staging", "indicator_staging", "fx_daily"}


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    runs = pd.read_parquet(os.path.join(sf001, "pipeline_runs.parquet"))
    runs = runs[runs.duration_seconds.notna()]
    by_job = {j: sorted(g.duration_seconds) for j, g in runs.groupby("dag_id")}
    for r in reports.run_duration_quantiles(spark, sf001).collect():
        values = by_job[r.dag_id]
        n = len(values)
        assert r.runs == n
        slack = max(1, int(0.01 * n))
        for p, got in ((0.5, r.p50), (0.95, r.p95)):
            target = p * n
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, "reported value must be an actual duration"
            assert min(abs(i - target) for i in ranks) <= slack + 1


def test_distinct_targets_within_bounds(spark, sf001):
    staging = pd.read_parquet(os.path.join(sf001, "fx_staging.parquet"))
    staging = staging[staging.extraction_timestamp.notna()]
    exact = defaultdict(set)
    for b, ts, t in zip(staging.base_currency, staging.extraction_timestamp, staging.target_currency):
        exact[(b, pd.Timestamp(ts).tz_convert("UTC").date())].add(t)
    got = {(r.base_currency, r.quote_date): r.distinct_targets for r in rates.distinct_targets(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_parameterised_query(spark, sf001):
    import datetime as dt

    got = catalog.query_tables(spark, sf001, args={"base": "EUR", "since": dt.date(2026, 2, 20)})
    daily = pd.read_parquet(os.path.join(sf001, "fx_daily.parquet"))
    want = daily[(daily.base_currency == "EUR") & (daily.effective_date >= dt.date(2026, 2, 20))]
    assert got.count() == len(want)

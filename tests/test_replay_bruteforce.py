"""The one-pass replays against a literal day-by-day (and week-by-week) loop in pandas."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tessera.jobs import indicators, rates

UTC = dt.timezone.utc


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_rate_replay(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    staging = table(folder, "fx_staging")
    staging = staging[staging.extraction_timestamp.notna()].copy()
    staging["ts"] = pd.to_datetime(staging.extraction_timestamp, utc=True)
    staging["day"] = staging.ts.dt.date
    current = {(r.base_currency, r.target_currency, r.effective_date): (r.rate, pd.Timestamp(r.loaded_at))
               for r in table(folder, "fx_daily").itertuples()}
    day = dt.date(2025, 12, 2)
    while day <= dt.date(2026, 3, 1):
        as_of = pd.Timestamp(dt.datetime(day.year, day.month, day.day, tzinfo=UTC))
        seen = staging[(staging.ts < as_of) & (staging.ts > as_of - pd.Timedelta(days=2))]
        seen = seen.sort_values(["ts", "id", "rate"], ascending=False)
        for r in seen.drop_duplicates(["base_currency", "target_currency", "day"]).itertuples():
            current[(r.base_currency, r.target_currency, r.day)] = (r.rate, as_of)
        day += dt.timedelta(days=1)
    def stamp(t):
        return None if pd.isna(t) else t.to_pydatetime().astimezone(UTC)
    expected = sorted(((k[0], k[1], k[2], Decimal(v[0]), stamp(v[1])) for k, v in current.items()), key=repr)
    def utc(t):
        return None if t is None else (t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC))
    got = sorted(((r.base_currency, r.target_currency, r.effective_date, r.rate, utc(r.loaded_at))
                  for r in rates.replay_daily_rates(spark, folder).collect()), key=repr)
    assert got == expected


def half_up(x, places):
    return None if x is None or pd.isna(x) else Decimal(x).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weekly_indicator_replay(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    staging = table(folder, "indicator_staging")
    staging = staging[staging.extraction_timestamp.notna()].copy()
    staging["ts"] = pd.to_datetime(staging.extraction_timestamp, utc=True)
    codes = {"NY.GDP.MKTP.CD": "gdp", "SP.POP.TOTL": "pop", "FP.CPI.TOTL.ZG": "inf", "SL.UEM.TOTL.ZS": "unemp"}
    current = {}
    for r in table(folder, "country_indicators").itertuples():
        current[(r.country_code, r.year)] = {
            "name": r.country_name, "gdp": r.gdp_usd, "pop": r.population_total, "inf": r.inflation_rate,
            "unemp": r.unemployment_rate, "loaded": pd.Timestamp(r.loaded_at)}
    first = dt.datetime(2025, 12, 8, tzinfo=UTC)
    for k in range(13):
        as_of = pd.Timestamp(first + dt.timedelta(days=7 * k))
        seen = staging[(staging.ts < as_of) & staging.indicator_code.isin(list(codes)) & staging.year.notna()]
        for (code, year), g in seen.groupby(["country_code", "year"], dropna=False):
            names = [n for n in g.country_name if n is not None and not pd.isna(n)]
            m = {}
            for ind, col in codes.items():
                vals = [v for v in g[g.indicator_code == ind].value if v is not None and not pd.isna(v)]
                m[col] = max(vals) if vals else None
            row = {"gdp": half_up(m["gdp"], 2), "pop": None if m["pop"] is None else int(half_up(m["pop"], 0)),
                   "inf": m["inf"], "unemp": m["unemp"], "loaded": as_of}
            key = (code, int(year))
            if key in current:
                current[key].update(row)
            else:
                current[key] = {"name": max(names) if names else None, **row}
    def clean(v):
        return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v
    expected = sorted((k[0], k[1], clean(v["name"]), clean(v["gdp"]),
                       None if clean(v["pop"]) is None else int(v["pop"]),
                       clean(v["inf"]), clean(v["unemp"]),
                       None if pd.isna(v["loaded"]) else v["loaded"].to_pydatetime().astimezone(UTC))
                      for k, v in current.items())
    def utc(t):
        return None if t is None else (t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC))
    got = [(r.country_code, r.year, r.country_name, r.gdp_usd, r.population_total, r.inflation_rate,
            r.unemployment_rate, utc(r.loaded_at))
           for r in indicators.replay_weekly_indicators(spark, folder).collect()]
    assert sorted(tuple(map(str, r)) for r in got) == sorted(tuple(map(str, r)) for r in expected)

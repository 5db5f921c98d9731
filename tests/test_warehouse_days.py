"""Whole days on a live warehouse: what a cycle adds, stops and resumes, changes, quarantine and purging."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from tessera.jobs import DEFAULT_AS_OF, rates, warehouse
from tessera.operators.latest import latest_quotes_per_day
from tessera.operators.pivot import indicator_pivot
from tessera.sources.tables import Warehouse
from tests.compare import rows_of_spark
from tests.test_payloads_bruteforce import fx_rows, fx_violations, load
from tests.test_series_bruteforce import same, table

UTC = dt.timezone.utc
PRODUCTION = ["fx_daily", "country_indicators", "derived_metrics"]
CYCLED = ["fx_staging", "indicator_staging", *PRODUCTION]


def copy_of_smallest(root):
    shutil.copytree(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), root)
    for path in root.iterdir():
        path.chmod(0o644)
    return str(root)


@pytest.fixture
def root(tmp_path):
    """A copy of the smallest warehouse, to be written in place."""
    return copy_of_smallest(tmp_path / "live")


def contents(spark, root):
    wh = Warehouse(spark, root)
    return {name: rows_of_spark(wh.read(name).drop("id", "raw_response")) for name in CYCLED}


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    root = copy_of_smallest(tmp_path_factory.mktemp("whole") / "live")
    warehouse.daily_cycle(spark, root, out=root)
    return contents(spark, root)


def usable_responses(folder):
    for name in ("api_responses", "mirror_responses"):
        for r in table(folder, name):
            if r["source"] == "exchange_rates" and r["http_status"] is not None and r["http_status"] < 400:
                yield name, r


def broken_rules(base, target, value):
    return ([f"length:{name}" for name, code in (("base_currency", base), ("target_currency", target)) if len(code) > 3]
            + (["range:rate"] if abs(value) >= 10**12 else []))


def test_merged_feeds(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    feeds = {"api_responses": {}, "mirror_responses": {}}
    for name, r in usable_responses(folder):
        if not fx_violations(r["body"]):
            for ident, base, target, rate, time in fx_rows(r, DEFAULT_AS_OF):
                if rate is not None and time and len(base) <= 3 and len(target) <= 3:
                    key = (base, target, time.date())
                    feeds[name][key] = max(feeds[name].get(key, (time, 0, 0)), (time, ident, rate))
    main, mirror = ({key: best[2] for key, best in feed.items()} for feed in feeds.values())
    got = {tuple(r[:3]): r[3:] for r in rates.merged_feeds(spark, folder).collect()}
    assert set(got) == {*main, *mirror} and set(main) - set(mirror) and set(mirror) - set(main)
    for key, (rate, a, b, deviation) in got.items():
        assert (a, b) == (main.get(key), mirror.get(key)) and rate == (b if a is None else a)
        assert deviation == (None if b is None or not a else pytest.approx(float(100 * (b - a) / a), rel=1e-9, abs=1e-9))

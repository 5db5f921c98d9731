"""Series, incidents, schedules and reconciliation against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tessera.jobs import indicators, monitoring, rates, warehouse
from tests.compare import norm, rows_of_spark

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 1, tzinfo=UTC)
SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def same(df, expected):
    assert rows_of_spark(df) == sorted((tuple(norm(v) for v in row) for row in expected), key=repr)


def close(df, keys, expected):
    """Equal keys, and the remaining figures equal up to rounding of doubles."""
    got = {tuple(row[:keys]): row[keys:] for row in df.collect()}
    assert set(got) == set(expected)
    for key, figures in expected.items():
        assert [None if f is None else pytest.approx(float(f), rel=1e-9, abs=1e-9) for f in figures] == list(got[key]), key


def daily_rates(folder):
    pairs = defaultdict(dict)
    for r in sorted(table(folder, "fx_daily"), key=lambda r: r["id"]):
        pairs[r["base_currency"], r["target_currency"]][r["effective_date"]] = r["rate"]
    return pairs


def test_rate_calendar(spark, folder):
    expected = []
    for pair, stored in daily_rates(folder).items():
        day, source = min(stored), None
        while day <= AS_OF.date():
            source = day if day in stored else source
            expected.append((*pair, day, stored[source], source))
            day += dt.timedelta(days=1)
    same(rates.rate_calendar(spark, folder), expected)


def test_stale_pairs(spark, folder):
    newest = ((pair, max(stored), stored[max(stored)]) for pair, stored in daily_rates(folder).items())
    same(rates.stale_pairs(spark, folder), [(*pair, day, rate, (AS_OF.date() - day).days) for pair, day, rate in newest
                                            if (AS_OF.date() - day).days > 2])


def test_country_growth(spark, folder):
    stored = {(r["country_code"], r["year"]): r for r in sorted(table(folder, "country_indicators"), key=lambda r: r["id"])}

    def figures(key):
        r = stored.get(key)
        if r is None:
            return None, None, None
        gdp, people = r["gdp_usd"], r["population_total"]
        return gdp, people, Fraction(gdp) / people if gdp is not None and people else None

    def growth(now, before):
        return None if now is None or not before else 100 * (Fraction(now) / Fraction(before) - 1)

    close(indicators.country_growth(spark, folder), 2, {
        (code, year): [growth(a, b) for a, b in zip(figures((code, year)), figures((code, year - 1)))] for code, year in stored})


def test_value_vintages(spark, folder):
    moments = defaultdict(dict)
    for r in sorted(table(folder, "indicator_staging"), key=lambda r: r["id"]):
        if None not in (r["year"], r["value"], r["extraction_timestamp"]):
            moments[r["country_code"], r["indicator_code"], r["year"]][r["extraction_timestamp"]] = r["value"]
    expected = []
    for key, values in moments.items():
        periods = []
        for time in sorted(values):
            if not periods or periods[-1][0] != values[time]:
                periods.append((values[time], time))
        ends = [time for _, time in periods[1:]] + [None]
        expected += [(*key, k + 1, value, begin, end) for k, ((value, begin), end) in enumerate(zip(periods, ends))]
    same(indicators.value_vintages(spark, folder), expected)


def test_table_growth(spark, folder):
    days = defaultdict(dict)
    for r in sorted((r for r in table(folder, "table_stats") if r["recorded_at"]), key=lambda r: (r["recorded_at"], r["id"])):
        days[r["schema_name"], r["table_name"]][r["recorded_at"].astimezone(UTC).date()] = (r["row_count"], r["table_size_bytes"])
    expected = []
    for name, figures in days.items():
        before = (None, None)
        for day in sorted(figures):
            now = figures[day]
            expected.append((*name, day, *now, *[None if a is None or b is None else a - b for a, b in zip(now, before)]))
            before = now
    same(monitoring.table_growth(spark, folder), expected)


def test_table_size_forecast(spark, folder):
    moments = defaultdict(dict)
    for r in sorted(table(folder, "table_stats"), key=lambda r: r["id"]):
        if r["recorded_at"] and r["table_size_bytes"] is not None:
            moments[r["schema_name"], r["table_name"]][r["recorded_at"]] = r["table_size_bytes"]
    expected = {}
    for name, sizes in moments.items():
        if len(sizes) > 1:
            last = max(sizes)
            x = [Fraction((time - last) // dt.timedelta(microseconds=1), 86_400_000_000) for time in sizes]
            mean_x, mean_y = sum(x) / len(x), Fraction(sum(sizes.values()), len(x))
            slope = sum((a - mean_x) * (y - mean_y) for a, y in zip(x, sizes.values())) / sum((a - mean_x) ** 2 for a in x)
            left = 0 if sizes[last] >= 10**9 else (10**9 - sizes[last]) / slope if slope > 0 else None
            expected[(*name, last.astimezone(UTC).replace(tzinfo=None), sizes[last])] = [slope, left]
    got = monitoring.table_size_forecast(spark, folder)
    rows = {tuple(r[:4]): r[4:] for r in got.collect()}
    assert set(rows) == set(expected)
    for key, (slope, left) in expected.items():
        assert rows[key][0] == pytest.approx(float(slope), rel=1e-6, abs=1e-3)
        assert rows[key][1] == (None if left is None else pytest.approx(float(left), rel=1e-6))


def test_check_incidents(spark, folder):
    checks = defaultdict(dict)
    for r in table(folder, "quality_checks"):
        if r["checked_at"]:
            times = checks[r["check_name"], r["table_name"]]
            times[r["checked_at"]] = times.get(r["checked_at"], True) and r["status"] == "PASS"
    expected = []
    for name, times in checks.items():
        began, failed = None, 0
        for time in sorted(times):
            if times[time]:
                if failed:
                    expected.append((*name, began, time, failed))
                began, failed = None, 0
            else:
                began, failed = began or time, failed + 1
        if failed:
            expected.append((*name, began, None, failed))
    same(monitoring.check_incidents(spark, folder), expected)


def is_due(schedule, time):
    """Whether a schedule is due at a full minute; None if it is of another kind."""
    schedule = {"@hourly": "0 * * * *", "@daily": "0 0 * * *", "@weekly": "0 0 * * 0"}.get(schedule, schedule)
    parts = (schedule or "").split(" ")
    if len(parts) != 5 or parts[2:4] != ["*", "*"]:
        return None
    minute, hour, weekday = parts[0], parts[1], parts[4]
    right_hour = hour == "*" or (time.hour % int(hour[2:]) == 0 if hour.startswith("*/") else time.hour == int(hour))
    return time.minute == int(minute) and right_hour and (weekday == "*" or time.isoweekday() % 7 == int(weekday))


def expected_misses(schedules, runs, as_of):
    starts = defaultdict(list)
    for r in runs:
        if r["start_time"]:
            starts[r["dag_id"]].append(r["start_time"])
    for job in schedules:
        if job["is_paused"] or is_due(job["schedule"], as_of) is None:
            continue
        first = (as_of - dt.timedelta(days=7)).replace(second=0, microsecond=0)
        minutes = [first + dt.timedelta(minutes=k) for k in range(15 * 1440)]
        due = [time for time in minutes if time >= as_of - dt.timedelta(days=7) and is_due(job["schedule"], time)]
        slots = [(a, b) for a, b in zip(due, due[1:]) if a < as_of]
        missed = [a for a, b in slots if not any(a <= start < b for start in starts[job["dag_id"]])]
        yield job["dag_id"], len(slots), len(missed), max(missed, default=None)


def test_missed_runs(spark, folder):
    same(monitoring.missed_runs(spark, folder),
         expected_misses(table(folder, "dag_schedules"), table(folder, "pipeline_runs"), AS_OF))


def test_missed_runs_of_every_kind_of_schedule(spark, tmp_path):
    as_of = dt.datetime(2026, 2, 26, 10, 30, 5, tzinfo=UTC)
    kinds = ["5 * * * *", "30 10 * * *", "30 */5 * * *", "0 */30 * * *", "15 9 * * 4", "0 0 * * 7", "@monthly", "* * * * *",
             "1 2 3 * *", "60 1 * * *", "0 24 * * *", "", None, "@daily", "0 08 * * 6"]
    valid = {0, 1, 2, 3, 4, 13, 14}
    jobs = [(f"job{k}", kind, None, False) for k, kind in enumerate(kinds)] + [("paused", "@daily", None, True)]
    run = lambda job, *time: (1, job, None, "failed", dt.datetime(2026, *time, tzinfo=UTC), None, None, None)
    runs = [run("job0", 2, 20, 3, 5), run("job0", 2, 20, 3, 59, 59), run("job1", 2, 26, 10, 31), run("job4", 3, 4, 0),
            run("job13", 2, 25, 23, 59), run("job14", 2, 28, 7)]
    spark.createDataFrame(jobs, "dag_id string, schedule string, owner string, is_paused boolean").write.parquet(
        f"{tmp_path}/dag_schedules.parquet")
    spark.createDataFrame(runs, "id bigint, dag_id string, run_id string, state string, start_time timestamp, "
                          "end_time timestamp, duration_seconds decimal(10,2), recorded_at timestamp").write.parquet(
        f"{tmp_path}/pipeline_runs.parquet")
    known = [{"dag_id": job[0], "schedule": job[1], "is_paused": job[3]} for k, job in enumerate(jobs) if k in valid]
    same(monitoring.missed_runs(spark, str(tmp_path), as_of),
         expected_misses(known, [{"dag_id": r[1], "start_time": r[4]} for r in runs], as_of))


def test_run_concurrency(spark, folder):
    runs = {(r["dag_id"], r["start_time"], r["end_time"]) for r in table(folder, "pipeline_runs")
            if r["start_time"] and r["end_time"] and r["end_time"] > r["start_time"]}
    hours = defaultdict(list)
    for _, start, end in runs:
        hour = start.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            hours[hour].append((max(start, hour), end))
            hour += dt.timedelta(hours=1)
    expected = []
    for hour, parts in hours.items():
        going = {at: sum(start <= at < end for start, end in parts) for at, _ in parts}
        peak = max(going.values())
        expected.append((hour, len(parts), peak, min(at for at, n in going.items() if n == peak)))
    same(monitoring.run_concurrency(spark, folder), expected)


def test_refresh_readiness(spark, folder):
    started = sorted((r for r in table(folder, "pipeline_runs") if r["start_time"]), key=lambda r: (r["start_time"], r["id"]))
    expected = []
    for at in {r["start_time"] for r in started if r["dag_id"] == "warehouse_refresh"}:
        for job in ("fx_rates_extract", "indicators_extract"):
            run = next((r for r in reversed(started) if r["dag_id"] == job and r["start_time"] <= at), None)
            outcome = ("none" if run is None else "unfinished" if run["end_time"] is None or run["end_time"] > at
                       else "succeeded" if run["state"] == "success" else "failed")
            expected.append((at, job, run and run["start_time"], outcome))
    assert len({row[3] for row in expected}) > 1
    same(monitoring.refresh_readiness(spark, folder), expected)


def rounded(value, places):
    if value is None:
        return None
    value = value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return value if places else int(value)


def pivoted(folder):
    """(country, year) to the greatest name and the greatest value of each measure, as production stores them."""
    measures = {"NY.GDP.MKTP.CD": 2, "SP.POP.TOTL": 0, "FP.CPI.TOTL.ZG": 4, "SL.UEM.TOTL.ZS": 4}
    names, values = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in table(folder, "indicator_staging"):
        if r["indicator_code"] in measures and r["year"] is not None:
            key = (r["country_code"], r["year"])
            names[key] += [] if r["country_name"] is None else [r["country_name"]]
            values[key][r["indicator_code"]] += [] if r["value"] is None else [r["value"]]
    return {key: (max(names[key], key=str.encode, default=None),
                  *[rounded(max(found[code], default=None), places) for code, places in measures.items()])
            for key, found in values.items()}


def test_pivot_upsert_and_refresh_counts(spark, folder):
    source = pivoted(folder)
    same(indicators.pivot_indicators(spark, folder), [(*key, *row) for key, row in source.items()])
    stored = {(r["country_code"], r["year"]): r for r in table(folder, "country_indicators")}
    expected = [(*key, stored[key]["country_name"] if key in stored else name, *measures, AS_OF)
                for key, (name, *measures) in source.items()]
    expected += [(*key, *[r[c] for c in ("country_name", "gdp_usd", "population_total", "inflation_rate", "unemployment_rate",
                                         "loaded_at")]) for key, r in stored.items() if key not in source]
    same(indicators.upsert_indicators(spark, folder), expected)
    new = len(set(source) - set(stored))
    same(indicators.refresh_indicators(spark, folder), [(len(source), new, len(source) - new, len(stored) + new)])


def test_reconcile(spark, folder):
    quotes = {}
    for r in table(folder, "fx_staging", ["id", "base_currency", "target_currency", "rate", "extraction_timestamp"]):
        if r["extraction_timestamp"]:
            key = (r["base_currency"], r["target_currency"], r["extraction_timestamp"].astimezone(UTC).date())
            quotes[key] = max(quotes.get(key, (dt.datetime.min.replace(tzinfo=UTC), 0, 0)),
                              (r["extraction_timestamp"], r["id"], r["rate"]))
    measures = ["gdp_usd", "population_total", "inflation_rate", "unemployment_rate"]
    pivot = {key: row[1:] for key, row in pivoted(folder).items()}
    metrics = {(r.metric_name,): (r.metric_value,) for r in indicators.gdp_per_capita(spark, folder).collect()}
    expected = []
    for name, want, keys, values in (
            ("fx_daily", {key: (best[2],) for key, best in quotes.items()}, ["base_currency", "target_currency", "effective_date"], ["rate"]),
            ("country_indicators", pivot, ["country_code", "year"], measures),
            ("derived_metrics", metrics, ["metric_name"], ["metric_value"])):
        have = defaultdict(list)
        for r in table(folder, name):
            have[tuple(r[k] for k in keys)].append(tuple(r[v] for v in values))
        for key in {*want, *have}:
            issue = "missing" if key not in have else "unexplained" if key not in want else "differs" if want[key] not in have[key] else None
            if issue:
                expected.append((name, "/".join(map(str, key)), issue))
    same(warehouse.reconcile_production(spark, folder), expected)

"""JSON decoding jobs against a plain-Python reading of the same landed responses.

Python's ``json`` keeps the last value of a repeated key, the rule the decoders
follow, and ``Decimal`` keeps numbers exactly as written.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal
from email.utils import parsedate_to_datetime

import pyarrow.parquet as pq
import pytest

from tessera.jobs import DEFAULT_AS_OF, payloads

SCALES = ["sf0.01", "odd"]


def responses(folder):
    return pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()


def usable(r, source):
    return r["source"] == source and r["http_status"] is not None and r["http_status"] < 400


def load(body):
    if body is None:
        return None, False
    try:
        return json.loads(body, parse_float=Decimal, parse_int=Decimal), True
    except ValueError:
        return None, False


def is_num(x):
    return isinstance(x, Decimal)


def fx_violations(body):
    d, ok = load(body)
    if not ok or not isinstance(d, dict):
        return ["malformed"]
    out = []
    bc = d.get("base_code")
    if bc is None or bc == "":
        out.append("base_code_missing")
    r = d.get("rates")
    missing = r is None or (isinstance(r, (dict, list, str)) and len(r) == 0)
    if missing:
        out.append("rates_missing")
    if d.get("result") != "success":
        out.append("result_not_success")
    if not missing and not isinstance(r, dict):
        out.append("rates_not_object")
    if isinstance(r, dict) and 1 <= len(r) <= 9:
        out.append("too_few_rates")
    if isinstance(r, dict) and any(not (is_num(x) or isinstance(x, bool)) for x in r.values()):
        out.append("non_numeric_rate")
    return out


def q(x, places):
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def fx_rows(r, as_of):
    d, ok = load(r["body"])
    if not ok or not isinstance(d, dict) or not isinstance(d.get("rates"), dict):
        return []
    if "time_last_update_utc" not in d:
        ts = as_of
    elif d["time_last_update_utc"] is None:
        ts = None
    else:
        try:
            ts = parsedate_to_datetime(d["time_last_update_utc"]).astimezone(dt.timezone.utc)
        except (TypeError, ValueError):
            ts = None
    rows = []
    for k, v in d["rates"].items():
        if isinstance(v, bool):
            rate = Decimal(int(v))
        elif is_num(v):
            rate = q(v, 8)
        else:
            rate = None
        if rate is not None and abs(rate) >= Decimal(10) ** 12:
            rate = None
        rows.append((r["response_id"], r["request_key"], k, rate, ts))
    return rows


def spark_rows(df):
    out = []
    for row in df.collect():
        vals = []
        for v in row:
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_rate_payloads(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = sorted(((r["response_id"], not fx_violations(r["body"]), fx_violations(r["body"]))
                       for r in responses(folder) if usable(r, "exchange_rates")), key=repr)
    got = sorted(((x.response_id, x.valid, list(x.violations))
                  for x in payloads.validate_rate_payloads(spark, folder).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_explode_rate_payloads(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = sorted((row for r in responses(folder) if usable(r, "exchange_rates")
                       for row in fx_rows(r, DEFAULT_AS_OF)), key=repr)
    got = spark_rows(payloads.explode_rate_payloads(spark, folder))
    assert got == expected


def indicator_rows(r):
    d, ok = load(r["body"])
    if not ok or not isinstance(d, list) or len(d) < 2 or not isinstance(d[1], list):
        return []
    rows = []
    for i, rec in enumerate(d[1]):
        rec = rec if isinstance(rec, dict) else {}

        def text(x, absent):
            if x is absent:
                return ""
            if x is None:
                return None
            return x if isinstance(x, str) else str(x)

        missing = object()
        code = text(rec.get("countryiso3code", missing), missing)
        c = rec.get("country", missing)
        name = text(c.get("value", missing), missing) if isinstance(c, dict) else ""
        ind = rec.get("indicator", missing)
        ind_name = text(ind.get("value", missing), missing) if isinstance(ind, dict) else ""
        date = rec.get("date")
        try:
            year = int(str(date).strip()) if date is not None and str(date).strip().lstrip("+-").isdigit() else None
        except ValueError:
            year = None
        v = rec.get("value")
        value = q(v, 4) if is_num(v) and not isinstance(v, bool) else None
        if value is not None and abs(value) >= Decimal(10) ** 16:
            value = None
        rows.append((r["response_id"], i, code, name, r["request_key"], ind_name, year, value))
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_parse_indicator_pages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = sorted((row for r in responses(folder) if usable(r, "worldbank_indicators")
                       for row in indicator_rows(r)), key=repr)
    got = spark_rows(payloads.parse_indicator_pages(spark, folder))
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_pending_pages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    landed, pages = {}, {}
    for r in responses(folder):
        if r["source"] != "worldbank_indicators" or r["http_status"] is None or r["http_status"] >= 400:
            continue
        d, ok = load(r["body"])
        if ok and isinstance(d, list) and d and isinstance(d[0], dict):
            key = (r["batch_id"], r["request_key"])
            p = d[0].get("pages")
            p = int(p) if is_num(p) else 1
            pages[key] = max(pages.get(key, p), p)
            landed.setdefault(key, set()).add(r["page"])
    expected = sorted((b, k, p) for (b, k), n in pages.items() if n >= 1
                      for p in range(1, n + 1) if p not in landed[(b, k)])
    got = sorted(tuple(x) for x in payloads.pending_indicator_pages(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_and_missing_countries(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    codes = set()
    for r in responses(folder):
        if usable(r, "worldbank_countries"):
            d, ok = load(r["body"])
            if ok and isinstance(d, list) and len(d) >= 2 and isinstance(d[1], list):
                for e in d[1]:
                    if isinstance(e, dict):
                        ident = e.get("id", "")
                        if ident is not None:
                            codes.add(str(ident)[:3])
    got = {x.country_code for x in payloads.catalog_countries(spark, folder).collect()}
    assert got == codes
    wanted = ["EGY", "SAU", "ARE", "QAT", "JOR", "LBN", "IRQ", "OMN", "KWT", "BHR"]
    missing = {x.country_code for x in payloads.missing_countries(spark, folder).collect()}
    assert missing == {c for c in wanted if c not in codes}


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_users(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = []
    for r in responses(folder):
        if not usable(r, "users"):
            continue
        d, ok = load(r["body"])
        if not ok or not isinstance(d, list):
            continue
        for i, e in enumerate(d):
            if not isinstance(e, dict):
                continue
            ident = e.get("id")
            uid = int(ident) if is_num(ident) and ident == ident.to_integral() and "." not in str(ident) \
                and "e" not in str(ident).lower() else None
            company = e.get("company")
            cname = company.get("name") if isinstance(company, dict) else None

            def t(x):
                return None if x is None else (x if isinstance(x, str) else str(x))
            expected.append((r["response_id"], i, uid, t(e.get("username")), t(e.get("email")),
                             t(e.get("phone")), t(cname)))
    got = sorted((tuple(x)[:7] for x in payloads.flatten_users(spark, folder).collect()), key=repr)
    assert got == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_rate_payload_fields(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = []
    for r in responses(folder):
        if not usable(r, "exchange_rates"):
            continue
        d, ok = load(r["body"])
        parsed = ok and isinstance(d, dict)

        def text(key):
            if not parsed or d.get(key) is None:
                return None
            v = d[key]
            return v if isinstance(v, str) else json.dumps(v) if isinstance(v, (dict, list)) else \
                ("true" if v is True else "false" if v is False else str(v))
        result = text("result")
        rates = d.get("rates") if parsed else None
        expected.append((r["response_id"], r["request_key"], parsed, result,
                         not (parsed and result == "success"), text("base_code"),
                         text("time_last_update_utc"), len(rates) if isinstance(rates, dict) else None))
    got = sorted((tuple(x) for x in payloads.parse_rate_payloads(spark, folder).collect()), key=repr)
    assert got == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_conform_rate_rows(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = []
    for r in responses(folder):
        if not usable(r, "exchange_rates"):
            continue
        d, ok = load(r["body"])
        if not ok or not isinstance(d, dict) or not isinstance(d.get("rates"), dict):
            continue
        for k, v in d["rates"].items():
            wide = Decimal(int(v)) if isinstance(v, bool) else q(v, 8) if is_num(v) else None
            reasons = []
            if len(r["request_key"]) > 3:
                reasons.append("length:base_currency")
            if len(k) > 3:
                reasons.append("length:target_currency")
            if wide is None:
                reasons.append("null:rate")
            elif abs(wide) >= Decimal(10) ** 12:
                reasons.append("range:rate")
            rate = wide if wide is not None and abs(wide) < Decimal(10) ** 12 else None
            expected.append((r["response_id"], r["request_key"], k, rate, not reasons, reasons))
    got = sorted(((x.response_id, x.base_currency, x.target_currency, x.rate, x.accepted, list(x.reasons))
                  for x in payloads.conform_rate_rows(spark, folder).collect()), key=repr)
    assert got == sorted(expected, key=repr)


def indicator_rules(row):
    _, _, code, name, ind, ind_name, year, _ = row
    out = []
    if not code:
        out.append("country_code_missing")
    if not ind:
        out.append("indicator_code_missing")
    if year is None:
        out.append("year_missing")
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_indicator_rules_and_verdict(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [row for r in responses(folder) if usable(r, "worldbank_indicators") for row in indicator_rows(r)]
    expected = sorted((row[0], row[1], rule) for row in rows for rule in indicator_rules(row))
    got = sorted(tuple(x) for x in payloads.indicator_violations(spark, folder).collect())
    assert got == expected
    verdict = payloads.indicator_batch_verdict(spark, folder).first()
    distinct = len({row[4] for row in rows})
    assert (verdict.record_count, verdict.violation_count, verdict.distinct_indicators) == \
        (len(rows), len(expected), distinct)
    assert verdict.valid == (len(rows) > 0 and not expected and distinct >= 2)


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_outcomes(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    groups = {}
    for r in responses(folder):
        key = (r["source"], r["fetched_at"].astimezone(dt.timezone.utc).date())
        g = groups.setdefault(key, [0, 0, 0])
        failed = r["http_status"] is None or r["http_status"] >= 400
        g[0] += 1
        g[1] += failed
        if r["source"] == "exchange_rates" and not failed and fx_violations(r["body"]):
            g[2] += 1
    expected = sorted((s, d, n, f, i if s == "exchange_rates" else None) for (s, d), (n, f, i) in groups.items())
    got = sorted(tuple(x) for x in payloads.fetch_outcomes(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_payload_rule_counts(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    counts = {}
    for r in responses(folder):
        if usable(r, "exchange_rates"):
            day = r["fetched_at"].astimezone(dt.timezone.utc).date()
            for rule in fx_violations(r["body"]):
                counts[(day, rule)] = counts.get((day, rule), 0) + 1
    got = {(x.fetch_date, x.rule): x.payloads for x in payloads.payload_rule_counts(spark, folder).collect()}
    assert got == counts

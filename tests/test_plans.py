"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations


from tessera.jobs import indicators, monitoring, payloads, rates, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_the_scan(spark, sf001):
    text = plan(rates.lookback_quotes(spark, sf001))
    assert "PushedFilters: [IsNotNull(extraction_timestamp), GreaterThan(extraction_timestamp" in text
    assert "raw_response" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_latest_per_day_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(rates.latest_quotes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    before_exchange = text.split("Exchange")[1]
    assert "WindowGroupLimit" in before_exchange


def test_no_python_udfs(spark, sf001):
    for job in (rates.rate_history, indicators.pivot_indicators, monitoring.run_health,
                reports.job_summary, payloads.validate_rate_payloads, payloads.parse_indicator_pages):
        text = plan(job(spark, sf001))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_pivot_is_one_aggregation(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(indicators.pivot_indicators(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1

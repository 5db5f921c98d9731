"""Replays of the periodic refreshes over a span of run times, computed in one pass.

Running the daily rate refresh for each day D of a span upserts, for every
(pair, day e) visible at D, the newest quote of that day; each run overwrites
rate and load time. A quote of day e is visible at D when e < D and it lies
within the 2-day lookback, which only happens at D = e+1 (all quotes of e) and
D = e+2 (quotes after e's midnight). So the final table holds, per key, the
newest quote of day e, loaded at the last such D inside the span. The replay
is therefore one latest-per-key aggregation and one upsert, instead of one
job per day over the same staging data.

The weekly indicator replay follows the same reasoning: visible sets only grow,
so the final measures are the pivot at the last step, every pivoted key is
loaded at the last step, and a newly inserted key keeps the name of the first
step that saw it.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import instant, ts_literal
from tessera.operators import upsert as U
from tessera.operators.latest import latest_per_key, quote_order, quotes_by_day
from tessera.operators.pivot import finish_measures, measure_maxima, pivot_inputs


def daily_replay_source(staging: DataFrame, first: date, last: date) -> DataFrame:
    """Per (pair, day) the quote written last by daily refreshes at first..last (00:00 UTC), with its load time."""
    start = datetime(first.year, first.month, first.day)
    end = datetime(last.year, last.month, last.day)
    lo, hi = instant(start - timedelta(days=2)), instant(end)
    rows = staging.where((F.col("extraction_timestamp") >= F.lit(lo)) & (F.col("extraction_timestamp") < F.lit(hi)))
    newest = latest_per_key(quotes_by_day(rows), ["base_currency", "target_currency", "effective_date"],
                            quote_order())
    e = F.col("effective_date")
    midnight = F.to_timestamp(e)
    day2, day1 = F.date_add(e, 2), F.date_add(e, 1)
    run_day = (F.when((F.col("extraction_timestamp") > midnight) & (day2 <= F.lit(last)), day2)
               .otherwise(day1))
    return (newest.withColumn("_run", run_day)
            .where((F.col("_run") >= F.lit(first)) & (F.col("_run") <= F.lit(last)))
            .select("base_currency", "target_currency", "effective_date", "rate",
                    F.to_timestamp(F.col("_run")).alias("loaded_at")))


def fx_daily_replay(target: DataFrame, staging: DataFrame, first: date, last: date) -> DataFrame:
    """The production rate table after daily refreshes on every day from ``first`` to ``last``."""
    source = daily_replay_source(staging, first, last)
    keys = ["base_currency", "target_currency", "effective_date"]
    merged = U.upsert(target, source, keys,
                      update={"rate": F.col("`s.rate`"), "loaded_at": F.col("`s.loaded_at`")},
                      insert={c: F.col(f"`s.{c}`") for c in [*keys, "rate", "loaded_at"]},
                      columns=[*keys, "rate", "loaded_at"])
    return merged.drop("_action")


def weekly_replay_source(staging: DataFrame, first: datetime, steps: int, every: timedelta) -> DataFrame:
    """The pivot of the last step, each key named as at the first step that saw it."""
    t0 = instant(first)
    last = t0 + every * (steps - 1)
    rows = pivot_inputs(staging.where(F.col("extraction_timestamp") < F.lit(last)))
    since = F.unix_micros(F.col("extraction_timestamp")) - F.lit(int(t0.timestamp()) * 1_000_000)
    step = F.when(since < 0, F.lit(0)).otherwise(
        F.floor(since / F.lit(int(every.total_seconds()) * 1_000_000)) + 1)
    per_step = rows.withColumn("_step", step).groupBy("country_code", "year", "_step").agg(
        F.max("country_name").alias("country_name"), *measure_maxima())
    measures = list(U.INDICATOR_MEASURES)
    keyed = per_step.groupBy("country_code", "year").agg(
        F.min_by("country_name", "_step").alias("country_name"),
        *[F.max(m).alias(m) for m in measures])
    return finish_measures(keyed).withColumn("loaded_at", ts_literal(last))


def indicator_weekly_replay(target: DataFrame, staging: DataFrame, first: datetime, steps: int,
                            every: timedelta = timedelta(days=7)) -> DataFrame:
    """The production indicator table after ``steps`` pivot-and-upsert runs ``every`` apart."""
    source = weekly_replay_source(staging, first, steps, every)
    return U.indicator_upsert(target, source, first).drop("_action")

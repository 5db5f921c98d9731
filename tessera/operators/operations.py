"""How the pipelines were run: incidents of failing checks, runs that did not start, runs side by side."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import instant, ts_literal, utc_date


def check_incidents(checks: DataFrame) -> DataFrame:
    """The longest runs of failing checks of each (check, table), with when they began and ended.

    Rows of one moment are one check, which passes only if all of them are 'PASS'. The number
    of passes before it tells which incident a failing check belongs to; the pass that ends
    an incident is the next one.
    """
    check = ["check_name", "table_name"]
    moments = (checks.where(F.col("checked_at").isNotNull()).groupBy(*check, "checked_at")
               .agg(F.every(F.coalesce(F.col("status") == "PASS", F.lit(False))).alias("passed")))
    earlier = Window.partitionBy(*check).orderBy("checked_at").rowsBetween(Window.unboundedPreceding, -1)
    incident = F.coalesce(F.count_if("passed").over(earlier), F.lit(0))
    return (moments.withColumn("incident", incident).groupBy(*check, "incident")
            .agg(F.min(F.when(~F.col("passed"), F.col("checked_at"))).alias("started_at"),
                 F.max(F.when(F.col("passed"), F.col("checked_at"))).alias("recovered_at"),
                 F.count_if(~F.col("passed")).alias("failed_checks"))
            .where(F.col("failed_checks") > 0).drop("incident"))


SHORTHANDS = {"@hourly": "0 * * * *", "@daily": "0 0 * * *", "@weekly": "0 0 * * 0"}
SCHEDULE = r"^([0-5]?[0-9]) (\*|\*/0*[1-9][0-9]{0,3}|[01]?[0-9]|2[0-3]) \* \* (\*|[0-6])$"


def scheduled_times(schedule: Column, first: datetime, last: datetime) -> Column:
    """The times, in UTC, at which a schedule 'M H * * W' is due on the days from ``first`` to ``last``.

    H is an hour, '*' or '*/n' (hours divisible by n), W '*' or a weekday from 0, Sunday.
    NULL for any other schedule.
    """
    text = schedule
    for short, long in SHORTHANDS.items():
        text = F.when(schedule == short, F.lit(long)).otherwise(text)
    minute, hour, weekday = (F.regexp_extract(text, SCHEDULE, group) for group in (1, 2, 3))
    every = F.regexp_extract(hour, r"^\*/(\d+)$", 1)

    def due_hour(h: Column) -> Column:
        return F.when(hour == "*", F.lit(True)).when(every != "", h % every.try_cast("int") == 0).otherwise(
            h == hour.try_cast("int"))

    def due_day(day: Column) -> Column:
        return (weekday == "*") | (F.dayofweek(day) - 1 == F.coalesce(weekday.try_cast("int"), F.lit(-1)))

    days = F.filter(F.sequence(F.lit(first.date()), F.lit(last.date())), due_day)
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), due_hour)
    times = F.flatten(F.transform(days, lambda day: F.transform(hours, lambda h: F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * 86_400 + h * 3_600 + minute.try_cast("int") * 60))))
    return F.when(text.rlike(SCHEDULE), times)


def missed_runs(schedules: DataFrame, runs: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Per scheduled job: how often it was due in the last ``days`` days and how often no run started in time.

    A run answers the latest time it was due at, so each is compared with its own job's
    few times only, and jobs without any run appear as well.
    """
    end = instant(as_of)
    begin = end - timedelta(days=days)
    # a weekly job is next due up to a week after as_of
    times = scheduled_times(F.col("schedule"), begin, end + timedelta(days=8))
    jobs = (schedules.where(~F.col("is_paused")).select("dag_id", F.explode(times).alias("due"))
            .where(F.col("due") >= ts_literal(begin)).groupBy("dag_id").agg(F.array_sort(F.collect_set("due")).alias("times")))
    answered = (runs.where((F.col("start_time") >= ts_literal(begin)) & (F.col("start_time") < ts_literal(end + timedelta(days=8))))
                .select("dag_id", "start_time").join(jobs, "dag_id")
                .select("dag_id", F.array_max(F.filter("times", lambda t: t <= F.col("start_time"))).alias("due"))
                .distinct().withColumn("ran", F.lit(True)))
    due = jobs.select("dag_id", F.explode("times").alias("due")).where(F.col("due") < ts_literal(end))
    missed = F.col("ran").isNull()
    return due.join(answered, ["dag_id", "due"], "left").groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(missed).alias("missed"),
        F.max(F.when(missed, F.col("due"))).alias("last_missed"))


def run_concurrency(runs: DataFrame) -> DataFrame:
    """Per clock hour with a run going on: how many do at all, and at most at one moment.

    Runs are cut at full hours first, so that starts and ends are counted up within hours.
    """
    once = (runs.where(F.col("end_time") > F.col("start_time")).select("dag_id", "start_time", "end_time").distinct())
    hour_of = lambda time: F.call_function("div", F.unix_micros(time), F.lit(3_600_000_000))
    last = F.call_function("div", F.unix_micros("end_time") - 1, F.lit(3_600_000_000))
    parts = once.select("start_time", "end_time", F.explode(F.sequence(hour_of("start_time"), last)).alias("h"))
    begins, ends = F.timestamp_seconds(F.col("h") * 3600), F.timestamp_seconds((F.col("h") + 1) * 3600)
    steps = parts.select("h", F.explode(F.array(
        F.struct(F.greatest("start_time", begins).alias("at"), F.lit(1).alias("step")),
        F.struct(F.least("end_time", ends).alias("at"), F.lit(-1).alias("step")))).alias("s"))
    moments = steps.groupBy("h", "s.at").agg(F.sum("s.step").alias("step"), F.count_if(F.col("s.step") == 1).alias("entered"))
    moments = moments.withColumn("going", F.sum("step").over(Window.partitionBy("h").orderBy("at")))
    return moments.groupBy("h").agg(F.sum("entered").alias("runs"), F.max(F.struct("going", -F.unix_micros("at"))).alias("peak")).select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "runs", F.col("peak.going").alias("peak_runs"),
        F.timestamp_micros(-F.col("peak.col2")).alias("peak_at"))


def refresh_readiness(runs: DataFrame, refresh: str, extracts: list[str]) -> DataFrame:
    """For each start of the ``refresh`` job and each job it builds on: how that job's last run before it went.

    The last run is looked for on the day of the refresh, then among the last runs of earlier
    days, so that no job's whole history is sorted in one task.
    """
    started = runs.where(F.col("start_time").isNotNull())
    run = F.struct("start_time", "end_time", "state")
    extracted = (started.where(F.col("dag_id").isin(extracts)).groupBy(F.col("dag_id").alias("job"), F.col("start_time").alias("at"))
                 .agg(F.max_by(run, "id").alias("run")))
    refreshed = (started.where(F.col("dag_id") == refresh).select(F.col("start_time").alias("at")).distinct()
                 .select(F.explode(F.array(*[F.lit(name) for name in extracts])).alias("job"), "at",
                         F.lit(None).cast(extracted.schema["run"].dataType).alias("run"), F.lit(1).alias("is_refresh")))
    events = extracted.withColumn("is_refresh", F.lit(0)).unionByName(refreshed).withColumn("day", utc_date("at"))
    so_far = Window.partitionBy("job", "day").orderBy("at", "is_refresh").rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy("job").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("job", "day").agg(F.max_by("run", F.when(F.col("is_refresh") == 0, F.col("at"))).alias("last"))
    days = days.select("job", "day", F.last("last", ignorenulls=True).over(days_before).alias("earlier"))
    found = (events.withColumn("today", F.last("run", ignorenulls=True).over(so_far)).where("is_refresh = 1")
             .join(days, ["job", "day"]).select("job", "at", F.coalesce("today", "earlier").alias("run")))
    unfinished = F.col("run.end_time").isNull() | (F.col("run.end_time") > F.col("at"))
    outcome = (F.when(F.col("run").isNull(), F.lit("none")).when(unfinished, F.lit("unfinished"))
               .when(F.col("run.state") == "success", F.lit("succeeded")).otherwise(F.lit("failed")))
    return found.select(F.col("at").alias("refresh_start"), F.col("job").alias("extract_job"),
                        F.col("run.start_time").alias("extract_start"), outcome.alias("outcome"))

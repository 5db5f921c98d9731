"""Record- and batch-level validation, freshness and staging audits.

Violations come back as rows (keyed by the caller's record id) rather than as
a boolean, so they can be logged, counted or joined back without re-running
the checks. Checks that must answer even for empty input aggregate globally,
which always yields exactly one row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import instant


def _missing_text(c: Column) -> Column:
    return c.isNull() | (c == "")


def indicator_record_rules() -> list[tuple[str, Column]]:
    """Rules of a flattened indicator record; a NULL value is allowed."""
    return [
        ("country_code_missing", _missing_text(F.col("country_code"))),
        ("indicator_code_missing", _missing_text(F.col("indicator_code"))),
        ("year_missing", F.col("year").isNull()),
    ]


def record_violations(records: DataFrame, keys: list[str],
                      rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (record, broken rule): the record keys and ``rule``. Nothing is dropped from the data."""
    broken = F.array_compact(F.array(*[F.when(v, F.lit(label)) for label, v in rules]))
    return records.select(*keys, F.explode(broken).alias("rule"))


def batch_verdict(records: DataFrame, rules: list[tuple[str, Column]],
                  code: str = "indicator_code", min_distinct: int = 2) -> DataFrame:
    """One row judging a merged batch: record, violation and distinct-code counts, and validity.

    Invalid when empty, when any record breaks a rule, or with fewer than
    ``min_distinct`` distinct codes. NULL counts as one distinct code (the code
    is wrapped in a struct, which ``count(DISTINCT ...)`` keeps). An empty batch
    still yields a row.
    """
    n_broken = F.size(F.array_compact(F.array(*[F.when(v, F.lit(label)) for label, v in rules])))
    agg = records.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.coalesce(F.sum(n_broken), F.lit(0)).cast("bigint").alias("violation_count"),
        F.count_distinct(F.struct(F.col(code))).alias("distinct_indicators"),
    )
    return agg.withColumn("valid", (F.col("record_count") > 0) & (F.col("violation_count") == 0)
                          & (F.col("distinct_indicators") >= min_distinct))


def required_fields(records: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per (record, required field) that is NULL or absent from the data.

    Empty strings and zeros pass. A field that is not a column at all is absent
    from every record.
    """
    present = set(records.columns)
    failing = F.array_compact(F.array(*[
        F.when(F.col(f).isNull(), F.lit(f)) if f in present else F.lit(f) for f in fields]))
    return records.select(key, F.explode(failing).alias("field"))


def freshness(rows: DataFrame, group: str, ts: str, as_of: datetime, max_age: timedelta) -> DataFrame:
    """Per group: newest non-NULL time and whether it is at most ``max_age`` old.

    The boundary is fresh and a newest time after ``as_of`` is fresh; a group
    with no times is stale.
    """
    boundary = instant(as_of) - max_age
    return (rows.groupBy(group).agg(F.max(ts).alias("newest"))
            .withColumn("fresh", F.coalesce(F.col("newest") >= F.lit(boundary), F.lit(False))))


def recent_row_count(rows: DataFrame, ts: str, as_of: datetime, max_age: timedelta) -> DataFrame:
    """One row: rows strictly newer than ``as_of - max_age`` (future rows count, NULL times do not)."""
    boundary = instant(as_of) - max_age
    return rows.where(F.col(ts) > F.lit(boundary)).agg(F.count(F.lit(1)).alias("recent_rows"))


def rule_counts(rows: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule with the number of rows breaking it (zero counts kept), from one pass."""
    agg = rows.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"r{i}")
                     for i, (_, v) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias("rule"), F.col(f"r{i}").alias("violations"))
        for i, (label, _) in enumerate(rules)]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("x")).select(
        "table_name", "x.rule", "x.violations")


def fx_staging_audit_rules() -> list[tuple[str, Column]]:
    """Audit rules of rate staging as stored."""
    return [
        ("length:base_currency", F.char_length("base_currency") > 3),
        ("length:target_currency", F.char_length("target_currency") > 3),
        ("range:rate", F.abs(F.col("rate")) >= F.lit(10**12).cast("decimal(38,8)")),
        ("null:extraction_timestamp", F.col("extraction_timestamp").isNull()),
    ]

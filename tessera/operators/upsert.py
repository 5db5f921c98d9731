"""Keyed writes expressed as joins: upsert and insert-or-ignore.

Parquet has no MERGE, so the merged table is computed as a DataFrame and
published as a new version (see ``tessera.sinks.tables``). Production tables are
bounded by their keys, so joining the whole target against the (pre-aggregated)
source is one modest shuffle; Spark's adaptive execution turns it into a
broadcast when the runtime size allows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import ts_literal


class DuplicateKeyError(ValueError):
    """The source of an upsert holds a key more than once."""


def assert_unique(rows: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice (one aggregation pass)."""
    dup = rows.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"repeated source key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update: dict[str, object],
           insert: dict[str, object], columns: list[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` (compared exactly).

    ``update`` gives, per column, the value a matched row takes (a column
    expression over ``t.`` and ``s.`` names); unmatched target rows keep every
    column; ``insert`` gives the values of source rows with new keys. Adds the
    flag ``_action``: 'keep', 'update' or 'insert'.
    """
    t = target.select(*[F.col(c).alias(f"t.{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s.{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        eq = F.col(f"`t.{k}`") == F.col(f"`s.{k}`")
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    action = F.when(in_t & in_s, F.lit("update")).when(in_t, F.lit("keep")).otherwise(F.lit("insert"))
    out = []
    for c in columns:
        kept = F.col(f"`t.{c}`")
        updated = update.get(c, kept) if c not in keys else kept
        inserted = insert.get(c, F.col(f"`s.{c}`"))
        out.append(F.when(in_t & in_s, updated).when(in_t, kept).otherwise(inserted).alias(c))
    return joined.select(*out, action.alias("_action"))


def fx_upsert(target: DataFrame, source: DataFrame, as_of: datetime, new_id: Column | None = None) -> DataFrame:
    """Rates on (base, target, effective_date): matches take the new rate and load time.

    With ``new_id`` the table has ids: stored rows keep theirs, inserted ones take a new one.
    """
    now = ts_literal(as_of)
    keys = ["base_currency", "target_currency", "effective_date"]
    return upsert(target, source, keys,
                  update={"rate": F.col("`s.rate`"), "loaded_at": now},
                  insert={"id": new_id, "rate": F.col("`s.rate`"), "loaded_at": now,
                          **{k: F.col(f"`s.{k}`") for k in keys}},
                  columns=[*(["id"] if new_id is not None else []), *keys, "rate", "loaded_at"])


INDICATOR_MEASURES = ["gdp_usd", "population_total", "inflation_rate", "unemployment_rate"]


def indicator_upsert(target: DataFrame, source: DataFrame, as_of: datetime,
                     new_id: Column | None = None) -> DataFrame:
    """Indicators on (country_code, year).

    A match overwrites all four measures, even with NULL, and keeps the stored
    country name (even NULL); a new key is inserted with the source's name.
    ``source`` may carry its own ``loaded_at`` per row (used by replays);
    otherwise ``as_of`` is stamped. ``new_id`` is as for :func:`fx_upsert`.
    """
    now = F.col("`s.loaded_at`") if "loaded_at" in source.columns else ts_literal(as_of)
    keys = ["country_code", "year"]
    update = {m: F.col(f"`s.{m}`") for m in INDICATOR_MEASURES}
    update.update({"country_name": F.col("`t.country_name`"), "loaded_at": now})
    insert = {c: F.col(f"`s.{c}`") for c in [*keys, "country_name", *INDICATOR_MEASURES]}
    insert.update({"id": new_id, "loaded_at": now})
    return upsert(target, source, keys, update, insert,
                  columns=[*(["id"] if new_id is not None else []), *keys, "country_name", *INDICATOR_MEASURES,
                           "loaded_at"])


def insert_ignore(target: DataFrame, source: DataFrame, key: str, stamp: dict[str, object],
                  columns: list[str]) -> DataFrame:
    """Append source rows whose key occurs nowhere in the target; target rows stay untouched.

    Adds ``_action``: 'keep' for target rows and 'insert' for new rows.
    """
    fresh = source.join(target.select(key), key, "left_anti")
    for c, v in stamp.items():
        fresh = fresh.withColumn(c, v)
    return (target.select(*columns, F.lit("keep").alias("_action"))
            .unionByName(fresh.select(*columns, F.lit("insert").alias("_action"))))

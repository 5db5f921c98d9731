"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from tessera import schemas


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.WAREHOUSE_LAYERS:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines agree on."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(str(norm(x)) for x in v) + "]"
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, sf_dir: str, sql: str, columns: list[str] | None = None):
    con = duck(sf_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    got_cols = df.columns
    assert got_cols == duck_cols, f"columns differ: {got_cols} vs {duck_cols}"
    expected = rows_of_duck(con, sql)
    got = rows_of_spark(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")

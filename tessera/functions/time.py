"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def instant(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_literal(value: datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant (constant-folded, so filters push down)."""
    return F.lit(instant(value))


def hours(n: float) -> timedelta:
    return timedelta(hours=n)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_text(ts: Column | str, pattern: str) -> Column:
    """``date_format`` in UTC; assumes the session time zone is UTC (see ``session.use_utc``)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, pattern)


def iso_with_offset(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]+00:00', microseconds only when non-zero."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), frac, F.lit("+00:00"))


def provider_time(text: Column) -> Column:
    """Parse an RFC-1123 update time such as 'Mon, 01 Dec 2025 00:02:31 +0000'.

    Spark cannot parse the weekday name, so it is stripped first; ISO-8601 text
    is accepted as a fallback. Unparseable text gives NULL.
    """
    stripped = F.regexp_replace(text, r"^\s*[A-Za-z]{3},\s*", "")
    return F.coalesce(
        F.try_to_timestamp(stripped, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(text),
    )

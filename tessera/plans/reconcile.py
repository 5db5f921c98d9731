"""What production should hold by staging, against what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.catalog import union_all
from tessera.operators.latest import newest_quote_per_day
from tessera.operators.metrics import gdp_per_capita
from tessera.operators.pivot import indicator_pivot
from tessera.operators.upsert import INDICATOR_MEASURES
from tessera.sources.tables import Warehouse

#: The key and the compared values of each production table.
RECORDS = {
    "fx_daily": (["base_currency", "target_currency", "effective_date"], ["rate"]),
    "country_indicators": (["country_code", "year"], INDICATOR_MEASURES),
    "derived_metrics": (["metric_name"], ["metric_value"]),
}


def record_key(table: str):
    """The key of a production record as text, such as 'USD/EUR/2026-02-01'."""
    return F.concat_ws("/", *[F.col(key).cast("string") for key in RECORDS[table][0]])


def differences(expected: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """One row per key that is missing from production, differs there or is not expected there.

    A key stored several times agrees if one of its rows does.
    """
    keys, values = RECORDS[table]
    want = expected.select(*keys, F.struct(*values).alias("want"), F.lit(True).alias("is_expected"))
    have = stored.select(*keys, F.struct(*values).alias("have"), F.lit(True).alias("is_stored"))
    issue = (F.when(F.max("is_stored").isNull(), F.lit("missing"))
             .when(F.max("is_expected").isNull(), F.lit("unexplained"))
             .when(~F.some(F.col("want").eqNullSafe(F.col("have"))), F.lit("differs")))
    return (want.join(have, keys, "full_outer").groupBy(*keys).agg(issue.alias("issue"))
            .where(F.col("issue").isNotNull())
            .select(F.lit(table).alias("table_name"), record_key(table).alias("record_key"), "issue"))


def reconcile(wh: Warehouse) -> DataFrame:
    """Every disagreement between the production tables and what all of staging implies."""
    expected = {"fx_daily": newest_quote_per_day(wh.read("fx_staging").drop("raw_response")),
                "country_indicators": indicator_pivot(wh.read("indicator_staging")),
                "derived_metrics": gdp_per_capita(wh.read("country_indicators"))}
    return union_all([differences(rows, wh.read(table), table) for table, rows in expected.items()])


def changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Records that a refresh inserted or changed. Stored records are found again by their ids."""
    values = sorted(RECORDS[table][1])
    old = before.select(F.col("id").alias("stored_id"), F.struct(*values).alias("old"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col("old")[name]), F.lit(name)) for name in values]))
    inserted = F.col("stored_id").isNull()
    return (after.join(old, after["id"] == old["stored_id"], "left")
            .select(F.lit(table).alias("table_name"), record_key(table).alias("record_key"),
                    F.when(inserted, F.lit("inserted")).otherwise(F.lit("updated")).alias("change"), "stored_id",
                    F.when(inserted, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))
            .where(F.col("stored_id").isNull() | (F.size("changed_columns") > 0)))

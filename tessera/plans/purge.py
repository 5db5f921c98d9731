"""Deletion of old staging rows that no refresh needs any more."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import instant, ts_literal, utc_date
from tessera.operators.catalog import union_all
from tessera.sources.tables import Warehouse

OBSERVED = ["country_code", "indicator_code", "year"]


def purge_staging(wh: Warehouse, as_of: datetime, keep_days: int) -> DataFrame:
    """Purge staging rows older than ``keep_days`` days; return purged and kept rows per table and day.

    Every old quote goes, since the rate refresh looks back two days only. Of old
    observations the greatest value of each (country, indicator, year) stays, since the
    indicator refresh takes maxima over all history. Both tables are written without the
    purged rows and replaced by one commit; a purge that fails leaves them as they were.
    """
    old = F.coalesce(F.col("extraction_timestamp") < ts_literal(instant(as_of) - timedelta(days=keep_days)), F.lit(False))
    before = {name: wh.paths(name) for name in ("fx_staging", "indicator_staging")}
    quotes = wh.read_folders("fx_staging", before["fx_staging"]).withColumn("purged", old)
    observations = wh.read_folders("indicator_staging", before["indicator_staging"])
    greatest = (observations.groupBy(*OBSERVED).agg(F.max(F.struct("value", "id")).alias("best"))
                .select(F.col("best.id").alias("greatest_id")))
    observations = (observations.join(greatest, observations["id"] == greatest["greatest_id"], "left")
                    .withColumn("purged", old & F.col("greatest_id").isNull()).drop("greatest_id"))
    tables = {"fx_staging": quotes, "indicator_staging": observations}
    counts = union_all([
        rows.groupBy(F.lit(name).alias("table_name"), utc_date("extraction_timestamp").alias("staged_on"))
        .agg(F.count_if("purged").alias("rows_purged"), F.count_if(~F.col("purged")).alias("rows_kept"))
        for name, rows in tables.items()]).checkpoint(eager=True)
    if counts.where(F.col("rows_purged") > 0).limit(1).count():
        wh.commit({name: wh.write(name, rows.where(~F.col("purged")).drop("purged")) for name, rows in tables.items()},
                  replaced=before)
    return counts

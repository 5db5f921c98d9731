"""Streaming per-job, per-state run counts and mean durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import exact_mean
from tessera.sinks.tables import current_version, publish
from tessera.streaming.common import run_to_completion, table_stream

KEYS = ["dag_id", "state"]


def run_health_stream(spark: SparkSession, root: str, out: str, continuous: bool = False):
    """Maintain running totals per (dag_id, state) in ``<out>/run_health_stream``.

    The streaming aggregation keeps count, duration sum and duration count per
    group in the state store; each micro-batch replaces the changed groups in a
    new published version named by its batch id.
    """
    runs = table_stream(spark, root, "pipeline_runs")
    totals = runs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.sum("duration_seconds").alias("duration_total"),
        F.count("duration_seconds").alias("duration_n"))
    table_dir = f"{out}/run_health_stream"

    def merge(changed: DataFrame, batch_id: int) -> None:
        s = changed.sparkSession
        rows = changed
        live = current_version(s, table_dir)
        if live is not None:
            old = s.read.parquet(live)
            cond = [old[k].eqNullSafe(changed[k]) for k in KEYS]
            kept = old.join(changed.select(*KEYS), cond[0] & cond[1], "left_anti")
            rows = kept.unionByName(changed)
        publish(rows, table_dir, version=f"batch-{batch_id:09d}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{out}/_checkpoints/run_health"))
    if continuous:
        return writer.start()
    run_to_completion(writer.trigger(availableNow=True).start())
    return None


def run_health_table(spark: SparkSession, out: str) -> DataFrame:
    """The maintained totals as counts and mean durations (2 places, 0 when none)."""
    totals = spark.read.parquet(current_version(spark, f"{out}/run_health_stream"))
    return totals.select(
        *KEYS, "run_count",
        F.coalesce(exact_mean(F.col("duration_total"), F.col("duration_n"), 2), F.lit(0))
         .cast("decimal(12,2)").alias("avg_duration"))

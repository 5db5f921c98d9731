"""Streaming rate ingest and the streaming newest-quote-per-day table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.latest import quotes_by_day
from tessera.plans.ingest import rate_batch, rate_outputs
from tessera.schemas import FX_SOURCE_LABEL
from tessera.session import use_shared_checkpoints
from tessera.sinks import storage
from tessera.sources.payloads import FX_SOURCE
from tessera.sources.tables import Warehouse
from tessera.streaming.common import run_to_completion, table_stream

STREAM_FOLDER = "stream-"


def ingest_rate_stream(spark: SparkSession, root: str, out: str, as_of: datetime,
                       continuous: bool = False):
    """Append landed rate responses to the rate staging of the warehouse at ``out`` as they arrive.

    Every micro-batch runs the batch ingest logic (validate, explode, conform) and commits
    its accepted rows, what it set aside and its log together, so the staged rows equal the
    batch ingest's whatever the batching, and a batch that a restart repeats is skipped if
    it was committed. Returns the running query when ``continuous``; otherwise processes
    all available input and returns None.
    """
    wh = Warehouse(spark, root, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        label = f"{STREAM_FOLDER}{batch_id:09d}"
        if any(path.endswith(f"/{label}") for path in wh.paths("fx_ingest_log")):
            return
        responses = batch.where(F.col("source") == FX_SOURCE)
        result = rate_batch(batch.sparkSession, responses, as_of, materialize=True)
        tables = rate_outputs(wh, responses, result, as_of, FX_SOURCE_LABEL)
        wh.commit({name: wh.write(name, rows, label) for name, rows in tables.items()})

    use_shared_checkpoints(spark)
    stream = table_stream(spark, root, "api_responses")
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/fx_ingest")
    if continuous:
        return writer.start()
    run_to_completion(writer.trigger(availableNow=True).start())
    return None


def staged_stream_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows that the stream has appended to rate staging, with the responses they came from."""
    folders = [path for path in Warehouse(spark, out).paths("fx_staging") if f"/{STREAM_FOLDER}" in path]
    schema = "response_id bigint, base_currency string, target_currency string, rate decimal(20,8), " \
             "extraction_timestamp timestamp"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


DAILY_KEYS = ["base_currency", "target_currency", "effective_date"]


def daily_rate_stream(spark: SparkSession, root: str, out: str, continuous: bool = False):
    """Keep the newest quote per (pair, UTC day) as staged quotes stream in.

    A streaming aggregation holds, per key, the greatest (time, id, rate) seen;
    late quotes update their day whenever they arrive (no watermark, so none is
    dropped). The table at ``<out>/fx_daily_stream`` is partitioned by day, and
    each micro-batch rewrites only the days it touched: the changed keys are
    merged with the stored rows of those days, the result is checkpointed (the
    write replaces what it read), and written with dynamic partition overwrite.
    A replayed batch recomputes the same rows, so a restart repeats nothing.
    """
    quotes = quotes_by_day(table_stream(spark, root, "fx_staging"))
    best = quotes.groupBy(*DAILY_KEYS).agg(
        F.max(F.struct("extraction_timestamp", "id", "rate")).alias("best"))
    table_dir = f"{out}/fx_daily_stream"

    def merge(changed: DataFrame, batch_id: int) -> None:
        s = changed.sparkSession
        rows = changed.select(*DAILY_KEYS, F.col("best.rate").alias("rate"), F.col("best.id").alias("id"))
        if storage.exists(s, table_dir):
            # the touched days of one micro-batch: a short list, bounded by the batch's time span
            days = [r[0] for r in rows.select("effective_date").distinct().collect()]
            stored = s.read.parquet(table_dir).where(F.col("effective_date").isin(days))
            kept = stored.join(rows.select(*DAILY_KEYS), DAILY_KEYS, "left_anti")
            rows = kept.unionByName(rows.select(*kept.columns)).checkpoint(eager=True)
        # one day holds one row per currency pair, so clustering by day before the
        # write gives one file per touched day instead of one per day and task
        (rows.repartition("effective_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("effective_date").parquet(table_dir))

    writer = (best.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{out}/_checkpoints/fx_daily"))
    if continuous:
        return writer.start()
    run_to_completion(writer.trigger(availableNow=True).start())
    return None


def daily_stream_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/fx_daily_stream")

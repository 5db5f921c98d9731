"""Stream sources over warehouse tables and idempotent micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.sinks import storage


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the files of a warehouse table as they land, with the table's fixed schema.

    A table stored as a folder is streamed directly; a single-file table is
    picked out of the root folder by name. A micro-batch takes up to
    ``files_per_batch`` files.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

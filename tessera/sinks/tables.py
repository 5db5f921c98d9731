"""Versioned publication of single tables kept by streams, and write modes.

A published table is a folder holding one sub-folder per version and small
pointer files ``_CURRENT-<time>-<id>``, each naming a version; the newest
pointer names the live one. A new version is written completely before its
pointer is created, so a write that dies half-way leaves the previous version
readable, and nothing is ever deleted to publish. Warehouse tables are written through
:class:`tessera.sources.tables.Warehouse` instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.sinks import storage

POINTER = "_CURRENT-"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the live version of a published table, or None if never published."""
    pointers = storage.list_names(spark, table_dir, POINTER)
    if not pointers:
        return None
    name = storage.read_text(spark, f"{table_dir}/{max(pointers)}")
    return None if name is None else f"{table_dir}/{name.strip()}"


def publish(df: DataFrame, table_dir: str, version: str | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it live.

    Returns the path of the new version. Its folder is always a new one, so that a
    repeated step never writes over the version it reads; ``version`` is a label that
    starts the folder's name.
    """
    spark = df.sparkSession
    name = f"{version or 'v'}-{uuid.uuid4().hex[:12]}"
    path = f"{table_dir}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    storage.write_new_text(spark, f"{table_dir}/{POINTER}{stamp}", name)
    return path


def write_with_mode(df: DataFrame, path: str, mode: str) -> None:
    """Bulk-write a frame to a table folder.

    ``append`` adds the rows, ``replace`` swaps the contents, ``fail`` refuses
    to write when the table already exists (raising an error and leaving it as
    it was).
    """
    modes = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
    if mode not in modes:
        raise ValueError(f"mode must be one of {sorted(modes)}, not {mode!r}")
    df.write.mode(modes[mode]).parquet(path)

"""Catalogue statistics: exact row counts, stored bytes and the size report.

Row counts are exact ``count(*)`` aggregations (Parquet answers them from
row-group metadata without decoding columns). Stored bytes come from listing
the table's data files with the ``binaryFile`` source, selecting only
``length`` so no file content is read; hidden and metadata files (names
starting with '_' or '.') are excluded by the listing itself.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import pretty_size
from tessera.functions.time import ts_literal


def row_count(df: DataFrame, table: str) -> DataFrame:
    """One row: table_name and the exact number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count")


def stored_bytes(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """One row: table_name and the summed byte length of the table's data files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("length")
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_bytes")).select(
        F.lit(table).alias("table_name"), "size_bytes")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def size_report(counts: DataFrame, sizes: DataFrame, layers: dict[str, str]) -> DataFrame:
    """Per table: '<layer>.<table>', bytes, readable size, rows, warehouse total, size rank.

    The inputs hold one row per table of a fixed, listed set, so the whole-set
    window for the total and the rank covers a handful of rows.
    """
    layer = F.create_map(*[x for k, v in layers.items() for x in (F.lit(k), F.lit(v))])
    joined = sizes.join(counts, "table_name", "left")
    full = F.concat(layer[F.col("table_name")], F.lit("."), F.col("table_name"))
    everything = Window.partitionBy(F.lit(1))
    return joined.select(
        full.alias("full_name"), "size_bytes",
        pretty_size(F.col("size_bytes")).alias("size_pretty"), "row_count",
        F.sum("size_bytes").over(everything).cast("bigint").alias("total_bytes"),
        F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("size_bytes").desc(), full.asc()))
         .cast("int").alias("size_rank"),
    )


def snapshot_rows(counts: DataFrame, sizes: DataFrame, schema_of: dict[str, str],
                  as_of: datetime) -> DataFrame:
    """Statistics snapshot rows: schema_name, table_name, row_count, table_size_bytes, recorded_at."""
    layer = F.create_map(*[x for k, v in schema_of.items() for x in (F.lit(k), F.lit(v))])
    return counts.join(sizes, "table_name").select(
        layer[F.col("table_name")].alias("schema_name"), "table_name", "row_count",
        F.col("size_bytes").alias("table_size_bytes"), ts_literal(as_of).alias("recorded_at"))

"""Arbitrary CSV files as staged rows: file name, row number, the row as JSON, source, load time.

Cells may be quoted in the usual way: a quoted cell may hold commas, doubled quotes and
line breaks. Row numbers restart at 1 in every file. A task may read several files, and CSV has no row-index metadata column, so each row's position is
rebuilt from its file block and its id inside the task that read it: the
rows of one block are contiguous in one task, so ``position in block`` is the
distance from the block's smallest id, and a per-file running total of block
sizes gives each block's offset. Only the per-block table (one row per file
block) is ordered by a window; the rows themselves are never gathered per file.

Files may have different headers. Spark's reader applies one header to all files
it is given, so files are read in groups that share one.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import ts_literal


def files_by_header(spark: SparkSession, path: str) -> list[str | list[str]]:
    """What to read at once: the files of each header, or ``path`` itself if all have the same."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    headers = (lines.where((F.col("block") == 0) & (F.trim("value") != ""))
               .groupBy("path").agg(F.min_by("value", "place").alias("header")))
    groups = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    # the metadata column holds paths as URIs, with escapes
    return [[unquote(file) for file in group["paths"]] for group in groups] if len(groups) > 1 else [path]


def parse_rows(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """The data lines of files with one header, as JSON, with the file block and place they come from."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("quote", '"').option("escape", '"').option("multiLine", True)
           .option("mode", "PERMISSIVE").csv(files))
    row = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    return raw.select(
        F.to_json(row, {"ignoreNullFields": "false"}).alias("row_data"),
        F.col("_metadata.file_path").alias("_path"),
        # file names come with URI escapes, in which a plus sign stands for itself
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("filename"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"))


def read_csv_rows(spark: SparkSession, path: str, source: str, as_of: datetime) -> DataFrame:
    """Every data line of every CSV file under ``path`` (header line per file, all cells as text)."""
    rows = reduce(DataFrame.union, [parse_rows(spark, files) for files in files_by_header(spark, path)])
    rows = rows.checkpoint(eager=True)
    blocks = rows.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    numbered = rows.join(blocks.select("_path", "_block", "_first", "_offset"), ["_path", "_block"])
    return numbered.select(
        "filename",
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("row_number"),
        "row_data",
        F.lit(source).alias("source"),
        ts_literal(as_of).alias("ingestion_timestamp"))

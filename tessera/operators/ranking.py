"""Gap-free ranks over a whole table without funnelling it through one task.

An un-partitioned window would move every row into a single partition. Here the
rows are range-sorted across all partitions, each row takes its position inside
its partition from ``monotonically_increasing_id`` (computed in the same stage as
the sort), and a tiny table of per-partition counts supplies the offsets. The
sorted rows are checkpointed to the shared folder first, so the counts and the
final rows come from the same, fixed partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def global_rank(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1..n by ``order`` (which must be a total order), with no gaps."""
    sorted_rows = rows.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: bounded by the partition count, so broadcasting it is safe
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    ranked = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(name, (F.col("_offset") + pos + 1).cast("int")).drop(
        "_mid", "_part", "_offset")

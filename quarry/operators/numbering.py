"""Row numbers over a whole table, without passing it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their position, from 1, in the given order as the long column ``name``.

    The rows are sorted in ranges, one per task; a row's number is its place
    in its range plus the sizes of the ranges before it, of which there are as
    many as tasks.  The sorted rows are checkpointed, so the numbers are fixed
    once given.  Rows that are equal in all of ``order`` are numbered in any
    order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the place are the range, the lower 33 the place within it.
    of_range = F.shiftright("_place", 33)
    sizes = placed.groupBy(of_range.alias("_range")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    return (placed.withColumn("_range", of_range)
            .join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
            .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_range", "_place", "_before"))

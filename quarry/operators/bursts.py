"""Bursts: longest runs of connections to one host that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.traffic import NO_ANSWER_FLAGS, REFUSED_FLAG

MAX_GAP_S = 2
SLICE_S = 60


def runs_in_slices(connections: DataFrame, max_gap_s: int = MAX_GAP_S, slice_s: int = SLICE_S) -> DataFrame:
    """``connections`` with ``part_at``, the start of the connection's run within its host's time slice.

    One host may hold a large part of the log, so runs are first found in
    slices of ``slice_s`` seconds; :func:`whole_runs` puts them together.
    """
    ordered = Window.partitionBy("dst_host", "slice").orderBy("started_at")
    earlier = F.lag("started_at").over(ordered)
    follows = F.col("started_at") <= F.col("earlier") + F.expr(f"interval {max_gap_s} seconds")
    begins = F.when(F.col("earlier").isNull() | ~follows, F.col("started_at"))
    return (connections.withColumn("slice", F.window("started_at", f"{slice_s} seconds")["start"])
            .withColumn("earlier", earlier)
            .withColumn("part_at", F.max(begins).over(ordered))
            .drop("slice", "earlier"))


def whole_runs(parts: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """``dst_host, part_at, first_at, n_connections``: the run that each part belongs to, and its size.

    The parts of a host are at least a slice or a gap apart, so their number
    is bounded by the time that the log covers, not by its connections.
    """
    ordered = Window.partitionBy("dst_host").orderBy("part_at")
    follows = F.col("part_at") <= F.col("earlier") + F.expr(f"interval {max_gap_s} seconds")
    begins = F.when(F.col("earlier").isNull() | ~follows, F.col("part_at"))
    return (parts.groupBy("dst_host", "part_at").agg(F.max("started_at").alias("part_end"), F.count("*").alias("n"))
            .withColumn("earlier", F.lag("part_end").over(ordered))
            .withColumn("first_at", F.max(begins).over(ordered))
            .withColumn("n_connections", F.sum("n").over(Window.partitionBy("dst_host", "first_at")))
            .select("dst_host", "part_at", "first_at", "n_connections"))


def describe_bursts(members: DataFrame) -> DataFrame:
    """One row per ``dst_host, first_at`` of ``members``: extent, connections, sources, services and error rates."""
    share = lambda condition: F.count_if(condition) / F.count("*")
    return members.groupBy("dst_host", "first_at").agg(
        F.max("started_at").alias("last_at"), F.count("*").alias("n_connections"),
        F.count_distinct("src_host").alias("n_src_hosts"), F.count_distinct("service").alias("n_services"),
        share(F.col("flag").isin(NO_ANSWER_FLAGS)).alias("serror_rate"),
        share(F.col("flag") == REFUSED_FLAG).alias("rerror_rate"))

"""Connections and bytes per minute and host, kept up to date while the connection log streams in.

Records arrive in order of ``log_id``.  One without a start time, or received
more than an hour after it, is set aside.  Spark's checkpointed state keeps
the first record of every session, so a repeated delivery counts nothing,
however late it comes; whether a record is late depends on its own two times
only, not on a watermark that one clock running ahead could move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.files import append_rows, arriving_rows, triggered
from quarry.streaming.tables import add_to_table, read_totals

LOG_SCHEMA = ("log_id bigint, session_id bigint, started_at timestamp_ntz, received_at timestamp_ntz, "
              "dst_host string, src_bytes bigint")
KEYS = ["minute_start", "dst_host"]
TOTALS_SCHEMA = "minute_start timestamp_ntz, dst_host string, n_connections bigint, src_bytes bigint"
LATE = "1 hour"


def set_aside_reason(late: str = LATE):
    """Why a record does not count: ``no_start`` or ``late``; null if it does."""
    return (F.when(F.col("started_at").isNull(), "no_start")
            .when(F.col("received_at") > F.col("started_at") + F.expr(f"interval {late}"), "late"))


def new_sessions(records: DataFrame) -> DataFrame:
    """The first record of each session, once: in the batch that brings it.

    All records of a batch carry the batch's time, so a session whose records
    all have one time is new.
    """
    first = F.min_by(F.struct("started_at", "dst_host", "src_bytes"), "log_id")
    sessions = (records.withColumn("now", F.current_timestamp()).groupBy("session_id")
                .agg(first.alias("first"), F.min("now").alias("since"), F.max("now").alias("until")))
    return sessions.where("since = until").select("first.*")


def minute_counts(connections: DataFrame) -> DataFrame:
    """Connections and bytes per minute and host."""
    return (connections.groupBy(F.window("started_at", "1 minute")["start"].alias("minute_start"), "dst_host")
            .agg(F.count("*").alias("n_connections"), F.sum(F.coalesce("src_bytes", F.lit(0))).alias("src_bytes")))


def start_traffic_minutes(spark: SparkSession, source: str, table: str, set_aside: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start the counts and, for late records and those without a start time, the side output.

    ``table`` is read with :func:`current_minutes`; ``set_aside`` has one
    partition per ``reason``.
    """
    log = arriving_rows(spark, source, LOG_SCHEMA, max_files).withColumn("reason", set_aside_reason())
    counts = (new_sessions(log.where("reason is null")).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: add_to_table(minute_counts(batch), batch_id, table, KEYS))
              .option("checkpointLocation", f"{checkpoint}/counts"))
    return [triggered(counts, available_now).start(),
            append_rows(log.where("reason is not null"), set_aside, f"{checkpoint}/set_aside", available_now, "reason")]


def current_minutes(spark: SparkSession, table: str) -> DataFrame:
    return read_totals(spark, table, TOTALS_SCHEMA)

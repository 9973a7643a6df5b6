"""Keep per-user, per-artist play totals while the listening log streams in.

Log lines land as Parquet files of ``(line_no, line)`` rows.  Valid lines are
parsed, resolved one alias hop against the static alias table (broadcast),
and summed in Spark's checkpointed streaming state.  Each micro-batch puts its
changed totals in place of the old ones in the written table, and may be
replayed.  Invalid lines go to a quarantine file sink, which is exactly-once
by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.recommend import canonicalize_ids
from quarry.sources.listening import parse_play_lines
from quarry.streaming.tables import read_totals, replace_in_table

LINE_SCHEMA = "line_no bigint, line string"
KEYS = ["user_id", "artist_id"]
TOTALS_SCHEMA = "user_id int, artist_id int, total_plays bigint, n_lines bigint"


def start_play_totals(spark: SparkSession, source: str, aliases: DataFrame, table_path: str,
                      quarantine_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True,
                      state_partitions: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the totals query and the quarantine query; returns both handles.

    ``state_partitions`` sets how many partitions hold the running totals.
    Spark fixes that number in the checkpoint when the query first starts,
    so size it for the expected number of keys; it is applied only while
    the queries start, and the session's setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(int(state_partitions)))
    try:
        return _start(spark, source, aliases, table_path, quarantine_path, checkpoint_path,
                      max_files_per_trigger, available_now)
    finally:
        spark.conf.set(key, previous)


def _start(spark, source, aliases, table_path, quarantine_path, checkpoint_path,
           max_files_per_trigger, available_now):
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    parsed = parse_play_lines(reader.parquet(source))

    valid = (parsed.where(F.col("reject_reason").isNull())
             .select("line_no", "user_id", "artist_id", "n_plays"))
    totals = (canonicalize_ids(valid, aliases)
              .groupBy(*KEYS)
              .agg(F.sum(F.col("n_plays").cast("bigint")).alias("total_plays"),
                   F.count(F.lit(1)).alias("n_lines")))
    trig = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    totals_query = (totals.writeStream.outputMode("update")
                    .foreachBatch(lambda df, batch_id: replace_in_table(df, batch_id, table_path, KEYS))
                    .option("checkpointLocation", f"{checkpoint_path}/totals")
                    .trigger(**trig).start())
    rejected = (parsed.where(F.col("reject_reason").isNotNull())
                .select("line_no", "line", F.col("reject_reason").alias("reason")))
    quarantine_query = (rejected.writeStream.format("parquet").outputMode("append")
                        .option("path", quarantine_path)
                        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
                        .trigger(**trig).start())
    return totals_query, quarantine_query


def current_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The written table: one row of totals per key."""
    return read_totals(spark, table_path, TOTALS_SCHEMA)

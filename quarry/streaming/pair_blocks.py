"""Load record-pair comparison blocks into the typed pair table as they arrive.

Blocks land as Parquet files of ``(line_no, block, line)`` rows in a folder.
A file stream source with a checkpoint hands every new file to exactly one
committed micro-batch.  Each batch is parsed with the batch parser, and its
rows are appended only where their ``line_no`` is not yet in the table, so a
batch replayed after a crash, or a block offered a second time, adds nothing
twice.  The table is partitioned by block, so the check reads only the
partitions of the blocks in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.pairs import (FLAG_FIELDS, ID_FIELDS, NAME_FIELDS, PAIR_FIELDS, accepted_pairs, parse_pair_lines,
                                  rejected_pairs)
from quarry.streaming.files import path_exists

LINE_SCHEMA = "line_no bigint, block string, line string"
TABLE_COLUMNS = ["line_no", "block"] + PAIR_FIELDS
TABLE_SCHEMA = ", ".join(["line_no bigint, block string", *(f"{c} int" for c in ID_FIELDS), *(f"{c} double" for c in NAME_FIELDS),
                          *(f"{c} int" for c in FLAG_FIELDS), "is_match boolean"])


def _append_new(spark: SparkSession, rows: DataFrame, path: str, blocks: list[str]) -> None:
    """Append rows whose line_no is not in the table yet (only their blocks are read)."""
    rows = rows.dropDuplicates(["line_no"])
    if path_exists(spark, path):
        have = (spark.read.schema(rows.schema).parquet(path)
                .where(F.col("block").isin(blocks)).select("line_no"))
        rows = rows.join(have, "line_no", "left_anti")
    rows.write.mode("append").partitionBy("block").parquet(path)


def load_batch(spark: SparkSession, batch: DataFrame, table_path: str,
               quarantine_path: str, batch_id: int | None = None) -> None:
    """Parse one micro-batch of lines and append it to the pair and quarantine tables.

    The blocks seen by the batch are recorded in ``<table>_manifest/batch_id=<id>``
    (overwritten if the batch is replayed), next to the file source's own
    checkpoint of which files were taken.
    """
    parsed = parse_pair_lines(batch, keep=("line_no", "block")).persist()
    try:
        blocks = [r.block for r in parsed.select("block").distinct().collect()]
        if not blocks:
            return
        _append_new(spark, accepted_pairs(parsed, keep=("line_no", "block")), table_path, blocks)
        _append_new(spark, rejected_pairs(parsed, keep=("line_no", "block")), quarantine_path, blocks)
        if batch_id is not None:
            manifest = parsed.groupBy("block").agg(
                F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("n_accepted"),
                F.count(F.col("reject_reason")).alias("n_rejected"))
            manifest.write.mode("overwrite").parquet(
                f"{table_path.rstrip('/')}_manifest/batch_id={batch_id}")
    finally:
        parsed.unpersist()


def start_pair_block_loader(spark: SparkSession, source_dir: str, table_path: str,
                            quarantine_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, source_glob: str | None = None) -> StreamingQuery:
    """Start the loader; with ``available_now`` it stops after the files present."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(source_glob or source_dir)
    writer = (lines.writeStream
              .foreachBatch(lambda df, batch_id: load_batch(spark, df, table_path, quarantine_path,
                                                            batch_id))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_pair_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The written pairs; block names are text, also those that look like numbers."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*TABLE_COLUMNS)

"""Reading folders of arriving files, and writing what a stream sets aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def arriving_rows(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """The rows of Parquet files as they land in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source)


def triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Stop after the files present, or go on and look for new ones."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def append_rows(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                partition_by: str | None = None) -> StreamingQuery:
    """Append a stream to a table of files, every row once, also across restarts."""
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return triggered(writer, available_now).start()

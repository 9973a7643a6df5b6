"""Access to a folder of Parquet tables, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = True,
               task_rows: int | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    A table stored as fewer splits than the cluster has cores (a small file
    with one row group) is spread evenly, so that parsing and model fitting
    use every core.  Large tables already arrive in many splits and are left
    as they are, unless a task would get more than ``task_rows`` rows on
    average: well-packed rows may grow many times over once they are encoded.
    """
    df = spark.read.parquet(table_path(root, name))
    if spread:
        parts = max(1, spark.sparkContext.defaultParallelism)
        if task_rows:
            parts = max(parts, -(-df.count() // task_rows))
        if df.rdd.getNumPartitions() < parts:
            df = df.repartition(parts)
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``value string``."""
    return spark.read.text(path)

"""A Parquet table of totals that streaming batches update in place of appending to a log.

Rows are dealt into buckets by key.  A batch writes the new state of every
bucket it touches under its own version; the newest version of a bucket is
its content.  A batch that is repeated after a failure starts from the
versions before it and replaces its own, so nothing is counted twice, and
readers scan each key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.files import path_exists

BUCKETS = 64


def _current(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    rows = spark.read.schema(f"{schema}, version bigint, bucket int").parquet(path)
    if before is not None:
        rows = rows.where(F.col("version") < before)
    newest = rows.groupBy("bucket").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), ["bucket", "version"])


def add_to_table(batch: DataFrame, batch_id: int, path: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Add the counts and sums in ``batch``, every column beside ``keys``, to those of the table."""
    _update(batch, batch_id, path, keys, buckets, [F.sum(c).alias(c) for c in batch.columns if c not in keys])


def replace_in_table(batch: DataFrame, batch_id: int, path: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Put the rows of ``batch``, one per key, in place of those that the table has for their keys."""
    values = [c for c in batch.columns if c not in keys]
    newest = F.max_by(F.struct(*values), "_new")
    _update(batch, batch_id, path, keys, buckets, [newest.alias("_v")], [f"_v.{c}" for c in values])


def _update(batch: DataFrame, batch_id: int, path: str, keys: list[str], buckets: int, merge: list, values: list[str] | None = None) -> None:
    spark, schema = batch.sparkSession, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
    columns = batch.columns
    rows = (batch.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).withColumn("_new", F.lit(1))
            .persist())
    try:
        if rows.isEmpty():
            return
        merged = rows
        if path_exists(spark, path):
            touched = rows.select("bucket").distinct()
            old = _current(spark, path, schema, before=batch_id).join(F.broadcast(touched), "bucket", "left_semi")
            merged = rows.unionByName(old.select(*columns, "bucket", F.lit(0).alias("_new")))
        merged = merged.groupBy(*keys, "bucket").agg(*merge)
        if values:
            merged = merged.select(*keys, *values, "bucket")
        (merged.select(*columns, "bucket").repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={batch_id}"))
    finally:
        rows.unpersist()


def read_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's rows, with the columns of ``schema``; none before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _current(spark, path, schema).drop("bucket", "version")

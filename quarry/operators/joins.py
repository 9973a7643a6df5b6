"""Join helpers: send a side to all tasks only if it is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

# Bytes of row text up to which a lookup table is shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The rows of ``df``, with a broadcast hint if they take at most ``max_bytes``.

    The table is written to the shared work folder and measured there, so it
    is computed once and holds no memory.  Beyond the bound Spark plans a
    shuffle join.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'lookups')}/table.parquet"
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored

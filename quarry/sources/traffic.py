"""The raw connection log: usable records, and one record per connection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flags of connections that got no answer to their first packet, and of those that were refused.
NO_ANSWER_FLAGS = ["S0", "S1", "S2", "S3"]
REFUSED_FLAG = "REJ"


def reject_reason(required: list[str]) -> Column:
    """The first of the ``required`` columns that is null, as ``null:<column>``; null for a usable record."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in required])


def rejected_records(log: DataFrame, required: list[str]) -> DataFrame:
    """``log_id, reason`` of the records that lack a ``required`` value."""
    return log.select("log_id", reject_reason(required).alias("reason")).where("reason is not null")


def first_deliveries(log: DataFrame, required: list[str]) -> DataFrame:
    """One row per ``session_id``: its usable record with the smallest ``log_id``."""
    usable = log.where(reject_reason(required).isNull())
    record = F.struct(*[c for c in log.columns if c != "session_id"])
    return usable.groupBy("session_id").agg(F.min_by(record, "log_id").alias("r")).select("session_id", "r.*")

"""Traffic features: what else went to the same host or service shortly before a connection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.traffic import NO_ANSWER_FLAGS, REFUSED_FLAG

LOOK_BACK_S = 2
SLICE_S = 60


def traffic_features(connections: DataFrame, look_back_s: int = LOOK_BACK_S, slice_s: int = SLICE_S) -> DataFrame:
    """Counts and rates of the connections to the same host, and to the same service, up to ``look_back_s`` before.

    ``connections`` has ``session_id, started_at, dst_host, service, flag``.
    A host or service may hold a large part of the log, so it is cut into time
    slices that overlap by the look-back: every connection lies in one slice
    that covers its whole look-back, and its copy in the next one only serves
    as history there.
    """
    slices = F.window("started_at", f"{slice_s + look_back_s} seconds", f"{slice_s} seconds")
    rows = connections.select(
        "session_id", "started_at", "dst_host", "service", slices["start"].alias("slice"),
        F.col("flag").isin(NO_ANSWER_FLAGS).cast("int").alias("silent"), (F.col("flag") == REFUSED_FLAG).cast("int").alias("refused"))
    recent = F.expr(f"interval {look_back_s} seconds")

    def counted(prefix: str, *keys: str):
        columns = ", ".join(keys)
        span = (f"over (partition by {columns}, slice order by started_at "
                f"range between interval {look_back_s} seconds preceding and current row)")
        return {f"{prefix}n": F.expr(f"count(*) {span}"), f"{prefix}silent": F.expr(f"sum(silent) {span}"),
                f"{prefix}refused": F.expr(f"sum(refused) {span}")}

    counts = (rows.withColumns(counted("host_", "dst_host"))
              .withColumn("both", counted("", "dst_host", "service")["n"])
              .withColumns(counted("srv_", "service"))
              .where(F.col("started_at") >= F.col("slice") + recent))
    share = lambda part, whole: F.col(part) / F.col(whole)
    return counts.select(
        "session_id", F.col("host_n").alias("count"), F.col("srv_n").alias("srv_count"),
        share("host_silent", "host_n").alias("serror_rate"), share("srv_silent", "srv_n").alias("srv_serror_rate"),
        share("host_refused", "host_n").alias("rerror_rate"), share("srv_refused", "srv_n").alias("srv_rerror_rate"),
        share("both", "host_n").alias("same_srv_rate"),
        ((F.col("host_n") - F.col("both")) / F.col("host_n")).alias("diff_srv_rate"),
        ((F.col("srv_n") - F.col("both")) / F.col("srv_n")).alias("srv_diff_host_rate"))

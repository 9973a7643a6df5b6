"""Flag anomalous connections as they arrive, by the fit that the anomaly job has saved."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.cluster import nearest_centers
from quarry.sources.validation import (CONNECTION_CATEGORICAL, CONNECTION_KEY, CONNECTION_LABEL, connection_columns)
from quarry.streaming.files import append_rows, arriving_rows


def _reject_reason(encoder: PipelineModel, columns: list[str]):
    """The first null column of a record, or the first category that the fit does not know; null for a usable record."""
    known = dict(zip(CONNECTION_CATEGORICAL, encoder.stages[0].labelsArray))
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in columns],
                      *[F.when(~F.col(c).isin(list(values)), F.lit(f"unknown:{c}")) for c, values in known.items()])


def start_anomaly_flags(spark: SparkSession, source: str, schema, fit: str, table: str, quarantine: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start appending ``conn_id, cluster, distance, label`` of the anomalous connections to ``table``.

    ``fit`` is the folder that ``connection_anomaly_job`` wrote.  Every record
    that arrives is judged once; repeated records are separate arrivals.
    Records with a null, or with a category unknown to the fit, go to ``quarantine``.
    """
    encoder = PipelineModel.load(f"{fit}/encoder")
    threshold = spark.read.parquet(f"{fit}/threshold").first()[0]
    arrived = arriving_rows(spark, source, schema, max_files)
    reason = _reject_reason(encoder, connection_columns(arrived))
    judged = nearest_centers(encoder.transform(arrived.where(reason.isNull())), spark.read.parquet(f"{fit}/centers"))
    flagged = judged.where(F.col("distance") >= F.lit(threshold)).select(CONNECTION_KEY, "cluster", "distance", CONNECTION_LABEL)
    rejected = arrived.withColumn("reason", reason).where("reason is not null")
    return [append_rows(flagged, table, f"{checkpoint}/flags", available_now),
            append_rows(rejected, quarantine, f"{checkpoint}/quarantine", available_now)]

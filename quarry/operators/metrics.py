"""Classification and clustering metrics as small aggregate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n`` rows and ``accuracy``, the share predicted correctly."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def confusion_counts(pred: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n`` for every combination that occurs."""
    return (pred.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_pivot(pred: DataFrame, classes: Sequence[int] = range(1, 8),
                    label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per true label with ``n_<class>`` counts for the listed classes.

    The class list is given, so no discovery pass is needed; empty cells are 0.
    """
    cells = [F.count(F.when(F.col(prediction) == F.lit(float(c)), 1)).alias(f"n_{c}")
             for c in classes]
    return (pred.groupBy(F.col(label).alias("label")).agg(*cells).orderBy("label"))


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: per-class F1 weighted by each class's share of the labels.

    Built from the confusion counts, which have at most classes² rows.
    """
    conf = confusion_counts(pred, label, prediction)
    per_label = conf.groupBy("label").agg(F.sum("n").alias("n_label"),
                                          F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                                                .otherwise(0)).alias("tp"))
    per_pred = conf.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("n_pred"))
    stats = per_label.join(per_pred, "label", "left").fillna(0, ["n_pred"])
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.col("tp") / F.col("n_label")
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)
    return (stats.select((f1 * F.col("n_label")).alias("w"), F.col("n_label"))
            .agg((F.sum("w") / F.sum("n_label")).alias("weighted_f1")))


def silhouette(clustered: DataFrame, features: str = "features",
               cluster: str = "prediction") -> float:
    """Mean silhouette under squared Euclidean distance (at least two clusters).

    Spark computes it from per-cluster sums, so it costs two passes, not
    all pairs of rows.
    """
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol=cluster,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(clustered))

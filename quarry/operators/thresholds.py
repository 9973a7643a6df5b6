"""Choosing a score threshold on labelled rows, and measuring it on others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are summed up in ranges of this width, so that no task gets all of them.
RANGE_WIDTH = 0.001


def _f1(hits: Column, predicted: Column, positive: Column) -> Column:
    return F.try_divide(2 * hits, predicted + positive)


def best_thresholds(scored: DataFrame, width: float = RANGE_WIDTH) -> DataFrame:
    """``name, threshold``: per score name the score with the greatest F1 for "at or above is a match".

    ``scored`` has ``name, score, is_match``; ties go to the greater score.
    """
    counts = (scored.groupBy("name", "score").agg(F.count("*").alias("n"), F.count_if("is_match").alias("hits"))
              .withColumn("range", F.floor(F.col("score") / width)))
    above = Window.partitionBy("name").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("name", "range").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        "name", "range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("hits").over(above), F.lit(0)).alias("hits_above"),
        F.sum("hits").over(Window.partitionBy("name")).alias("positive"))
    within = Window.partitionBy("name", "range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    f1 = _f1(F.col("hits_above") + F.sum("hits").over(within), F.col("n_above") + F.sum("n").over(within), F.col("positive"))
    return (counts.join(ranges, ["name", "range"]).select("name", "score", f1.alias("f1"))
            .groupBy("name").agg(F.max(F.struct("f1", "score"))["score"].alias("threshold")))


def threshold_quality(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``name, threshold, precision, recall, f1`` of each threshold on ``scored``; null where nothing is divided by.

    ``thresholds`` has one row per score name and is broadcast.
    """
    predicted = F.col("score") >= F.col("threshold")
    counts = scored.join(F.broadcast(thresholds), "name").groupBy("name").agg(
        F.count_if(predicted & F.col("is_match")).alias("hits"), F.count_if(predicted).alias("predicted"),
        F.count_if("is_match").alias("positive"))
    return thresholds.join(counts, "name", "left").select(
        "name", "threshold", F.try_divide("hits", "predicted").alias("precision"), F.try_divide("hits", "positive").alias("recall"),
        _f1(F.col("hits"), F.col("predicted"), F.col("positive")).alias("f1"))

"""Scoring record pairs, by a plain sum or a learned model, and tabulating score thresholds against match status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The comparison fields whose sum is the match score, in summation order.
SCORE_FIELDS = ["cmp_lname_c1", "cmp_plz", "cmp_by", "cmp_bd", "cmp_bm"]
THRESHOLDS = (4.0, 2.0)


def match_score(pairs: DataFrame, fields: Sequence[str] = SCORE_FIELDS,
                name: str = "score") -> DataFrame:
    """Add ``score``: the sum of ``fields`` as a double, a null counting as 0."""
    total = None
    for f in fields:
        term = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return pairs.withColumn(name, total)


def flag_threshold(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """One row per pair and threshold with ``above = score >= threshold``."""
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    return (scored.select("*", t)
            .withColumn("above", F.col("score") >= F.col("threshold")))


def score_distribution(scored: DataFrame) -> DataFrame:
    """Pairs per ``(score, is_match)``; few groups, so the shuffle is tiny."""
    return scored.groupBy("score", "is_match").agg(F.count(F.lit(1)).alias("n"))


def threshold_crosstab(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                       from_distribution: bool = False) -> DataFrame:
    """Counts by ``above`` and match status per threshold.

    ``n_true`` and ``n_false`` are null for an empty cell, as in a pivot.
    The pairs are first reduced to their score distribution, so the
    thresholds are applied to a handful of rows instead of every pair.
    """
    dist = scored if from_distribution else score_distribution(scored)
    flagged = flag_threshold(dist, thresholds)
    return (flagged.groupBy("threshold", "above")
            .agg(F.sum(F.when(F.col("is_match"), F.col("n"))).cast("bigint").alias("n_true"),
                 F.sum(F.when(~F.col("is_match"), F.col("n"))).cast("bigint").alias("n_false")))


def fit_match_model(pairs: DataFrame, fields: Sequence[str], reg: float = 1e-6, max_iter: int = 100) -> PipelineModel:
    """Logistic regression of ``is_match`` on the comparison ``fields``.

    A missing comparison counts as 0 and has a weight of its own, so rows
    with nulls take part.  The fitted pipeline holds all steps and can be
    saved and loaded as it is.
    """
    known = [f"double(coalesce({f}, 0)) AS known_{f}" for f in fields]
    missing = [f"double({f} IS NULL) AS missing_{f}" for f in fields]
    inputs = [f"{kind}_{f}" for kind in ("known", "missing") for f in fields]
    steps = [SQLTransformer(statement=f"SELECT *, {', '.join(known + missing)} FROM __THIS__"),
             VectorAssembler(inputCols=inputs, outputCol="comparisons"),
             LogisticRegression(featuresCol="comparisons", labelCol="label", regParam=reg, maxIter=max_iter, family="binomial")]
    return Pipeline(stages=steps).fit(pairs.withColumn("label", F.col("is_match").cast("double")))


def match_probability(model: PipelineModel, pairs: DataFrame, name: str = "learned") -> DataFrame:
    """Add the match probability of a model from :func:`fit_match_model` as ``name``."""
    return model.transform(pairs).select(*pairs.columns, F.get(vector_to_array("probability"), F.lit(1)).alias(name))

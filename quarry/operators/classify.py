"""Decision-tree classification: fit, predict, explain and tune."""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TREE = dict(impurity="gini", maxDepth=5, maxBins=32, minInfoGain=0.0)
# Execution setting that leaves the fitted tree unchanged: larger batches of
# split statistics per pass over the data, so deep trees need fewer passes.
TREE_EXECUTION = dict(maxMemoryInMB=512)
# The tuning grid: impurity x depth x bins x minimum gain, in listing order.
TREE_GRID = {
    "impurity": ["gini", "entropy"],
    "max_depth": [1, 20],
    "max_bins": [40, 300],
    "min_info_gain": [0.0, 0.05],
}


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenate numeric columns into one ML vector (nulls are an error)."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def with_class_count(df: DataFrame, label: str, num_classes: int) -> DataFrame:
    """Declare the label nominal with ``num_classes`` values, so that a class
    missing from a training sample still gets its probability slot."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": label}}
    return df.withColumn(label, F.col(label).alias(label, metadata=meta))


def fit_decision_tree(train: DataFrame, label: str, features: str = "features",
                      seed: int = 42, **params) -> DecisionTreeClassificationModel:
    settings = dict(DEFAULT_TREE)
    settings.update(TREE_EXECUTION)
    settings.update(params)
    tree = DecisionTreeClassifier(labelCol=label, featuresCol=features, seed=seed, **settings)
    return tree.fit(train)


def predict_classes(model: DecisionTreeClassificationModel, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` (double) and ``probability`` (array of doubles by class)."""
    out = model.transform(df)
    return (out.withColumn("probability", vector_to_array("probability"))
            .drop("rawPrediction"))


def feature_importances(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """``feature, importance`` from the fitted tree, highest first, ties by name descending."""
    values = model.featureImportances.toArray().tolist()
    rows = [(str(n), float(v)) for n, v in zip(names, values)]
    return (spark.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.desc("importance"), F.desc("feature")))


_SPLIT = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$")
_LEAF = re.compile(r"^(\s*)Predict: (\S+)$")


def tree_leaves(model) -> list[dict]:
    """Leaves of a fitted tree with their path tests, read from its text dump.

    Each leaf is ``{"tests": [(feature, op, value)], "prediction": p}`` in
    depth-first order, left branch first.
    """
    stack: list[tuple[int, tuple]] = []
    leaves = []
    for line in model.toDebugString.splitlines()[1:]:
        m = _SPLIT.match(line)
        if m:
            indent = len(m.group(1))
            while stack and stack[-1][0] >= indent:
                stack.pop()
            value = m.group(5)
            if m.group(4) in ("in", "not in"):
                value = [float(v) for v in value.strip("{}").split(",") if v]
            else:
                value = float(value)
            stack.append((indent, (int(m.group(3)), m.group(4), value)))
            continue
        m = _LEAF.match(line)
        if m:
            indent = len(m.group(1))
            while stack and stack[-1][0] >= indent:
                stack.pop()
            leaves.append({"tests": [t for _, t in stack], "prediction": float(m.group(2))})
    return leaves


def _test_text(test, names):
    f, op, v = test
    if isinstance(v, list):
        return f"{names[f]} {op} {{{','.join(repr(x) for x in v)}}}"
    return f"{names[f]} {op} {v!r}"


def _test_column(test, features: str):
    f, op, v = test
    x = F.col(features)[f]
    if op == "<=":
        return x <= F.lit(v)
    if op == ">":
        return x > F.lit(v)
    if op == "in":
        return x.isin(v)
    return ~x.isin(v)


def tree_rules(spark: SparkSession, model, df: DataFrame, names: Sequence[str],
               features: str = "features_array") -> DataFrame:
    """One row per leaf: ``leaf, conditions, prediction, n_rows`` over ``df``.

    ``df`` carries the features as an array column; each row is routed to
    its leaf by the same tests as the tree, inside one JVM expression.
    """
    leaves = tree_leaves(model)
    route = None
    for i, leaf in enumerate(leaves):
        cond = F.lit(True)
        for t in leaf["tests"]:
            cond = cond & _test_column(t, features)
        route = F.when(cond, F.lit(i)) if route is None else route.when(cond, F.lit(i))
    counts = df.select(route.alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("n_rows"))
    meta = spark.createDataFrame(
        [(i, [_test_text(t, names) for t in leaf["tests"]], leaf["prediction"])
         for i, leaf in enumerate(leaves)],
        "leaf int, conditions array<string>, prediction double")
    return (meta.join(counts, "leaf", "left").fillna(0, ["n_rows"])
            .select("leaf", "conditions", "prediction", F.col("n_rows").cast("bigint")))


def grid_candidates(grid: dict = TREE_GRID) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, combo)) for combo in itertools.product(*(grid[k] for k in keys))]


def _tree_params(c: dict) -> dict:
    return dict(impurity=c["impurity"], maxDepth=int(c["max_depth"]),
                maxBins=int(c["max_bins"]), minInfoGain=float(c["min_info_gain"]))


def accuracy_value(pred: DataFrame, label: str) -> float:
    row = pred.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def grid_search(spark: SparkSession, fit: DataFrame, validation: DataFrame, label: str,
                grid: dict = TREE_GRID, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Validation accuracy of every grid candidate, each bound to the tree it fits.

    Candidates are fitted concurrently from a thread pool; Spark runs their
    jobs side by side on the same cached inputs.
    """
    candidates = grid_candidates(grid)

    def score(c):
        model = fit_decision_tree(fit, label, seed=seed, **_tree_params(c))
        return accuracy_value(model.transform(validation), label)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(score, candidates))
    rows = [(c["impurity"], int(c["max_depth"]), int(c["max_bins"]), float(c["min_info_gain"]), s)
            for c, s in zip(candidates, scores)]
    return spark.createDataFrame(
        rows, "impurity string, max_depth int, max_bins int, min_info_gain double, "
              "validation_accuracy double")


def best_candidate(results: DataFrame, grid: dict = TREE_GRID) -> dict:
    """The candidate with the highest accuracy; ties go to the first in grid order."""
    scored = {(r.impurity, r.max_depth, r.max_bins, r.min_info_gain): r.validation_accuracy
              for r in results.collect()}
    best = None
    for c in grid_candidates(grid):
        key = (c["impurity"], c["max_depth"], c["max_bins"], float(c["min_info_gain"]))
        if best is None or scored[key] > best[1]:
            best = (c, scored[key])
    return {**best[0], "validation_accuracy": best[1]}

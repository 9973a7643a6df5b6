"""Land-cover classification: which cover type does a parcel have?

Parcels are validated, split 90/10 by a keyed hash, assembled into feature
vectors and classified with a decision tree; a 16-candidate grid is tuned
on a second keyed split of the train side.  The elevation-rule reports
score a fixed rule with the same metrics, so the metrics can be checked
exactly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classify as C
from quarry.operators import metrics as M
from quarry.operators.profile import ranked_counts
from quarry.operators.split import split_sides
from quarry.plans.outputs import RunOutputs
from quarry.session import default_parallelism
from quarry.sources.validation import (COVER_CLASSES, COVER_KEY, COVER_LABEL, cover_feature_names,
                                    load_cover_plots as validate, parse_parcel_lines, rejected_cover_plots)
from quarry.sources.tables import read_lines, read_table

SEED = 42
NUM_CLASSES = max(COVER_CLASSES) + 1
# Elevation bands of the stand-in rule: (lower bound in metres, predicted class).
ELEVATION_RULE = [(3340, 7), (3080, 1), (2520, 2)]
ELEVATION_RULE_ELSE = 3


def _valid(spark, root) -> DataFrame:
    return validate(read_table(spark, root, "cover_plots"))


def load_cover_plots(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Valid parcels (all features present, class 1-7) with the class as a double.

    Writes ``plots`` and ``rejected_plots``.
    """
    out = outputs or RunOutputs(spark, "load_cover_plots")
    raw = read_table(spark, root, "cover_plots")
    return out.write_accepted("plots", raw, validate(raw), rejected_cover_plots(raw))


def cover_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid parcels per cover type and their share, most frequent first."""
    counts = ranked_counts(_valid(spark, root), COVER_LABEL)
    total = counts.agg(F.sum("n").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select(COVER_LABEL, "n", (F.col("n") / F.col("_all")).alias("share"))
            .orderBy(F.desc("n"), F.asc(COVER_LABEL)))


def _with_side(valid: DataFrame, seed: int = SEED) -> DataFrame:
    return split_sides(valid, COVER_KEY, (0.9, 0.1), ("train", "test"), seed)


def cover_train_test_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The train or test side of each parcel id, from a seeded hash of the id."""
    ids = _valid(spark, root).select(COVER_KEY).distinct()
    return _with_side(ids, seed)


def _feature_array(valid: DataFrame) -> DataFrame:
    names = cover_feature_names(valid)
    return valid.select(COVER_KEY, F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
                        COVER_LABEL)


def assemble_cover_features(spark: SparkSession, root: str) -> DataFrame:
    """Each valid parcel's 54 features as one array of doubles."""
    return _feature_array(_valid(spark, root))


def _model_input(spark, valid: DataFrame, seed: int = SEED) -> tuple[DataFrame, list[str]]:
    """Valid rows with side, feature vector and a label declaring all classes."""
    names = cover_feature_names(valid)
    df = C.assemble_features(_with_side(valid, seed), names)
    df = C.with_class_count(df, COVER_LABEL, NUM_CLASSES)
    parts = default_parallelism(spark)
    if df.rdd.getNumPartitions() < parts:
        df = df.repartition(parts)
    return df.persist(StorageLevel.MEMORY_AND_DISK), names


def _fit_default(spark, root, seed: int = SEED):
    data, names = _model_input(spark, _valid(spark, root), seed)
    train = data.where(F.col("side") == "train")
    model = C.fit_decision_tree(train, COVER_LABEL, seed=seed)
    return model, data, names


def cover_tree_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and class probabilities of the default tree for every valid parcel."""
    model, data, _ = _fit_default(spark, root)
    return C.predict_classes(model, data).select(
        COVER_KEY, "side", COVER_LABEL, "prediction", "probability")


def cover_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The default tree's leaves: path tests, predicted class and train rows reaching each."""
    model, data, names = _fit_default(spark, root)
    train = (data.where(F.col("side") == "train")
             .select(vector_to_array("features").alias("features_array")))
    return C.tree_rules(spark, model, train, names)


def cover_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Impurity-based importance of each feature in the default tree, highest first."""
    model, _, names = _fit_default(spark, root)
    return C.feature_importances(spark, model, names)


def cover_tree_confusion_pivot(spark: SparkSession, root: str, side: str = "test") -> DataFrame:
    """Confusion matrix of the default tree on one side of the split: one row
    per true class, ``n_1`` to ``n_7`` predictions per class, zero-filled."""
    model, data, _ = _fit_default(spark, root)
    pred = model.transform(data.where(F.col("side") == side))
    return M.confusion_pivot(pred, COVER_CLASSES, COVER_LABEL)


def _grid_inputs(data: DataFrame, seed: int = SEED):
    train = data.where(F.col("side") == "train").drop("side")
    inner = split_sides(train, COVER_KEY, (0.9, 0.1), ("fit", "validation"), seed, salt="validation")
    fit = inner.where(F.col("side") == "fit").persist(StorageLevel.MEMORY_AND_DISK)
    validation = inner.where(F.col("side") == "validation").persist(StorageLevel.MEMORY_AND_DISK)
    return train, fit, validation


def cover_tree_grid_search(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Validation accuracy of the 16 tree settings, each fitted on the same fit/validation split."""
    data, _ = _model_input(spark, _valid(spark, root), seed)
    _, fit, validation = _grid_inputs(data, seed)
    return C.grid_search(spark, fit, validation, COVER_LABEL, seed=seed)


def _best_report(spark, data, grid: DataFrame, seed: int = SEED) -> DataFrame:
    best = C.best_candidate(grid)
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    model = C.fit_decision_tree(train, COVER_LABEL, seed=seed, **C._tree_params(best))
    test_acc = C.accuracy_value(model.transform(test), COVER_LABEL)
    row = (best["impurity"], int(best["max_depth"]), int(best["max_bins"]),
           float(best["min_info_gain"]), float(best["validation_accuracy"]), test_acc)
    return spark.createDataFrame(
        [row], "impurity string, max_depth int, max_bins int, min_info_gain double, "
               "validation_accuracy double, test_accuracy double"), model


def cover_best_model_report(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The best grid setting, its validation accuracy, and its test accuracy after refitting on all train rows."""
    data, _ = _model_input(spark, _valid(spark, root), seed)
    _, fit, validation = _grid_inputs(data, seed)
    grid = C.grid_search(spark, fit, validation, COVER_LABEL, seed=seed)
    report, _ = _best_report(spark, data, grid, seed)
    return report


def _metric_rows(pred: DataFrame, model: str, dataset: str, f1: bool = True) -> list[tuple]:
    acc = M.accuracy(pred, COVER_LABEL).first()["accuracy"]
    rows = [(model, dataset, "accuracy", float(acc))]
    if f1:
        w = M.weighted_f1(pred, COVER_LABEL).first()["weighted_f1"]
        rows.append((model, dataset, "weighted_f1", float(w)))
    return rows


def cover_type_classification_job(spark: SparkSession, root: str, seed: int = SEED,
                                  outputs: RunOutputs | None = None) -> DataFrame:
    """The whole land-cover job; returns ``model, dataset, metric, value`` rows.

    Writes ``rejected_plots``, ``plots``, ``split``, ``feature_importances``,
    ``tree_rules``, ``confusion_train``, ``confusion_test``, ``grid_results``,
    ``best_model`` and ``metrics``.
    """
    out = outputs or RunOutputs(spark, "cover_type_classification_job")
    raw = read_table(spark, root, "cover_plots")
    out.write("rejected_plots", rejected_cover_plots(raw), read_back=False)
    valid = out.write("plots", validate(raw))
    data, names = _model_input(spark, valid, seed)
    out.write("split", data.select(COVER_KEY, "side").distinct(), read_back=False)
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    _, fit, validation = _grid_inputs(data, seed)
    # The grid and the default tree's reports are independent; the grid's
    # Spark jobs run alongside while the default tree is explained below.
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending_grid = pool.submit(C.grid_search, spark, fit, validation, COVER_LABEL, seed=seed)
        model = C.fit_decision_tree(train, COVER_LABEL, seed=seed)
        out.write("feature_importances", C.feature_importances(spark, model, names), read_back=False)
        out.write("tree_rules", C.tree_rules(
            spark, model, train.select(vector_to_array("features").alias("features_array")), names),
            read_back=False)
        pred_train = model.transform(train)
        pred_test = model.transform(test)
        out.write("confusion_train", M.confusion_pivot(pred_train, COVER_CLASSES, COVER_LABEL),
                  read_back=False)
        out.write("confusion_test", M.confusion_pivot(pred_test, COVER_CLASSES, COVER_LABEL),
                  read_back=False)
        rows = _metric_rows(pred_train, "default", "train") + _metric_rows(pred_test, "default", "test")
        grid = out.write("grid_results", pending_grid.result())
    report, tuned = _best_report(spark, data, grid, seed)
    report = out.write("best_model", report)
    rows.append(("tuned", "validation", "accuracy", float(report.first()["validation_accuracy"])))
    rows += _metric_rows(tuned.transform(test), "tuned", "test")
    metrics = spark.createDataFrame(rows, "model string, dataset string, metric string, value double")
    result = out.write("metrics", metrics)
    for df in (data, fit, validation):
        df.unpersist()
    return result


def train_parcel_tree(spark: SparkSession, root: str, path: str, seed: int = SEED) -> None:
    """Fit the default tree on the train side and save it in the new folder ``path``."""
    model, data, _ = _fit_default(spark, root, seed)
    model.save(path)
    data.unpersist()


def score_parcel_files(spark: SparkSession, model_path: str, files: str, outputs: RunOutputs | None = None) -> DataFrame:
    """``plot_id, prediction`` for every line of headerless CSV files, by the tree saved in ``model_path``.

    A line holds the parcel id and the features in the order that the tree was
    fitted with, all whole numbers.  Writes ``predictions``, and
    ``rejected_lines`` with the lines that do not.
    """
    out = outputs or RunOutputs(spark, "score_parcel_files")
    model = DecisionTreeClassificationModel.load(model_path)
    parsed = parse_parcel_lines(read_lines(spark, files), model.numFeatures).persist(StorageLevel.MEMORY_AND_DISK)
    out.write("rejected_lines", parsed.where("features is null").select("line"), read_back=False)
    parcels = parsed.where("features is not null").select("plot_id", array_to_vector("features").alias("features"))
    result = out.write("predictions", model.transform(parcels).select("plot_id", "prediction"))
    parsed.unpersist()
    return result


# Elevation-rule reports -----------------------------------------------------

def elevation_rule(elevation: str = "Elevation"):
    e = F.col(elevation)
    expr = None
    for low, cls in ELEVATION_RULE:
        expr = (F.when(e >= low, F.lit(float(cls))) if expr is None
                else expr.when(e >= low, F.lit(float(cls))))
    return expr.otherwise(F.lit(float(ELEVATION_RULE_ELSE)))


def _rule_predictions(spark, root) -> DataFrame:
    return _valid(spark, root).select(F.col(COVER_LABEL).alias("label"),
                                      elevation_rule().alias("prediction"))


def rule_prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the fixed elevation rule over the valid parcels."""
    return M.accuracy(_rule_predictions(spark, root))


def rule_prediction_weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Label-weighted F1 of the elevation rule."""
    return M.weighted_f1(_rule_predictions(spark, root))


def rule_confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (true class, rule prediction)."""
    return M.confusion_counts(_rule_predictions(spark, root))


def rule_confusion_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The elevation rule's confusion matrix with one column per class 1-7."""
    return M.confusion_pivot(_rule_predictions(spark, root), COVER_CLASSES)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw ``cover_plots`` table.

_FEATURES_10 = ["Elevation", "Aspect", "Slope", "Horizontal_Distance_To_Hydrology",
                "Vertical_Distance_To_Hydrology", "Horizontal_Distance_To_Roadways",
                "Hillshade_9am", "Hillshade_Noon", "Hillshade_3pm",
                "Horizontal_Distance_To_Fire_Points"]
COVER_FEATURES = (_FEATURES_10 + [f"Wilderness_Area_{i}" for i in range(4)]
                  + [f"Soil_Type_{i}" for i in range(40)])

VALID_PLOTS_SQL = f"""WITH valid AS (
  SELECT plot_id, {', '.join(COVER_FEATURES)}, Cover_Type::DOUBLE AS Cover_Type
  FROM cover_plots
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in COVER_FEATURES)}
    AND Cover_Type BETWEEN 1 AND 7
), rule AS (
  SELECT Cover_Type AS label,
    CASE WHEN Elevation >= 3340 THEN 7.0 WHEN Elevation >= 3080 THEN 1.0
         WHEN Elevation >= 2520 THEN 2.0 ELSE 3.0 END::DOUBLE AS prediction
  FROM valid
)"""

LOAD_COVER_PLOTS_SQL = VALID_PLOTS_SQL + "\nSELECT * FROM valid"
COVER_LABEL_COUNTS_SQL = VALID_PLOTS_SQL + """
SELECT Cover_Type, COUNT(*)::BIGINT AS n, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM valid) AS share
FROM valid GROUP BY Cover_Type ORDER BY n DESC, Cover_Type"""
COVER_TRAIN_TEST_SPLIT_SQL = VALID_PLOTS_SQL + """
SELECT plot_id,
  CASE WHEN ('0x' || substr(md5('42:' || plot_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.9
       THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT plot_id FROM valid)"""
ASSEMBLE_COVER_FEATURES_SQL = VALID_PLOTS_SQL + f"""
SELECT plot_id, [{', '.join(c + '::DOUBLE' for c in COVER_FEATURES)}] AS features, Cover_Type FROM valid"""
RULE_PREDICTION_ACCURACY_SQL = VALID_PLOTS_SQL + """
SELECT COUNT(*)::BIGINT AS n, AVG(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM rule"""
RULE_CONFUSION_COUNTS_SQL = VALID_PLOTS_SQL + """
SELECT label, prediction, COUNT(*)::BIGINT AS n FROM rule GROUP BY label, prediction"""
RULE_CONFUSION_PIVOT_SQL = VALID_PLOTS_SQL + "\nSELECT label, " + ", ".join(
    f"COUNT(*) FILTER (WHERE prediction = {c}.0)::BIGINT AS n_{c}" for c in range(1, 8)
) + " FROM rule GROUP BY label ORDER BY label"
RULE_PREDICTION_WEIGHTED_F1_SQL = VALID_PLOTS_SQL + """, per_class AS (
  SELECT c.label,
    COUNT(*) FILTER (WHERE r.label = c.label) AS n_label,
    COUNT(*) FILTER (WHERE r.prediction = c.label) AS n_pred,
    COUNT(*) FILTER (WHERE r.label = c.label AND r.prediction = c.label) AS tp
  FROM (SELECT DISTINCT label FROM rule) c CROSS JOIN rule r GROUP BY c.label
), f AS (
  SELECT n_label,
    CASE WHEN n_pred > 0 THEN tp::DOUBLE / n_pred ELSE 0 END AS p,
    tp::DOUBLE / n_label AS r
  FROM per_class
)
SELECT SUM(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * n_label) / SUM(n_label) AS weighted_f1
FROM f"""

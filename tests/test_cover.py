import math

import pytest
from pyspark.ml.functions import vector_to_array

from quarry.operators import classify as C
from quarry.operators import metrics as M
from quarry.plans import cover as P

from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", [
    "load_cover_plots", "cover_label_counts", "cover_train_test_split", "assemble_cover_features",
    "rule_prediction_accuracy", "rule_confusion_counts", "rule_confusion_pivot",
    "rule_prediction_weighted_f1"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder, name):
    import os
    sf001 = os.path.join(data_root, folder)
    if not os.path.isdir(sf001):
        pytest.skip("tables not present")
    df = getattr(P, name)(spark, sf001)
    assert_matches_sql(df, getattr(P, name.upper() + "_SQL"), sf001)


def test_metrics_golden(spark):
    pred = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 4.0), (3.0, 2.0)],
                                 "label double, prediction double")
    assert M.accuracy(pred).first()["accuracy"] == 0.5
    assert math.isclose(M.weighted_f1(pred).first()["weighted_f1"], 0.533333, rel_tol=1e-5)
    pivot = [tuple(r) for r in M.confusion_pivot(pred, [1, 2, 3]).collect()]
    assert pivot == [(1.0, 2, 1, 0), (2.0, 0, 1, 0), (3.0, 0, 1, 0)]
    cells = {(r.label, r.prediction): r.n for r in M.confusion_counts(pred).collect()}
    assert cells[(2.0, 4.0)] == 1


def test_tree_golden(spark):
    rows = [(float(i), 0.0, 1.0 if i < 4 else 7.0) for i in range(8)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    df = C.with_class_count(C.assemble_features(df, ["a", "b"]), "label", 8)
    model = C.fit_decision_tree(df, "label")
    leaves = C.tree_leaves(model)
    assert [leaf["tests"] for leaf in leaves] == [[(0, "<=", 3.5)], [(0, ">", 3.5)]]
    assert model.featureImportances.toArray().tolist() == [1.0, 0.0]
    pred = C.predict_classes(model, df).collect()
    assert all(len(r.probability) == 8 for r in pred)
    rules = C.tree_rules(spark, model, df.select(vector_to_array("features").alias("features_array")),
                         ["a", "b"]).orderBy("leaf").collect()
    assert [(r.conditions, r.prediction, r.n_rows) for r in rules] == [
        (["a <= 3.5"], 1.0, 4), (["a > 3.5"], 7.0, 4)]


def test_split_is_keyed_and_balanced(spark, data_root):
    root = f"{data_root}/sf0.1"
    sides = P.cover_train_test_split(spark, root)
    n = sides.count()
    test = sides.where("side = 'test'").count()
    assert n == sides.select("plot_id").distinct().count()
    assert abs(test / n - 0.1) <= 0.01
    again = {r.plot_id: r.side for r in P.cover_train_test_split(spark, root).repartition(7).collect()}
    assert again == {r.plot_id: r.side for r in sides.collect()}


def test_default_tree_invariants(spark, data_root):
    root = f"{data_root}/sf0.1"
    model, data, names = P._fit_default(spark, root)
    pred = C.predict_classes(model, data)
    for r in pred.limit(200).collect():
        assert len(r.probability) == 8
        assert math.isclose(sum(r.probability), 1.0, rel_tol=1e-9)
        best = max(r.probability)
        assert r.prediction == float(r.probability.index(best))
    acc = C.accuracy_value(pred.where("side = 'test'"), "Cover_Type")
    assert acc >= 0.85
    imp = P.C.feature_importances(spark, model, names).collect()
    assert len(imp) == 54 and math.isclose(sum(r.importance for r in imp), 1.0, rel_tol=1e-9)
    train = data.where("side = 'train'")
    rules = C.tree_rules(spark, model, train.select(vector_to_array("features").alias("features_array")), names)
    assert rules.agg({"n_rows": "sum"}).first()[0] == train.count()


def test_grid_search(spark, sf001):
    grid = P.cover_tree_grid_search(spark, sf001).collect()
    assert len(grid) == 16
    assert len({(r.impurity, r.max_depth, r.max_bins, r.min_info_gain) for r in grid}) == 16
    best = max(r.validation_accuracy for r in grid)
    assert any(r.validation_accuracy == best and r.max_depth == 20 for r in grid)
    report = P.cover_best_model_report(spark, sf001).first()
    assert report.validation_accuracy == best
    assert 0.0 <= report.test_accuracy <= 1.0


def test_job_metrics(spark, sf001):
    rows = {(r.model, r.dataset, r.metric): r.value
            for r in P.cover_type_classification_job(spark, sf001).collect()}
    assert set(rows) == {("default", "train", "accuracy"), ("default", "train", "weighted_f1"),
                         ("default", "test", "accuracy"), ("default", "test", "weighted_f1"),
                         ("tuned", "validation", "accuracy"), ("tuned", "test", "accuracy"),
                         ("tuned", "test", "weighted_f1")}


def test_tree_confusion_pivot(spark, sf001):
    rows = P.cover_tree_confusion_pivot(spark, sf001).collect()
    model, data, _ = P._fit_default(spark, sf001)
    test_rows = data.where("side = 'test'").count()
    assert sum(sum(r[1:]) for r in rows) == test_rows
    assert [r.label for r in rows] == sorted(r.label for r in rows)


def test_tree_rules_with_categorical_splits(spark):
    from pyspark.ml.feature import StringIndexer
    from pyspark.sql import functions as F
    # made-up rows: the class follows the colour, a categorical feature
    rows = [(c, float(i % 3), 1.0 if c in ("red", "blue") else 2.0)
            for i, c in enumerate(["red", "blue", "green", "grey"] * 10)]
    df = spark.createDataFrame(rows, "colour string, x double, label double")
    df = StringIndexer(inputCol="colour", outputCol="colour_idx").fit(df).transform(df)
    df = C.with_class_count(C.assemble_features(df, ["colour_idx", "x"]), "label", 3)
    model = C.fit_decision_tree(df, "label")
    leaves = C.tree_leaves(model)
    assert any(op in ("in", "not in") for leaf in leaves for _, op, _ in leaf["tests"])
    arr = df.select(vector_to_array("features").alias("features_array"))
    rules = C.tree_rules(spark, model, arr, ["colour_idx", "x"]).collect()
    assert sum(r.n_rows for r in rules) == df.count()
    assert any(" in {" in c for r in rules for c in r.conditions)
    pred = {tuple(r.features): r.prediction for r in model.transform(df).select("features", "prediction").collect()}
    for r in rules:
        assert r.prediction in set(pred.values())

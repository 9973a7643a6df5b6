"""A saved tree predicts from CSV lines what the fitted one predicts from the table."""

from pyspark.sql import functions as F

from quarry.plans.cover import cover_tree_predictions, score_parcel_files, train_parcel_tree
from quarry.plans.outputs import RunOutputs
from quarry.sources.validation import COVER_LABEL, load_cover_plots, parse_parcel_lines


def test_reloaded_tree_predicts_as_before(spark, sf0001, tmp_path):
    train_parcel_tree(spark, sf0001, str(tmp_path / "tree"))
    plots = load_cover_plots(spark.read.parquet(f"{sf0001}/cover_plots.parquet")).drop(COVER_LABEL)
    lines = plots.select(F.concat_ws(",", *plots.columns).alias("value"))
    # Lines made up for the test: too few values, no number, a fraction, a feature beyond 32 bits, an empty line.
    good = lines.first().value
    bad = [good.rsplit(",", 1)[0], good + "x", good + ".5", good.rsplit(",", 1)[0] + ",3000000000", ""]
    lines.union(spark.createDataFrame([(b,) for b in bad], "value string")).repartition(3).write.text(str(tmp_path / "csv"))
    out = RunOutputs(spark, "scoring", str(tmp_path / "run"))
    got = score_parcel_files(spark, str(tmp_path / "tree"), str(tmp_path / "csv"), out)
    expected = cover_tree_predictions(spark, sf0001).select("plot_id", "prediction")
    assert got.dtypes == [("plot_id", "bigint"), ("prediction", "double")]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(r.line for r in out.read("rejected_lines").collect()) == sorted(bad)


def test_parcel_lines(spark):
    lines = spark.createDataFrame([("5000000000,1,-2",), (" 1,2,3",), ("1,2",)], "value string")
    assert [(r.plot_id, r.features) for r in parse_parcel_lines(lines, 2).collect()] == [(5000000000, [1.0, -2.0]), (None, None), (None, None)]

"""The learned match score and its threshold against plain recomputation."""

import random

import pytest
from pyspark.ml import PipelineModel

from quarry.operators.linkage import match_probability
from quarry.operators.thresholds import best_thresholds, threshold_quality
from quarry.plans.linkage import learned_linkage_job
from quarry.plans.outputs import RunOutputs


def plain_report(rows):
    """``threshold, precision, recall, f1`` from ``(side, score, is_match)`` rows."""
    train, test = ([(s, m) for side, s, m in rows if side == name] for name in ("train", "test"))

    def counts(side, threshold):
        above = [m for s, m in side if s >= threshold]
        return sum(above), len(above), sum(m for _, m in side)

    def f1(hits, predicted, positive):
        return 2 * hits / (predicted + positive) if predicted + positive else None
    best = max({s for s, _ in train}, key=lambda t: (f1(*counts(train, t)), t))
    hits, predicted, positive = counts(test, best)
    return best, hits / predicted if predicted else None, hits / positive if positive else None, f1(hits, predicted, positive)


def test_report_follows_from_the_written_scores(spark, sf0001, tmp_path):
    out = RunOutputs(spark, "learned", str(tmp_path / "run"))
    report = {r[0]: tuple(r)[1:] for r in learned_linkage_job(spark, sf0001, outputs=out).collect()}
    scores = out.read("scores").collect()
    assert set(report) == {"sum", "learned"}
    sides = {}
    for r in scores:
        assert sides.setdefault(frozenset((r.id_1, r.id_2)), r.side) == r.side
    assert 0.05 < list(sides.values()).count("test") / len(sides) < 0.15
    for name, row in report.items():
        assert row == pytest.approx(plain_report([(r.side, r[name], r.is_match) for r in scores]))
    pairs = out.read("pairs")
    again = match_probability(PipelineModel.load(out.path("model")), pairs).select("line_no", "learned").collect()
    assert dict(map(tuple, again)) == {r.line_no: r.learned for r in scores} and pairs.count() == len(scores)


def test_learned_score_is_no_worse_than_the_sum(spark, sf001):
    f1 = {r.score: r.f1 for r in learned_linkage_job(spark, sf001).collect()}
    assert f1["learned"] >= f1["sum"] - 0.01 and f1["sum"] > 0.5


@pytest.mark.parametrize("width", [0.001, 0.3, 100.0])
def test_thresholds_over_ranges_of_any_width(spark, width):
    """Made-up scores with ties and a negative one."""
    rng = random.Random(3)
    rows = [("train" if rng.random() < 0.7 else "test", s := rng.randint(-2, 20) / 10, rng.random() < s / 2) for _ in range(300)]
    table = spark.createDataFrame([("a", *r) for r in rows], "name string, side string, score double, is_match boolean")
    thresholds = best_thresholds(table.where("side = 'train'"), width)
    assert [tuple(r)[1:] for r in threshold_quality(table.where("side = 'test'"), thresholds).collect()] == [pytest.approx(plain_report(rows))]


def test_tables_without_pairs_or_matches(spark, tmp_path):
    """Made-up lines: an empty table, and pairs that are all no match."""
    def report(name, lines):
        spark.createDataFrame(lines, "line_no long, block string, line string").write.parquet(str(tmp_path / name / "pair_lines.parquet"))
        return {r.score: tuple(r)[2:] for r in learned_linkage_job(spark, str(tmp_path / name)).collect()}
    assert report("empty", []) == {"sum": (None,) * 3, "learned": (None,) * 3}
    got = report("unmatched", [(i, "b", f"{i},{i + 1},0.5,?,0.{i % 7},?,1,0,1,0,0,FALSE") for i in range(60)])
    assert {r[1] for r in got.values()} == {None}

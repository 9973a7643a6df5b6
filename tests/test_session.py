from quarry.plans.outputs import RunOutputs
from quarry.session import ensure_checkpoint_dir, work_dir


def test_work_dirs_live_beside_the_checkpoint_folder(spark):
    ckpt = ensure_checkpoint_dir(spark)
    assert ckpt == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and "/quarry-runs/job/" in a
    assert a.startswith(ckpt.rsplit("/", 1)[0])


def test_run_outputs_round_trip(spark):
    out = RunOutputs(spark, "roundtrip")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    back = out.write("t", df)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, "b")]
    held = out.hold(df)
    assert held.is_cached
    out.release()
    assert not held.is_cached

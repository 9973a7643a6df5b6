"""Bursts of connections against SQL and a plain scan."""

import random
from datetime import datetime, timedelta

import pytest

from quarry.operators.bursts import describe_bursts, runs_in_slices, whole_runs
from quarry.plans.outputs import RunOutputs
from quarry.plans.traffic import TRAFFIC_BURSTS_SQL, traffic_bursts_job

from tests.oracle import assert_matches_sql

CONNECTIONS = "session_id long, started_at timestamp_ntz, dst_host string, src_host string, service string, flag string"


def test_bursts_equal_sql(spark, sf001, tmp_path):
    out = RunOutputs(spark, "bursts", str(tmp_path / "run"))
    bursts = traffic_bursts_job(spark, sf001, outputs=out)
    assert_matches_sql(bursts, TRAFFIC_BURSTS_SQL, sf001)
    members = out.read("burst_connections")
    assert members.count() == members.select("session_id").distinct().count() == sum(r.n_connections for r in bursts.collect()) > 0
    assert {r.reason for r in out.read("rejected_records").collect()} == {"null:started_at"}


@pytest.mark.parametrize("slice_s", [1, 3, 60])
def test_slices_do_not_divide_a_run(spark, slice_s):
    """Made-up connections around midnight, some of them exactly two seconds apart or at the same time."""
    rng = random.Random(slice_s)
    start = datetime(2024, 3, 30, 23, 58)
    rows = []
    for host in "ab":
        at = start
        for i in range(150):
            at += timedelta(milliseconds=rng.choice([0, 500, 1999, 2000, 2000, 2001]))
            rows.append((len(rows), at, host, rng.choice(["x", "y", None]), rng.choice(["s", None]), rng.choice(["S0", "REJ", "SF"])))
    runs = []
    for row in rows:
        if not runs or runs[-1][-1][2] != row[2] or row[1] - runs[-1][-1][1] > timedelta(seconds=2):
            runs.append([])
        runs[-1].append(row)
    rng.shuffle(rows)
    parts = runs_in_slices(spark.createDataFrame(rows, CONNECTIONS), slice_s=slice_s)
    whole = whole_runs(parts)
    got = describe_bursts(parts.join(whole, ["dst_host", "part_at"]).drop("n_connections"))
    distinct = lambda run, i: len({r[i] for r in run} - {None})
    expected = [(run[0][2], run[0][1], run[-1][1], len(run), distinct(run, 3), distinct(run, 4),
                 sum(r[5] == "S0" for r in run) / len(run), sum(r[5] == "REJ" for r in run) / len(run)) for run in runs]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert {(r.first_at, r.n_connections) for r in whole.collect()} == {(run[0][1], len(run)) for run in runs}


def test_no_connections(spark):
    empty = spark.createDataFrame([], CONNECTIONS)
    assert whole_runs(runs_in_slices(empty)).collect() == []

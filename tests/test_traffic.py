"""Features of the raw connection log against SQL and plain Python."""

import random
from datetime import datetime, timedelta

import pytest

from quarry.operators.traffic import traffic_features
from quarry.plans.outputs import RunOutputs
from quarry.plans.traffic import CONNECTION_TRAFFIC_FEATURES_SQL, connection_traffic_features_job
from quarry.sources.traffic import first_deliveries, rejected_records

from tests.oracle import assert_matches_sql

LOG = "log_id long, session_id long, started_at timestamp_ntz, dst_host string, service string, flag string"
START = datetime(2024, 3, 31, 1, 59, 30)  # an hour that summer time skips in some zones


def test_features_equal_sql(spark, sf001, tmp_path):
    out = RunOutputs(spark, "traffic", str(tmp_path / "run"))
    assert_matches_sql(connection_traffic_features_job(spark, sf001, out), CONNECTION_TRAFFIC_FEATURES_SQL, sf001)
    reasons = {r.reason for r in out.read("rejected_records").collect()}
    assert reasons <= {"null:started_at", "null:service"} and reasons


@pytest.mark.parametrize("slice_s", [3, 60])
def test_slices_of_a_hot_host_change_nothing(spark, slice_s):
    """Made-up connections, most of them to one host, many at the same or at whole seconds."""
    rng = random.Random(1)
    rows = [(i, i, START + timedelta(milliseconds=rng.choice([500, 1000]) * rng.randint(0, 120)),
             rng.choice("aaab"), rng.choice("xy"), rng.choice(["S0", "SF", "REJ"])) for i in range(400)]
    got = {r.session_id: r for r in traffic_features(spark.createDataFrame(rows, LOG), slice_s=slice_s).collect()}
    assert len(got) == len(rows)
    for _, session, at, host, service, _ in rows:
        near = [r for r in rows if timedelta(0) <= at - r[2] <= timedelta(seconds=2)]
        to_host, to_service = [r for r in near if r[3] == host], [r for r in near if r[4] == service]
        r = got[session]
        assert (r["count"], r.srv_count) == (len(to_host), len(to_service))
        assert r.serror_rate == sum(x[5] == "S0" for x in to_host) / len(to_host)
        assert r.srv_rerror_rate == sum(x[5] == "REJ" for x in to_service) / len(to_service)
        assert r.same_srv_rate == sum(x[4] == service for x in to_host) / len(to_host)
        assert r.srv_diff_host_rate == sum(x[3] != host for x in to_service) / len(to_service)


def test_a_repeated_delivery_counts_once_by_its_first_usable_record(spark):
    log = spark.createDataFrame([(1, 7, None, "a", "x", "SF"), (2, 7, START, "a", "x", "S0"), (3, 7, START, "b", "x", "SF"),
                                 (4, 8, START, "a", None, "SF")], LOG)
    required = ["started_at", "service"]
    assert [(r.session_id, r.log_id, r.flag) for r in first_deliveries(log, required).collect()] == [(7, 2, "S0")]
    assert sorted(map(tuple, rejected_records(log, required).collect())) == [(1, "null:started_at"), (4, "null:service")]
    assert traffic_features(log.where("false")).collect() == []

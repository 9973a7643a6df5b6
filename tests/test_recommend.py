import pytest
from pyspark.sql import Row

from quarry.operators import recommend as R
from quarry.plans import recommend as P
from quarry.sources import listening as S

from tests.oracle import assert_matches_sql


def _lines(spark, lines):
    return spark.createDataFrame([Row(line_no=i + 1, line=s) for i, s in enumerate(lines)])


def test_play_log_rules(spark):
    # odd log lines made up for the test
    lines = ["1 10 5", "1 10", "1 10 5 9", "1 10 5 ", " 1 10 5", "1  10 5", "1\t10\t5", "",
             "1 10 x5", "1 3000000000 1", "+2 -3 007"]
    got = {r.line_no: (r.user_id, r.artist_id, r.n_plays)
           for r in S.ingest_play_log(_lines(spark, lines)).collect()}
    assert got == {1: (1, 10, 5), 4: (1, 10, 5), 11: (2, -3, 7)}
    reasons = {r.line_no: r.reason for r in
               S.rejected_lines(S.parse_play_lines(_lines(spark, lines))).collect()}
    assert reasons[2] == "field_count" and reasons[9] == "not_an_integer"
    assert reasons[10] == "out_of_range"


def test_catalog_rules(spark):
    lines = ["10\t Blue Band ", "11\tA\tB", "12\t", "13", "x\tName", " 14\tName",
             "3000000000\tName", "15\tTail\r"]
    got = {r.line_no: (r.artist_id, r.name)
           for r in S.ingest_artist_catalog(_lines(spark, lines)).collect()}
    assert got == {1: (10, "Blue Band"), 2: (11, "A\tB"), 3: (12, ""), 8: (15, "Tail")}


def test_alias_rules(spark):
    lines = ["11\t10", "\t10", "11\t", "a\t10", "", "11\t12", "12\t11", "13\t14\t15", "16\t17\t"]
    got = {r.variant_id: r.canonical_id
           for r in S.ingest_artist_aliases(_lines(spark, lines)).collect()}
    assert got == {11: 12, 12: 11, 16: 17}


def test_one_hop_and_no_merge(spark):
    plays = spark.createDataFrame([(1, 1, 12, 2), (2, 1, 11, 3), (3, 2, 99, 1)],
                                  "line_no long, user_id int, artist_id int, n_plays int")
    aliases = spark.createDataFrame([(12, 11), (11, 10)], "variant_id int, canonical_id int")
    got = sorted(tuple(r) for r in R.canonicalize_ids(plays, aliases).collect())
    assert got == [(1, 1, 11, 2), (2, 1, 10, 3), (3, 2, 99, 1)]


@pytest.mark.parametrize("name", [
    "ingest_play_log", "ingest_artist_catalog", "ingest_artist_aliases", "play_id_ranges",
    "canonical_plays", "canonical_play_totals", "unresolved_alias_chains",
    "listener_activity_profile", "artist_listener_counts", "lookup_artists_by_id",
    "user_history_artists", "user_history_names", "top_artist_names", "candidate_pairs"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder, name):
    import os
    sf001 = os.path.join(data_root, folder)
    if not os.path.isdir(sf001):
        pytest.skip("tables not present")
    df = getattr(P, name)(spark, sf001)
    assert_matches_sql(df, getattr(P, name.upper() + "_SQL"), sf001)

import pytest
from pyspark.sql import Row

from quarry.operators.linkage import match_score, threshold_crosstab
from quarry.plans import linkage as L
from quarry.sources.pairs import parse_pair_lines, read_pair_blocks, rejected_pairs

from tests.oracle import assert_matches_sql

HEADER = '"id_1","id_2","cmp_fname_c1","cmp_fname_c2","cmp_lname_c1","cmp_lname_c2","cmp_sex","cmp_bd","cmp_bm","cmp_by","cmp_plz","is_match"'
GOLDEN = [
    HEADER,
    "1,2,1,?,1,?,1,1,1,1,1,TRUE",
    "3,4,0.75,0.5,1,?,1,1,1,1,?,TRUE",
    "5,6,1,?,0.5,?,1,1,0,1,0,TRUE",
    "7,8,0.25,1,?,?,0,1,1,0,0,FALSE",
    "9,10,?,?,0.25,?,1,?,?,?,0,FALSE",
    "11,12,0,?,0,?,1,0,1,0,0,FALSE",
    "",
    # odd lines made up for the test: too few fields, bad number, missing id,
    # lower-case flag, white space inside a field
    "13,14,1,?,1,?,1,1,1,1,TRUE",
    "15,16,x,?,1,?,1,1,1,1,1,TRUE",
    "?,18,1,?,1,?,1,1,1,1,1,TRUE",
    "19,20,1,?,1,?,1,1,1,1,1,true",
    "21,22, 1,?,1,?,1,1,1,1,1,TRUE",
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(
        [Row(line_no=i + 1, block="b.csv", line=s) for i, s in enumerate(GOLDEN)])


def test_parse_golden(golden):
    pairs = read_pair_blocks(golden).orderBy("line_no").collect()
    assert [p.id_1 for p in pairs] == [1, 3, 5, 7, 9, 11, 19]
    assert pairs[-1].is_match is True
    assert pairs[0].cmp_fname_c2 is None
    rejected = {r.line_no: r.reason for r in rejected_pairs(parse_pair_lines(golden)).collect()}
    assert rejected == {9: "field_count", 10: "unparsable_field", 11: "missing_required",
                        13: "unparsable_field"}


def test_scores_and_crosstab(golden):
    scored = match_score(read_pair_blocks(golden)).orderBy("line_no")
    assert [r.score for r in scored.collect()] == [5.0, 4.0, 2.5, 2.0, 0.25, 1.0, 5.0]
    tab = {(r.threshold, r.above): (r.n_true, r.n_false)
           for r in threshold_crosstab(scored).collect()}
    assert tab == {(4.0, True): (3, None), (4.0, False): (1, 3),
                   (2.0, True): (4, 1), (2.0, False): (None, 2)}


@pytest.mark.parametrize("name", [
    "read_pair_blocks", "pair_row_count", "pair_match_counts", "pair_column_summary",
    "pair_summary_long", "pair_match_scores", "pair_threshold_flags",
    "pair_threshold_crosstab", "pair_score_distribution"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder, name):
    import os
    sf001 = os.path.join(data_root, folder)
    if not os.path.isdir(sf001):
        pytest.skip("tables not present")
    df = getattr(L, name)(spark, sf001)
    assert_matches_sql(df, getattr(L, name.upper() + "_SQL"), sf001)


def test_job_matches_crosstab(spark, sf001):
    df = L.linkage_threshold_report(spark, sf001)
    assert_matches_sql(df, L.PAIR_THRESHOLD_CROSSTAB_SQL, sf001)


def test_report_from_files_binds_columns_by_name(spark, tmp_path):
    from quarry.plans.outputs import RunOutputs
    from quarry.sources.pairs import PAIR_FIELDS
    # Made-up record pairs: one file in the declared order without a header, one with its columns reversed.
    match, other = "1,2,1.0,?,1.0,?,1,1,1,1,1,TRUE", "3,4,0.5,?,0.5,?,1,0,1,1,0,FALSE"
    turned = lambda line: ",".join(reversed(line.split(",")))
    files = tmp_path / "files" / "part"
    files.mkdir(parents=True)
    header = ",".join(f'"{n}"' for n in reversed(PAIR_FIELDS))
    (files / "a.csv").write_text(f"{match}\n\n{other}\n1,2,3\n")
    (files / "b.csv").write_text("\n".join([header, turned(match), turned(match.replace("1.0", "x")), header, ""]))
    out = RunOutputs(spark, "files", str(tmp_path / "out"))
    got = L.linkage_report_from_files(spark, str(tmp_path / "files"), outputs=out).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(4.0, True, 2, None), (4.0, False, None, 1), (2.0, True, 2, 1)], key=str)
    rejected = sorted((r.file[-5:], r.line, r.reason) for r in out.read("rejected_lines").collect())
    assert rejected == [("a.csv", "1,2,3", "field_count"), ("b.csv", turned(match.replace("1.0", "x")), "unparsable_field")]
    (files / "c.csv").write_text("id_1,id_2\n1,2\n")
    with pytest.raises(ValueError, match="c.csv"):
        L.linkage_report_from_files(spark, str(tmp_path / "files"))

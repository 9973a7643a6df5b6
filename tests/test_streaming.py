import os
import tempfile

from datetime import datetime, timedelta

from pyspark.sql import Row
from quarry.streaming import pair_blocks as PB
from quarry.streaming import play_totals as PT
from quarry.streaming import traffic_minutes as TM
from quarry.streaming.tables import add_to_table, read_totals, replace_in_table

HEADER = '"id_1","id_2","cmp_fname_c1","cmp_fname_c2","cmp_lname_c1","cmp_lname_c2","cmp_sex","cmp_bd","cmp_bm","cmp_by","cmp_plz","is_match"'


def _block(name, start, data):
    return [Row(line_no=start + i, block=name, line=s) for i, s in enumerate([HEADER] + data)]


def test_pair_loader_exactly_once(spark):
    base = tempfile.mkdtemp(prefix="pairs-stream-")
    landing = os.path.join(base, "landing")
    table, rejected, ckpt = (os.path.join(base, n) for n in ("pairs", "rejected", "ckpt"))
    b1 = _block("001", 1, ["1,2,1,?,1,?,1,1,1,1,1,TRUE", "3,4,0,?,0,?,0,0,0,0,0,FALSE"])
    # the second block holds a line made up with a missing field
    b2 = _block("two.csv", 10, ["5,6,1,?,1,?,1,1,1,1,1,TRUE", "7,8,1,?,1"])
    glob = f"{landing}/*/*.parquet"
    spark.createDataFrame(b1).write.parquet(f"{landing}/a")
    PB.start_pair_block_loader(spark, landing, table, rejected, ckpt, source_glob=glob).awaitTermination()
    spark.createDataFrame(b2).write.parquet(f"{landing}/b")
    spark.createDataFrame(b1).write.parquet(f"{landing}/c")  # the first block offered again
    PB.start_pair_block_loader(spark, landing, table, rejected, ckpt, source_glob=glob).awaitTermination()
    got = sorted((r.line_no, r.block, r.id_1) for r in PB.read_pair_table(spark, table).collect())
    assert got == [(2, "001", 1), (3, "001", 3), (11, "two.csv", 5)]
    assert [r.line_no for r in spark.read.parquet(rejected).collect()] == [12]
    manifest = spark.read.parquet(table + "_manifest")
    assert {r.block for r in manifest.collect()} == {"001", "two.csv"}


def test_play_totals_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="plays-stream-")
    landing = os.path.join(base, "landing")
    table, rejected, ckpt = (os.path.join(base, n) for n in ("totals", "rejected", "ckpt"))
    aliases = spark.createDataFrame([(11, 10)], "variant_id int, canonical_id int")
    first = [Row(line_no=1, line="1 10 5"), Row(line_no=2, line="1 11 2"), Row(line_no=3, line="bad")]
    second = [Row(line_no=4, line="1 10 1"), Row(line_no=5, line="2 10 7")]
    spark.createDataFrame(first).write.parquet(f"{landing}/a")
    for q in PT.start_play_totals(spark, f"{landing}/*/*.parquet", aliases, table, rejected, ckpt):
        q.awaitTermination()
    spark.createDataFrame(second).write.parquet(f"{landing}/b")
    for q in PT.start_play_totals(spark, f"{landing}/*/*.parquet", aliases, table, rejected, ckpt):
        q.awaitTermination()
    got = sorted(tuple(r) for r in PT.current_totals(spark, table).collect())
    assert got == [(1, 10, 8, 3), (2, 10, 7, 1)]
    assert [r.line_no for r in spark.read.parquet(rejected).collect()] == [3]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    schema, table = "k string, n bigint", str(tmp_path / "t")
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    rows = lambda path: sorted(map(tuple, read_totals(spark, path, schema).collect()))
    assert rows(table) == []
    for _ in range(2):
        add_to_table(batch(("a", 1), ("b", 5)), 0, table, ["k"])
    add_to_table(batch(), 1, table, ["k"])
    for _ in range(2):
        add_to_table(batch(("a", 2), ("c", 1)), 2, table, ["k"])
    assert rows(table) == [("a", 3), ("b", 5), ("c", 1)]
    other = str(tmp_path / "r")
    for batch_id, rows_ in [(0, [("a", 1), ("b", 5)]), (1, [("a", 9)]), (1, [("a", 9)]), (3, [("b", None)])]:
        replace_in_table(batch(*rows_), batch_id, other, ["k"], buckets=2)
    assert rows(other) == [("a", 9), ("b", None)]


def test_traffic_minutes_do_not_depend_on_batches(spark, tmp_path):
    """Made-up records: repeated deliveries, late ones, one without a start time, one from a clock far ahead."""
    start = datetime(2024, 3, 31, 2, 10, 0)
    at = lambda s: start + timedelta(seconds=s)
    log = [(1, 1, at(5), at(6), "a", 10), (2, 2, at(59.999), at(70), "a", None), (3, 1, at(5), at(80), "a", 99),
           (4, 3, None, at(90), "a", 1), (5, 4, at(90000), at(95), "a", 7), (6, 5, at(0), at(3600), "b", 2),
           (7, 6, at(0), at(3601), "b", 2), (8, 2, at(61), at(100), "a", 5), (9, 6, at(0), at(110), "b", 3)]
    expected = [(start, "a", 2, 10), (start, "b", 2, 5), (start + timedelta(seconds=90000), "a", 1, 7)]
    for cuts in ([0, 9], [0, 2, 3, 9]):
        base = tmp_path / str(len(cuts))
        for lo, hi in zip(cuts, cuts[1:]):
            spark.createDataFrame(log[lo:hi], TM.LOG_SCHEMA).coalesce(1).write.parquet(f"{base}/landing/{lo}")
            for q in TM.start_traffic_minutes(spark, f"{base}/landing/*/*.parquet", f"{base}/t", f"{base}/aside", f"{base}/ckpt"):
                q.awaitTermination()
        assert sorted(map(tuple, TM.current_minutes(spark, f"{base}/t").collect())) == sorted(expected)
        aside = spark.read.parquet(f"{base}/aside").collect()
        assert sorted((r.log_id, r.reason) for r in aside) == [(4, "no_start"), (7, "late")]

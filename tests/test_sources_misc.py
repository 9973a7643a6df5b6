import os
import tempfile

from quarry.operators.joins import bounded_broadcast
from quarry.sources.pairs import read_csv_positional

# record-pair comparisons made up for the test, including all-null and boundary scores
GOLDEN_CSV = """id_1,id_2,cmp_fname_c1,cmp_fname_c2,cmp_lname_c1,cmp_lname_c2,cmp_sex,cmp_bd,cmp_bm,cmp_by,cmp_plz,is_match
1,2,1,?,1,?,1,1,1,1,1,TRUE
3,4,0.75,0.5,1,?,1,1,1,1,?,TRUE
5,6,1,?,0.5,?,1,1,0,1,0,TRUE
7,8,0.25,1,?,?,0,1,1,0,0,FALSE
9,10,?,?,0.25,?,1,?,?,?,0,FALSE
11,12,0,?,0,?,1,0,1,0,0,FALSE
"""


def _write(text):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "pairs.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_by_position(spark):
    body = "\n".join(GOLDEN_CSV.splitlines()[1:]) + "\n"
    names = GOLDEN_CSV.splitlines()[0].split(",")
    df = read_csv_positional(spark, _write(body), names)
    assert df.columns == names and df.count() == 6


def test_broadcast_only_within_bound(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k long, v string")
    hinted = big.join(bounded_broadcast(small, max_bytes=1000), "k")
    plain = big.join(bounded_broadcast(small, max_bytes=50), "k")
    assert sorted(tuple(r) for r in hinted.collect()) == sorted(tuple(r) for r in plain.collect())

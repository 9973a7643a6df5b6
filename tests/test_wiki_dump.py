"""Pages read from raw dump files, and links nested in links; all texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.text import clean_wiki_text
from quarry.plans.outputs import RunOutputs
from quarry.plans.wiki import wiki_pages_from_dump

HEAD = "<mediawiki>\n<siteinfo><sitename>w</sitename></siteinfo>\n"


def page(n, body="text", close="</text>"):
    return (f"<page>\n<title>Straße {n}</title><ns>0</ns><id>{n}</id><revision><text bytes=\"9\">{body} {n}\r\n é{close}"
            "</revision></page>\n")


def write(folder, pages, per_file):
    folder.mkdir()
    for i in range(0, len(pages), per_file):
        (folder / f"{i:03}.xml").write_bytes((HEAD + "".join(pages[i:i + per_file]) + "</mediawiki>\n").encode())
    return str(folder)


@pytest.mark.parametrize("cut", ["1000", "137", "128m"])
def test_rows_do_not_depend_on_files_and_cuts(spark, tmp_path, cut):
    pages = [page(n) if n % 7 else page(n, close="") for n in range(60)] + [page(70), page(70), page(71, "", "")]
    expected = sorted((n, f"Straße {n}", f"text {n}\n é") for n in [*(i for i in range(60) if i % 7), 70, 70])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
        for per_file in (100, 9):
            out = RunOutputs(spark, "dump", str(tmp_path / f"run{per_file}"))
            got = wiki_pages_from_dump(spark, write(tmp_path / f"in{per_file}", pages, per_file), out).collect()
            assert sorted((r.page_id, r.title, r.body.replace("\r\n", "\n")) for r in got) == expected
            assert out.read("rejected_pages").count() == 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_outside_records_is_ignored(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.xml").write_text(HEAD + page(1) + "<log>x</log>" + page(2) + "<page><title>cut off</title><revision></revision>")
    (folder / "b.xml").write_text("<mediawiki></mediawiki>")
    got = wiki_pages_from_dump(spark, str(folder), RunOutputs(spark, "dump", str(tmp_path / "run")))
    assert got.columns == ["page_id", "title", "ns", "redirect_title", "body"]
    assert sorted(r.page_id for r in got.collect()) == [1, 2]


def test_links_in_the_label_of_a_link(spark):
    cases = {
        "[[File:x.jpg|view of [[Paris, France|Paris]] now]]": "view of Paris now",
        "a [[b]] [[c|d]] [[e|f [[g|h [[i]]]] j]] k": "a b d f h i j k",
        "[[open [[x|y]]": "[[open y",
        "[[a|b [c]]] [single]": "b [c] [single]",
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, t string")
    assert [r.x for r in df.select("i", clean_wiki_text(F.col("t")).alias("x")).orderBy("i").collect()] == list(cases.values())

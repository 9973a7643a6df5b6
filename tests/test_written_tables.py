"""What the loading reports leave in their run folder."""

import pytest

from quarry.operators.text import clean_wiki_text
from quarry.plans import cover, linkage, recommend, wiki
from quarry.plans.outputs import RunOutputs
from quarry.sources.wiki import parse_page_records


@pytest.mark.parametrize("load, name, key, table", [
    (recommend.ingest_play_log, "plays", "line_no", "play_lines"),
    (recommend.ingest_artist_catalog, "catalog", "line_no", "artist_lines"),
    (linkage.read_pair_blocks, "pairs", "line_no", None),
    (cover.load_cover_plots, "plots", "plot_id", "cover_plots"),
    (wiki.extract_wiki_pages, "pages", "offset", None)])
def test_accepted_and_rejected_rows_are_written(spark, sf001, load, name, key, table):
    out = RunOutputs(spark, "test")
    result = load(spark, sf001, outputs=out)
    kept, rejected = out.read(name), out.read(f"rejected_{name}")
    assert kept.count() == result.count() > 0 and kept.columns == result.columns
    assert rejected.where("reason is null").count() == 0
    assert kept.join(rejected, key).count() == 0 or table in ("net_connections", "cover_plots")  # keys may repeat
    if table:
        assert kept.count() + rejected.count() == spark.read.parquet(f"{sf001}/{table}.parquet").count()


def test_lookup_finds_artists_with_several_names(spark, sf001):
    rows = recommend.lookup_artists_by_id(spark, sf001).collect()
    assert len({r.artist_id for r in rows}) == 3 < len(rows)


# Made-up markup with braces of every kind inside templates.
@pytest.mark.parametrize("markup, text", [
    ("a {{t|x={b}}} c", "a c"), ("a {{Infobox |\n{| class=x\n| y\n|}\n}} c", "a c"), ("a {{{1|x}}} c", "a c"),
    ("a {{t|{{u|{v}}}|w}} c", "a c"), ("a {{t|" + "x{y} " * 20_000 + "}} c", "a c"), ("a {{open c", "a {{open c")])
def test_templates_with_braces(spark, markup, text):
    df = spark.createDataFrame([(markup,)], "body string")
    assert df.select(clean_wiki_text(df["body"])).first()[0] == text


def test_pages_with_anything_after_the_root_are_malformed(spark):
    page = "<page><title>T</title><id>1</id><revision><text>x</text></revision></page>"
    rows = [(0, page), (1, page + " \n<!-- end -->"), (2, page + "junk"), (3, page + page), (4, page + "</page>")]
    parsed = parse_page_records(spark.createDataFrame(rows, "offset long, xml string"))
    assert [r.malformed for r in parsed.orderBy("offset").collect()] == [False, False, True, True, True]
    plan = parsed.where("not malformed")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") + plan.count("xmltostructs") <= 1

"""The link graph and its ranks against plain Python."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.links import article_links, follow_redirects, latest_titles, page_rank, walk_step
from quarry.plans.outputs import RunOutputs
from quarry.plans.wiki import wiki_page_rank_job
from quarry.sources.wiki import extract_wiki_pages

PAGES = "offset long, title string, redirect_title string, body string"


def plain(title):
    title = title.replace("_", " ").strip(" ")
    return title[:1].upper() + title[1:]


def plain_ranks(pages):
    """``title: (n_links, page_rank)`` by following each link and solving for the shares at once."""
    latest = {plain(p.title): p for p in sorted(pages, key=lambda p: p.offset) if p.title is not None}
    articles = sorted(t for t, p in latest.items() if p.redirect_title is None)
    place = {t: i for i, t in enumerate(articles)}
    links = set()
    for title in articles:
        for target in re.findall(r"\[\[([^\[\]|\r\n]+)(?:\||\]\])", latest[title].body):
            target, seen = plain(target.split("#")[0]), set()
            while target in latest and target not in place and target not in seen:
                seen.add(target)
                target = plain(latest[target].redirect_title)
            if target in place and target != title:
                links.add((place[title], place[target]))
    n = len(articles)
    walk = np.full((n, n), 1 / n)
    for i in {i for i, _ in links}:
        to = [b for a, b in links if a == i]
        walk[i] = 0.15 / n
        walk[i, to] += 0.85 / len(to)
    shares = np.linalg.solve(np.vstack([(walk.T - np.eye(n))[:-1], np.ones(n)]), np.eye(n)[-1])
    return {t: (sum(b == i for _, b in links), shares[i]) for t, i in place.items()}


def assert_same(got, expected):
    assert len(got) == len(expected)
    for r in got:
        n_links, share = expected[r.title]
        assert r.n_links == n_links and r.page_rank == pytest.approx(share, rel=1e-7)


def test_job_equals_solving_the_walk(spark, sf001, tmp_path):
    out = RunOutputs(spark, "ranks", str(tmp_path / "run"))
    got = wiki_page_rank_job(spark, sf001, out).collect()
    pages = extract_wiki_pages(spark.read.parquet(f"{sf001}/page_xml.parquet")).collect()
    assert_same(got, plain_ranks(pages))
    assert sum(r.page_rank for r in got) == pytest.approx(1)
    assert out.read("links").count() == sum(r.n_links for r in got) > 0


def test_links_of_odd_pages(spark):
    """Made-up pages: chains and circles of redirects, an older page of the same title, links inside labels, links to itself."""
    rows = [(1, "old_Title", None, "[[B]]"), (2, "Old Title", None, "[[b|x]] [[B#part]] [[File:x|in [[c d]] here]] [[Old title]] [[[[E]]"),
            (3, "b", None, "[[First]] [[Round]] [[old Title]] [[B]] [[no\nlink]] [[Nowhere]]"), (4, "C_d", None, "no links [[]] [[#top]]"),
            (5, "First", "second", "[[E]]"), (6, "Second", "Third_", "-"), (7, "Third", "c d", "-"), (8, "Round", "Around", "-"),
            (9, "Around", "Round", "-"), (10, "Into", "Round", "-"), (11, "E", None, "[[Into]] [[Lost]]"), (12, "Lost", "gone", "-"),
            (13, None, None, "[[E]]")]
    latest = latest_titles(spark.createDataFrame(rows, PAGES)).checkpoint()
    links = article_links(latest)
    assert sorted(map(tuple, links.collect())) == [(2, 3), (2, 4), (2, 11), (3, 2), (3, 4)]
    ranks = {r.node: r.page_rank for r in page_rank(latest.where("redirect_title is null").selectExpr("offset node"), links).collect()}
    expected = plain_ranks(spark.createDataFrame(rows, PAGES).collect())
    assert ranks == {r.offset: pytest.approx(expected[r.title][1]) for r in latest.collect() if r.title in expected}


def test_long_chains_and_empty_tables(spark):
    chain = spark.createDataFrame([(f"{i}", f"{i + 1}") for i in range(100)], "title string, target string")
    assert {tuple(r) for r in follow_redirects(chain).collect()} == {(f"{i}", "100") for i in range(100)}
    empty = latest_titles(spark.createDataFrame([], PAGES))
    assert article_links(empty).collect() == []
    assert page_rank(empty.selectExpr("offset node"), article_links(empty)).collect() == []


def test_steps_of_the_walk_broadcast_nothing(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    links = spark.createDataFrame([(1, 2, 0.85)], "node long, target long, chance double")
    step = walk_step(nodes.withColumn("page_rank", F.lit(0.5)), nodes, links, F.lit(0.5))
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
    assert {r.node: r.page_rank for r in step.collect()} == {1: 0.5, 2: pytest.approx(0.925)}

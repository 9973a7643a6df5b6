"""Records grouped into entities against a plain union-find."""

import random

from quarry.operators.components import connected_components
from quarry.operators.numbering import numbered
from quarry.plans.linkage import link_records, linked_records_job
from quarry.plans.outputs import RunOutputs


def plain_entities(records, links):
    parent = {r: r for r in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    entity = {r: find(r) for r in records}
    members = list(entity.values())
    return sorted((r, e, members.count(e)) for r, e in entity.items())


def test_entities_of_scored_pairs(spark):
    """A long chain, a star, a pair given both ways with two scores, a record paired with itself, and single records."""
    rows = [(i, i + 1, 4.5) for i in range(100, 160)] + [(7, i, 4.0) for i in range(20, 60)]
    rows += [(5, 3, 1.0), (3, 5, 4.0), (9, 9, 5.0), (11, 12, 3.9)]
    random.Random(0).shuffle(rows)
    got = link_records(spark.createDataFrame(rows, "id_1 int, id_2 int, score double"), 4.0)
    assert got.dtypes == [("record_id", "int"), ("entity_id", "int"), ("n_records", "bigint")]
    records = {r for a, b, _ in rows for r in (a, b)}
    assert sorted(map(tuple, got.collect())) == plain_entities(records, [(a, b) for a, b, s in rows if s >= 4])
    assert link_records(spark.createDataFrame([], "id_1 int, id_2 int, score double"), 4.0).collect() == []


def test_job_writes_links_and_entities(spark, sf0001, tmp_path):
    out = RunOutputs(spark, "entities", str(tmp_path / "run"))
    got = sorted(map(tuple, linked_records_job(spark, sf0001, outputs=out).collect()))
    scores, links = out.read("scores").collect(), out.read("links").collect()
    assert 0 < len(links) < len(scores) and min(r.score for r in links) >= 4.0
    assert len(links) == sum(r.score >= 4.0 for r in scores)
    assert got == plain_entities({i for r in scores for i in (r.id_1, r.id_2)}, [(r.id_1, r.id_2) for r in links])
    assert any(n > 2 for *_, n in got)


def test_components_name_every_node_once(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (2, 1), (8, 9), (4, 4), (None, 5)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]


def test_numbers_follow_the_order(spark):
    rows = spark.range(100).repartition(7)
    assert [r.n for r in numbered(rows, [rows["id"].desc()], "n").orderBy("id").collect()] == list(range(100, 0, -1))

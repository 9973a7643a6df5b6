"""Suggested aliases against comparing all pairs of names."""

import random

import pytest
from quarry.plans.outputs import RunOutputs
from quarry.plans.recommend import artist_alias_suggestions_job, artist_listener_counts
from quarry.sources import listening as S


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def is_close(a, b):
    longer = max(len(a), len(b))
    return abs(len(a) - len(b)) <= longer // 8 and edits(a, b) <= longer // 8


def edited(rng, name, n, letters):
    name = list(name)
    for _ in range(n):
        at = rng.randrange(len(name) + 1)
        name[at:at + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters)])
    return "".join(name)


def test_job_equals_comparing_all_artists(spark, sf0001, tmp_path):
    out = RunOutputs(spark, "aliases", str(tmp_path / "run"))
    got = sorted(map(tuple, artist_alias_suggestions_job(spark, sf0001, outputs=out).collect()))
    table = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    variants = {r.variant_id for r in S.ingest_artist_aliases(table("alias_lines")).collect()}
    plays = {r.artist_id: r.total_plays for r in artist_listener_counts(spark, sf0001).collect()}
    names = {}
    for r in S.ingest_artist_catalog(table("artist_lines")).collect():
        if r.name and r.artist_id not in variants:
            names.setdefault(r.artist_id, set()).add(r.name.lower())
    order = sorted(names, key=lambda a: (-plays.get(a, 0), a))
    expected = []
    for i, a in enumerate(order):
        for b in order[:i]:
            distances = [edits(x, y) for x in names[a] for y in names[b] if is_close(x, y)]
            if distances:
                expected.append((a, b, min(distances)))
                break
    assert got == sorted(expected) and got
    accepted = S.ingest_artist_aliases(out.read("alias_lines")).collect()
    assert sorted(map(tuple, accepted)) == [(a, b) for a, b, _ in got]

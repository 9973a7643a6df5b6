"""Whole jobs: their result follows from the tables that they write."""

import math

import numpy as np

from quarry.plans import recommend
from quarry.plans.outputs import RunOutputs


def test_recommendations_follow_from_the_written_tables(spark, sf0001, tmp_path):
    out = RunOutputs(spark, "test", str(tmp_path))
    plays = recommend.canonical_plays(spark, sf0001).collect()
    user = min(plays, key=lambda r: (r.user_id == recommend.DEFAULT_USER, r.line_no)).user_id
    rows = recommend.artist_recommendation_job(spark, sf0001, user, n=7, outputs=out).collect()

    canonical = dict(map(tuple, out.read("aliases").select("variant_id", "canonical_id").collect()))
    expected = sorted((r.line_no, r.user_id, canonical.get(r.artist_id, r.artist_id), r.n_plays) for r in out.read("plays").collect())
    written = out.read("canonical_plays").select("line_no", "user_id", "artist_id", "n_plays").collect()
    assert sorted(map(tuple, written)) == expected

    names = {}
    for r in out.read("catalog").collect():
        names.setdefault(r.artist_id, set()).add(r.name)
    heard = {artist for _, listener, artist, _ in expected if listener == user}
    assert {r.name for r in out.read("history_names").collect()} == {n for a in heard for n in names.get(a, ())}

    items = {r.artist_id: np.array(r.features) for r in out.read("item_factors").collect()}
    taste, = [np.array(r.features) for r in out.read("user_factors").collect() if r.user_id == user]
    assert set(items) == {artist for _, _, artist, _ in expected}
    scores = sorted((float(taste @ v) for v in items.values()), reverse=True)[:7]
    best = {r.rank: r for r in rows}
    assert sorted(best) == list(range(1, 8))
    for rank, r in best.items():
        assert math.isclose(r.score, scores[rank - 1], rel_tol=1e-4, abs_tol=1e-6)
        assert math.isclose(r.score, float(taste @ items[r.artist_id]), rel_tol=1e-4, abs_tol=1e-6)
    assert all(r.name in names.get(r.artist_id, {None}) for r in rows)

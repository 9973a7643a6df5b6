"""Hit rates on held-out pairs against a plain ranking from the written split and factors."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.operators import recommend as R
from quarry.plans.outputs import RunOutputs
from quarry.plans.recommend import recommender_holdout_job


def test_hits_follow_from_the_written_split_and_factors(spark, sf0001, tmp_path):
    out = RunOutputs(spark, "holdout", str(tmp_path / "run"))
    got = {r.model: r for r in recommender_holdout_job(spark, sf0001, outputs=out).collect()}
    known, asked = defaultdict(set), defaultdict(set)
    for user, artist, side in out.read("split").collect():
        (known if side == "train" else asked)[user].add(artist)
    assert 0.08 < sum(map(len, asked.values())) / out.read("split").count() < 0.12
    users = [u for u in asked if u in known]
    plays = Counter()
    for r in out.read("sided_plays").where("side = 'train'").collect():
        plays[r.artist_id] += r.n_plays
    chart = sorted(plays, key=lambda a: (-plays[a], a))
    factors = {name: {i: np.array(f, np.float64) for i, f in out.read(name).collect()} for name in ("user_factors", "item_factors")}
    items = np.array(sorted(factors["item_factors"]))
    table = np.stack([factors["item_factors"][i] for i in items])
    hits = Counter()
    suggested = defaultdict(list)
    for r in out.read("suggestions").orderBy("rank").collect():
        suggested[r.model, r.user_id].append(r.artist_id)
    for u in users:
        first = [a for a in chart if a not in known[u]][:5]
        assert suggested["popularity", u] == first
        scores = table @ factors["user_factors"][u]
        new = ~np.isin(items, list(known[u]))
        best = np.sort(scores[new])[::-1][:5]
        mine = suggested["factors", u]
        assert not known[u] & set(mine) and len(mine) == min(5, new.sum())
        np.testing.assert_allclose(scores[np.searchsorted(items, mine)], best, atol=1e-5)
        hits["popularity"] += len(asked[u] & set(first))
        hits["factors"] += len(asked[u] & set(mine))
    for model, r in got.items():
        n = sum(len(asked[u]) for u in users)
        assert (r.n_users, r.n_held_out, r.n_hits) == (len(users), n, hits[model])
        assert r.hit_rate == pytest.approx(hits[model] / n)
    assert set(got) == {"factors", "popularity"}


def test_unseen_items_with_equal_factors_go_by_id(spark):
    """Made-up plays: items 1 to 40 are played alike, so their scores tie."""
    plays = spark.createDataFrame([(u, i, 1) for u in (1, 2) for i in range(1, 41)] + [(3, 1, 1), (3, 2, 1), (4, 3, 1)],
                                  "user_id int, artist_id int, n_plays int")
    model = R.fit_implicit_als(plays, num_blocks=2)
    seen = plays.select("user_id", "artist_id").distinct()
    got = defaultdict(list)
    for r in R.recommend_all_unseen(model, seen, 3, tie_window=1).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r.artist_id, r.score))
    listed = {u: [(r.artist_id, r.score) for r in R.recommend_for_users(spark, model, [u], 3, seen=seen).orderBy("rank").collect()]
              for u in (1, 2, 3, 4)}
    assert got == {u: rows for u, rows in listed.items() if rows}
    assert 1 not in got and len(got[3]) == 3

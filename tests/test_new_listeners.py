"""Recommendations for listeners outside the fit against solving and ranking one by one."""

from collections import defaultdict

import numpy as np
import pytest

from quarry.operators.foldin import best_items, fold_in_users
from quarry.plans.outputs import RunOutputs
from quarry.plans.recommend import new_listener_recommendations_job


def plain_vector(plays, items, reg=0.01):
    """The minimum over all items, from the whole weighted system; ``plays`` maps items to their total plays."""
    n = np.array([plays.get(i, 0) for i in items])
    table = np.array(list(items.values()), np.float64)
    weight = 1 + np.abs(n)
    return np.linalg.solve(table.T @ (table * weight[:, None]) + reg * (n > 0).sum() * np.eye(table.shape[1]), table.T @ (weight * (n > 0)))


def test_job_follows_from_the_written_split_and_factors(spark, sf0001, tmp_path):
    out = RunOutputs(spark, "new", str(tmp_path / "run"))
    got = defaultdict(list)
    for r in new_listener_recommendations_job(spark, sf0001, outputs=out).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r["rank"], r.artist_id, r.score))
    sides = dict(map(tuple, out.read("split").collect()))
    assert 0.03 < list(sides.values()).count("new") / len(sides) < 0.2
    items = {r.artist_id: r.features for r in out.read("item_factors").collect()}
    plays = defaultdict(lambda: defaultdict(int))
    for r in out.read("canonical_plays").collect():
        plays[r.user_id][r.artist_id] += r.n_plays
    assert set(items) == {a for u in plays if sides[u] == "known" for a in plays[u]}
    vectors = dict(map(tuple, out.read("new_user_factors").collect()))
    asked = {u for u in plays if sides[u] == "new" and any(n > 0 and a in items for a, n in plays[u].items())}
    assert set(got) == set(vectors) == asked
    for u in asked:
        x = plain_vector(plays[u], items)
        np.testing.assert_allclose(vectors[u], x, rtol=1e-6, atol=1e-9)
        scores = {a: float(np.dot(x, np.array(y, np.float64))) for a, y in items.items()}
        best = sorted(scores.values(), reverse=True)[:5]
        assert [r for r, *_ in got[u]] == [1, 2, 3, 4, 5] and len({a for _, a, _ in got[u]}) == 5
        np.testing.assert_allclose([scores[a] for _, a, _ in got[u]], best, rtol=1e-5)
        np.testing.assert_allclose([s for *_, s in got[u]], best, rtol=1e-5)


def test_plays_of_unknown_items_and_counts_below_one(spark):
    """Made-up totals: user 2 knows only an item without factors, user 3 only counts of zero and below."""
    items = {1: [1.0, 0.5], 2: [-0.25, 1.0], 3: [0.5, 0.5]}
    totals = [(1, 1, 3), (1, 2, -2), (1, 3, 0), (1, 9, 50), (2, 9, 1), (3, 1, 0), (3, 2, -4)]
    got = fold_in_users(spark.createDataFrame(totals, "user_id int, artist_id int, total_plays long"),
                        spark.createDataFrame(list(items.items()), "artist_id int, features array<float>"), rank=2).collect()
    assert [(r.user_id, r.features) for r in got] == [(1, pytest.approx(list(plain_vector({1: 3, 2: -2}, items))))]


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_best_items_of_any_blocks(spark, block_rows):
    """Made-up vectors of whole numbers, so that many scores tie."""
    rng = np.random.default_rng(0)
    users, items = ({i: rng.integers(-2, 3, 3).astype(float).tolist() for i in range(n)} for n in (11, 40))
    table = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} int, features array<double>")
    got = best_items(table(users, "user_id"), table(items, "artist_id"), 5, block_rows=block_rows)
    score = lambda u, i: float(np.dot(users[u], items[i]))
    expected = [(u, rank, i, score(u, i)) for u in users
                for rank, i in enumerate(sorted(items, key=lambda i: (-score(u, i), i))[:5], 1)]
    assert sorted(map(tuple, got.collect())) == expected
    assert best_items(table(users, "user_id").where("false"), table(items, "artist_id")).collect() == []

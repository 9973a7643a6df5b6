"""Recommendations for new users from saved item factors, without fitting again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.recommend import top_n_per_key

BLOCK_ROWS = 4096


def _upper_products(vector: str, rank: int) -> list:
    """The products of all pairs of entries of ``vector``, the second not before the first."""
    at = lambda i: F.get(F.col(vector), F.lit(i)).cast("double")
    return [at(i) * at(j) for i in range(rank) for j in range(i, rank)]


def fold_in_users(totals: DataFrame, items: DataFrame, rank: int, reg: float = 0.01, alpha: float = 1.0,
                  user_col: str = "user_id", item_col: str = "artist_id") -> DataFrame:
    """``user_col, features``: the vector of each user that suits the given item vectors best.

    ``totals`` has one ``user_col, item_col, total_plays`` row per pair, and
    ``items`` has ``item_col, features``.  For n plays of an item and p = 1 if n
    is positive, else 0, the vector x minimises the sum over all items y of
    (1 + alpha |n|) (p - x.y)^2, plus reg times |x|^2 for each item with
    positive n.  Users without such an item are left out.

    Each user's equations are sums over the items played, which Spark adds up
    per task before the shuffle; the items not played are the same for all.
    """
    played = totals.where("total_plays != 0").join(items, item_col)
    weight = F.lit(alpha) * F.abs("total_plays")
    liked = F.col("total_plays") > 0
    at = lambda i: F.get(F.col("features"), F.lit(i)).cast("double")
    sums = played.groupBy(user_col).agg(
        F.count_if(liked).alias("n_liked"),
        F.array(*[F.sum(weight * p) for p in _upper_products("features", rank)]).alias("products"),
        F.array(*[F.sum(F.when(liked, (1 + weight) * at(i)).otherwise(0.0)) for i in range(rank)]).alias("wanted"))
    upper = np.triu_indices(rank)
    common = items.agg(F.array(*[F.coalesce(F.sum(p), F.lit(0.0)) for p in _upper_products("features", rank)])).first()[0]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.zeros((len(batch), rank, rank))
                matrix[:, upper[0], upper[1]] = matrix[:, upper[1], upper[0]] = np.stack(batch["products"]) + common
                matrix += reg * batch["n_liked"].to_numpy()[:, None, None] * np.eye(rank)
                vectors = np.linalg.solve(matrix, np.stack(batch["wanted"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({user_col: batch[user_col], "features": list(vectors)})
    return sums.where("n_liked > 0").mapInPandas(solve, f"{user_col} {totals.schema[user_col].dataType.simpleString()}, features array<double>")


def _blocks(vectors: DataFrame, id_col: str, prefix: str, block_rows: int) -> DataFrame:
    """The rows dealt into blocks of about ``block_rows``, each one row with two arrays."""
    n = -(-vectors.count() // block_rows) or 1
    return (vectors.groupBy(F.pmod(F.xxhash64(id_col), F.lit(n)).alias("block"))
            .agg(F.collect_list(F.struct(id_col, "features")).alias("rows"))
            .select(F.col(f"rows.{id_col}").alias(f"{prefix}_ids"), F.flatten("rows.features").alias(f"{prefix}_features")))


def best_items(users: DataFrame, items: DataFrame, n: int = 5, user_col: str = "user_id", item_col: str = "artist_id",
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``user_col, rank, item_col, score``: the ``n`` items with the greatest dot product for each user.

    Both sides have ``features`` of the same length.  Blocks of users meet
    blocks of items, and each meeting hands on only the ``n`` best items per
    user.  Ties go to the smaller item id.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                order = np.argsort(row.item_ids)
                ids = row.item_ids[order]
                scores = row.user_features.reshape(len(row.user_ids), -1) @ row.item_features.reshape(len(ids), -1)[order].T
                everyone = np.arange(len(scores))
                for _ in range(min(n, len(ids))):
                    best = scores.argmax(axis=1)  # the first, so the smallest id, of equal scores
                    yield pd.DataFrame({user_col: row.user_ids, item_col: ids[best], "score": scores[everyone, best]})
                    scores[everyone, best] = -np.inf
    doubles = lambda df, id_col: df.select(id_col, F.col("features").cast("array<double>").alias("features"))
    pairs = (_blocks(doubles(users, user_col), user_col, "user", block_rows)
             .crossJoin(_blocks(doubles(items, item_col), item_col, "item", block_rows)))
    types = [f"{c} {df.schema[c].dataType.simpleString()}" for df, c in ((users, user_col), (items, item_col))]
    best = pairs.mapInPandas(score, f"{', '.join(types)}, score double")
    return top_n_per_key(best, user_col, "score", item_col, n).select(user_col, F.col("rank").cast("int"), item_col, "score")

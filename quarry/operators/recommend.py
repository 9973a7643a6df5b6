"""Implicit-feedback recommendation: alias resolution, ALS fit and ranking."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import array_dot
from quarry.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast
from quarry.operators.numbering import numbered


def canonicalize_ids(plays: DataFrame, aliases: DataFrame, item_col: str = "artist_id",
                     max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Replace an aliased item id by its canonical id, one hop; rows are not merged.

    ``aliases`` holds ``variant_id, canonical_id`` with one row per variant.
    It is a small lookup table, so it is broadcast when its size allows and
    the play log is never shuffled for this join.
    """
    lookup = bounded_broadcast(aliases.select("variant_id", "canonical_id"), max_broadcast_bytes)
    joined = plays.join(lookup, plays[item_col] == lookup["variant_id"], "left")
    cols = [F.coalesce("canonical_id", item_col).alias(item_col) if c == item_col else F.col(c)
            for c in plays.columns]
    return joined.select(*cols)


def alias_chains(aliases: DataFrame) -> DataFrame:
    """Aliases whose target is itself a variant: ``variant_id, canonical_id, next_id``."""
    nxt = aliases.select(F.col("variant_id").alias("_v"), F.col("canonical_id").alias("next_id"))
    return (aliases.join(nxt, aliases["canonical_id"] == nxt["_v"], "inner")
            .select("variant_id", "canonical_id", "next_id"))


def play_totals(plays: DataFrame, keys: Sequence[str] = ("user_id", "artist_id")) -> DataFrame:
    """Sum of plays and number of lines per key (64-bit)."""
    return plays.groupBy(*keys).agg(
        F.sum(F.col("n_plays").cast("bigint")).alias("total_plays"),
        F.count(F.lit(1)).alias("n_lines"))


def fit_implicit_als(plays: DataFrame, user_col: str = "user_id", item_col: str = "artist_id",
                     rating_col: str = "n_plays", rank: int = 10, reg: float = 0.01,
                     alpha: float = 1.0, max_iter: int = 5, seed: int = 42,
                     num_blocks: int | None = None) -> ALSModel:
    """Factorise play counts as implicit feedback (confidence 1 + alpha * count).

    Rows are not merged: a repeated (user, item) contributes each time.
    """
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True,
              userCol=user_col, itemCol=item_col, ratingCol=rating_col, seed=seed,
              coldStartStrategy="nan", intermediateStorageLevel="MEMORY_AND_DISK",
              finalStorageLevel="MEMORY_AND_DISK")
    if num_blocks:
        als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    data = plays.select(user_col, item_col, F.col(rating_col).cast("float").alias(rating_col))
    return als.fit(data)


def item_factors(model: ALSModel, item_col: str = "artist_id") -> DataFrame:
    return model.itemFactors.select(F.col("id").alias(item_col), "features")


def user_factors(model: ALSModel, user_col: str = "user_id") -> DataFrame:
    return model.userFactors.select(F.col("id").alias(user_col), "features")


def score_pairs(model: ALSModel, pairs: DataFrame, name: str = "prediction") -> DataFrame:
    """Predicted preference (float dot product of the factors) for each pair."""
    return model.transform(pairs).withColumnRenamed("prediction", name)


def _users_frame(spark: SparkSession, users: Sequence[int], user_col: str) -> DataFrame:
    return spark.createDataFrame([(int(u),) for u in dict.fromkeys(users)], f"{user_col} int")


def candidate_pairs(spark: SparkSession, users: Sequence[int], items: DataFrame,
                    user_col: str = "user_id", item_col: str = "artist_id") -> DataFrame:
    """Every listed user paired with every item of ``items``.

    The user list is a parameter held by the caller, so it is the broadcast
    side; the item table streams through once.
    """
    listed = F.broadcast(_users_frame(spark, users, user_col))
    return items.select(item_col).distinct().crossJoin(listed).select(user_col, item_col)


def top_n_per_key(scored: DataFrame, key: str, score: str, tiebreak: str, n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The ``n`` best rows per key, ranked 1..n by score descending, then tiebreak.

    The row_number filter lets Spark keep only n rows per key in each task
    before the shuffle, so a hot key never ships its whole group.
    """
    w = Window.partitionBy(key).orderBy(F.desc(score), F.asc(tiebreak))
    return (scored.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


# Listed users whose factors are broadcast together; longer lists go in chunks.
MAX_BROADCAST_USERS = 10_000


def _rank_items(ufac: DataFrame, ifac: DataFrame, n: int, user_col: str, item_col: str,
                had: DataFrame | None = None) -> DataFrame:
    """The ``n`` best items of ``ifac`` for every user of ``ufac``, without the distinct pairs in ``had``.

    With ``had``, the best items are kept first, as many more as any user
    has, so that only they meet the pairs to leave out.
    """
    most = had.groupBy(user_col).count().agg(F.max("count")).first()[0] or 0 if had is not None else 0
    scored = (ifac.select(item_col, F.col("features").alias("ifeat"))
              .crossJoin(ufac.select(user_col, F.col("features").alias("ufeat")))
              .select(user_col, item_col, array_dot("ufeat", "ifeat").cast("float").alias("score")))
    if had is not None:
        scored = top_n_per_key(scored, user_col, "score", item_col, n + most).drop("rank")
        scored = scored.join(had, [user_col, item_col], "left_anti")
    return (top_n_per_key(scored, user_col, "score", item_col, n)
            .select(user_col, F.col("rank").cast("int"), item_col, "score"))


def _recommend_chunk(spark: SparkSession, model: ALSModel, users: Sequence[int], n: int,
                     seen: DataFrame | None, user_col: str, item_col: str) -> DataFrame:
    listed = F.broadcast(_users_frame(spark, users, user_col))
    ufac = F.broadcast(user_factors(model, user_col).join(listed, user_col, "left_semi"))
    had = None
    if seen is not None:
        had = seen.join(listed, user_col, "left_semi").select(user_col, item_col).distinct()
    return _rank_items(ufac, item_factors(model, item_col), n, user_col, item_col, had)


def recommend_for_users(spark: SparkSession, model: ALSModel, users: Sequence[int], n: int = 5,
                        seen: DataFrame | None = None, user_col: str = "user_id",
                        item_col: str = "artist_id",
                        chunk_size: int = MAX_BROADCAST_USERS) -> DataFrame:
    """Top ``n`` items for each listed user known to the model.

    Each listed user's factors meet every item factor once; scores are the
    float dot products and ties go to the smaller item id.  With ``seen``
    (``user_col, item_col`` rows), items the user already has are excluded.
    The listed users' factors are the broadcast side, so a long list is
    handled ``chunk_size`` users at a time.
    """
    distinct = list(dict.fromkeys(int(u) for u in users))
    chunks = [distinct[i:i + chunk_size] for i in range(0, len(distinct), chunk_size)] or [[]]
    parts = [_recommend_chunk(spark, model, c, n, seen, user_col, item_col) for c in chunks]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Vectors that are compared together, as one matrix.
BLOCK_ROWS = 4096


def _blocks(rows: DataFrame, block: Column, side: str, id_col: str, *more: Column) -> DataFrame:
    """The rows of each ``block`` as one row: their ids, vectors end to end, and ``more`` aggregates of ``_rows``."""
    return (rows.groupBy(block.cast("bigint").alias(f"{side}_block")).agg(F.collect_list(F.struct("*")).alias("_rows"))
            .select(F.col(f"_rows.{id_col}").alias(f"{side}_ids"), F.flatten("_rows.features").alias(f"{side}_features"), *more))


def _best_in_blocks(pairs: DataFrame, n: int, schema: str) -> DataFrame:
    """The ``n`` best unseen items of an item block for each user of the user block beside it, if they reach ``least``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            order = np.argsort(row.item_ids)
            ids, users, least = row.item_ids[order], row.user_ids, row.least
            vectors = row.item_features.reshape(len(ids), -1)[order].astype(np.float64)
            scores = (row.user_features.reshape(len(users), -1).astype(np.float64) @ vectors.T).astype(np.float32)
            place = np.minimum(np.searchsorted(ids, row.seen), len(ids) - 1)
            here = ids[place] == row.seen
            scores[np.repeat(np.arange(len(users)), row.n_seen)[here], place[here]] = -np.inf
            for _ in range(min(n, len(ids))):
                best = scores.argmax(axis=1)  # the first, so the smallest id, of equal scores
                top = scores[np.arange(len(users)), best]
                good = (top >= least) & (top > -np.inf)
                if not good.all():
                    users, least, scores, best, top = users[good], least[good], scores[good], best[good], top[good]
                if not len(users):
                    break
                yield pd.DataFrame(dict(zip(names, (users, ids[best], top))))
                scores[np.arange(len(users)), best] = -np.inf
    return pairs.mapInPandas(score, schema)


def _best_items(ufac: DataFrame, ifac: DataFrame, n: int, user_col: str, item_col: str, seen: DataFrame | None = None,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``n`` best items of ``ifac`` for every user of ``ufac``, without the distinct pairs in ``seen``.

    A score is at most the product of both vectors' lengths.  So every user
    first meets the longest items, and then only those of the others that are
    long enough to reach the n-th score found.  Ties go to the smaller item id.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    items = numbered(ifac.select(item_col, "features", length.alias("length")), [F.desc("length"), F.asc(item_col)], "place")
    users = ufac.select(user_col, "features", length.alias("length"))
    schema = f"{user_col} {ufac.schema[user_col].dataType.simpleString()}, {item_col} {ifac.schema[item_col].dataType.simpleString()}, score float"

    def meet(users: DataFrame, block: Column, items: DataFrame, item_blocks: DataFrame) -> DataFrame:
        none = F.array().cast(f"array<{ifac.schema[item_col].dataType.simpleString()}>")
        if seen is None:
            users = users.withColumn("seen", none)
        else:
            had = (seen.join(items.select(item_col), item_col, "left_semi").groupBy(user_col)
                   .agg(F.collect_list(item_col).alias("seen")))
            users = users.join(had, user_col, "left").withColumn("seen", F.coalesce("seen", none))
        user_blocks = _blocks(users, block, "user", user_col, F.col("_rows.least").alias("least"),
                              F.flatten("_rows.seen").alias("seen"), F.transform("_rows.seen", F.size).alias("n_seen"),
                              F.array_min("_rows.reach").alias("reach"))
        return _best_in_blocks(user_blocks.join(item_blocks, F.col("longest") >= F.col("reach")), n, schema)

    item_block = lambda rows: _blocks(rows, F.floor((F.col("place") - 1) / block_rows), "item", item_col,
                                      F.array_max("_rows.length").alias("longest"))
    longest = items.where(F.col("place") <= block_rows)
    n_blocks = -(-users.count() // block_rows) or 1
    everyone = users.withColumns({"least": F.lit(float("-inf")).cast("float"), "reach": F.lit(0.0)})
    first = meet(everyone, F.pmod(F.xxhash64(user_col), F.lit(n_blocks)), longest, F.broadcast(item_block(longest))).checkpoint()

    # The n-th score so far, and the length from which an item may reach it; a little less, as scores are rounded.
    least = first.groupBy(user_col).agg(F.when(F.count("*") >= n, F.min("score")).alias("least"))
    reach = F.when((F.col("least") > 0) & (F.col("length") > 0), F.col("least") / F.col("length") * (1 - 1e-6))
    others = items.where(F.col("place") > block_rows)
    most = others.agg(F.max("length")).first()[0]
    if most is None:
        open_users = None
    else:
        open_users = numbered(users.join(least, user_col, "left").withColumns({
            "least": F.coalesce("least", F.lit(float("-inf")).cast("float")), "reach": F.coalesce(reach, F.lit(0.0))})
            .where(F.col("reach") <= most), [F.col("reach")], "user_place")
    lowest = open_users.agg(F.min("reach")).first()[0] if open_users is not None else None
    if lowest is not None:
        near = bounded_broadcast(others.where(F.col("length") >= lowest))
        more = meet(open_users, F.floor((F.col("user_place") - 1) / block_rows), near, bounded_broadcast(item_block(near)))
        first = first.unionByName(more)
    return top_n_per_key(first, user_col, "score", item_col, n).select(user_col, F.col("rank").cast("int"), item_col, "score")


def recommend_all(model: ALSModel, n: int = 5, user_col: str = "user_id",
                  item_col: str = "artist_id", tie_window: int = 5) -> DataFrame:
    """Top ``n`` items for every user, ties to the smaller item id.

    Ties are exact however many items share a score; ``tie_window`` has no
    effect and is kept for callers that pass it.
    """
    return _best_items(user_factors(model, user_col), item_factors(model, item_col), n, user_col, item_col)


def recommend_all_unseen(model: ALSModel, seen: DataFrame, n: int = 5, user_col: str = "user_id",
                         item_col: str = "artist_id", tie_window: int = 5) -> DataFrame:
    """Top ``n`` items for every user of ``seen`` among the items that the user has not seen.

    ``seen`` holds distinct ``user_col, item_col`` rows.  Ties go to the
    smaller item id, as in :func:`recommend_all`.
    """
    users = user_factors(model, user_col).join(seen.select(user_col).distinct(), user_col, "left_semi")
    return _best_items(users, item_factors(model, item_col), n, user_col, item_col, seen)


def popular_unseen(totals: DataFrame, seen: DataFrame, n: int = 5, user_col: str = "user_id",
                   item_col: str = "artist_id") -> DataFrame:
    """The ``n`` most played items that each user of ``seen`` has not seen, ties to the smaller id.

    ``totals`` holds one ``item_col, total_plays`` row per item.  A user with
    h seen items finds ``n`` new ones among the ``n + h`` most played, so the
    lists together are about as long as ``seen``.
    """
    charts = bounded_broadcast(numbered(totals.select(item_col, "total_plays"), [F.desc("total_plays"), F.asc(item_col)], "place"))
    places = (seen.groupBy(user_col).agg((F.count("*") + n).alias("_last"))
              .select(user_col, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_last"))).alias("place")))
    fresh = places.join(charts, "place").join(seen, [user_col, item_col], "left_anti")
    return (top_n_per_key(fresh, user_col, "total_plays", item_col, n)
            .select(user_col, F.col("rank").cast("int"), item_col, F.col("total_plays").cast("float").alias("score")))

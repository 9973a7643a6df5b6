"""Exact top-k search by inner product with the threshold algorithm.

Candidates are kept in one sorted list per dimension.  For a query the lists
are read in parallel from the end that helps its score; each vector that turns
up is scored in full.  No vector that is still unseen can score more than the
values now at the front of all lists would together, so the search stops once
the k-th best score is above that bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
FIRST_DEPTH = 16
LONG = np.iinfo(np.int64)


class SortedLists:
    """The vectors of one block, each dimension sorted."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, axis=0)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to smaller ids, without the query's own."""
        n, up, down = len(self.ids), np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        unseen = self.ids != query_id
        best, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        depth, front = 0, min(n, max(FIRST_DEPTH, k))
        while True:
            new = np.zeros(n, bool)
            new[self.lists[n - front:n - depth, up].ravel()] = True
            new[self.lists[depth:front, down].ravel()] = True
            if front == n:
                new[:] = True  # every list is read to its end, also those that add nothing to the score
            new = np.flatnonzero(new & unseen)
            unseen[new] = False
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(best) > k:
                keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
                keep = keep[np.lexsort((best[keep], -scores[keep]))][:k]
                best, scores = best[keep], scores[keep]
            bound = self.values[n - front, up] @ query[up] + self.values[front - 1, down] @ query[down]
            if front == n or (len(best) >= k and scores.min() > bound):
                order = np.lexsort((best, -scores))
                return self.ids[best[order]], scores[order]
            depth, front = front, min(n, front * 4)


def _search_block(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        wanted, vectors = np.stack(queries["vector"]), np.stack(candidates["vector"])
        largest = float(np.abs(wanted.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
        # Doubles hold these integers exactly up to 2^53; beyond it Python's own integers take over.
        kind = float if largest * max(1, wanted.shape[1]) < 2 ** 53 else object
        lists = SortedLists(candidates["vec_id"].to_numpy(), vectors.astype(kind))
        found = []
        for query_id, query in zip(queries["query_id"], wanted.astype(kind)):
            ids, scores = lists.search(query_id, query, k)
            found += [(query_id, i, min(max(int(s), LONG.min), LONG.max)) for i, s in zip(ids, scores)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")
    return search


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the largest inner product for each query.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.
    Ties go to the smaller ``vec_id``; a query never finds its own id, and
    gets fewer rows if there are fewer candidates.  Only vectors of the same
    length are compared.  Rows with a null id or vector take no part; repeated
    queries are answered once.  A score beyond 64 bits is given as the largest
    or smallest such number.

    Queries and candidates are dealt into blocks of bounded size and each pair
    of blocks is searched by itself, so work is spread evenly whatever the
    vectors are and no task holds more than two blocks.
    """
    ready = [df.select("vec_id", "vector", F.size("vector").alias("width")).where("vec_id is not null and vector is not null")
             for df in (queries, candidates)]
    ready[0] = ready[0].dropDuplicates(["vec_id"])
    n_queries, n_candidates = (df.count() for df in ready)
    query_blocks, blocks = 1 + n_queries // BLOCK_QUERIES, 1 + n_candidates // BLOCK_VECTORS
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (ready[0].withColumn("query_block", deal(query_blocks)).withColumn("block", each(blocks))
             .withColumnRenamed("vec_id", "query_id"))
    held = ready[1].withColumn("block", deal(blocks)).withColumn("query_block", each(query_blocks))
    key = ["width", "query_block", "block"]
    found = (asked.groupBy(*key).cogroup(held.groupBy(*key))
             .applyInPandas(_search_block(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """A vector's components times ``scale``, rounded down; null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = (spark.read.parquet(table_path(root, "embeddings"))
               .select("vec_id", whole_numbers("embedding").alias("vector")))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)

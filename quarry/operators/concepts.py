"""Latent concepts: the truncated singular value decomposition of a document-term matrix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Concepts weaker than this share of the strongest are left out.
LEAST_SHARE = 1e-4


def tfidf_rows(docs: DataFrame, vocabulary: Sequence[str], terms: str = "terms") -> DataFrame:
    """The sparse TF-IDF vector of every document as the only column ``features``."""
    counts = CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol=terms, outputCol="tf").transform(docs)
    return IDF(inputCol="tf", outputCol="features").fit(counts).transform(counts).select("features")


def strongest_concepts(rows: DataFrame, k: int, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` singular values, greatest first, and the right singular vectors as columns.

    The matrix stays distributed; only the ``k`` vectors, which are as long as
    the vocabulary, come to the driver.  A vector's sign makes its entry of
    largest magnitude positive.
    """
    rows = MLUtils.convertVectorColumnsFromML(rows, "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = RowMatrix(rows).computeSVD(min(k, n_terms), rCond=LEAST_SHARE)
        values, vectors = found.s.toArray(), found.V.toArray()
    finally:
        rows.unpersist()
    keep = values > LEAST_SHARE * values.max(initial=0)
    values, vectors = values[keep], vectors[:, keep]
    largest = np.abs(vectors).argmax(axis=0)
    return values, vectors * np.sign(vectors[largest, np.arange(len(values))])


def document_concepts(weights: DataFrame, term_vectors: DataFrame, values: Sequence[float], key: str) -> DataFrame:
    """``key, concept, weight``: the left singular vectors, from the matrix entries and the right ones.

    ``weights`` has ``key, term_id, weight``; ``term_vectors`` has one row
    ``term_id, entries`` per term and is as small as the vocabulary.
    """
    parts = [F.sum(F.col("weight") * F.col("entries")[i]) / F.lit(float(v)) for i, v in enumerate(values)]
    sums = (weights.join(F.broadcast(term_vectors), "term_id").groupBy(key)
            .agg(*[p.alias(f"c{i}") for i, p in enumerate(parts)]))
    return (sums.select(key, F.posexplode(F.array(*[f"c{i}" for i in range(len(parts))])).alias("place", "weight"))
            .select(key, (F.col("place") + 1).alias("concept"), "weight"))

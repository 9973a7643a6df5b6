import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from quarry.operators.metrics import silhouette


def _brute_silhouette(x, labels):
    x = np.asarray(x, dtype=np.float64)
    labels = np.asarray(labels)
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        m = own.sum()
        if m == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (m - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_golden(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([v]), c) for v, c in [(0.0, 0), (1.0, 0), (10.0, 1), (11.0, 1)]],
                               ["features", "cluster"])
    assert math.isclose(silhouette(df, "features", "cluster"), 0.989950, rel_tol=1e-5)
    df2 = spark.createDataFrame([(Vectors.dense([v]), c) for v, c in [(0.0, 0), (1.0, 0), (10.0, 1)]],
                                ["features", "cluster"])
    assert math.isclose(silhouette(df2, "features", "cluster"), 0.659218, rel_tol=1e-5)


def _vectors(spark, x):
    return spark.createDataFrame([(list(map(float, r)),) for r in x], "x array<double>").select(array_to_vector("x").alias("features"))

"""Repeatable random splits keyed on a row id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_uniform(key: Column | str, seed: int = 42, salt: str = "") -> Column:
    """A value in [0, 1) from the first 32 bits of ``md5('<seed>[:<salt>]:<key>')``.

    It depends only on the key and seed, never on partitioning or row order,
    so rows sharing a key always land on the same side.
    """
    key = F.col(key) if isinstance(key, str) else key
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_sides(df: DataFrame, key: str, weights: Sequence[float] = (0.9, 0.1),
                names: Sequence[str] = ("train", "test"), seed: int = 42, salt: str = "",
                side_col: str = "side") -> DataFrame:
    """Add ``side``: the name of the weight bucket the key's uniform value falls in."""
    total = float(sum(weights))
    u = key_uniform(key, seed, salt)
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(side_col, expr)


def train_test_split(df: DataFrame, key: str, weights=(0.9, 0.1), seed: int = 42,
                     salt: str = "") -> tuple[DataFrame, DataFrame]:
    sided = split_sides(df, key, weights, ("train", "test"), seed, salt)
    return (sided.where(F.col("side") == "train").drop("side"),
            sided.where(F.col("side") == "test").drop("side"))

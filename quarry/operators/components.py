"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _attach_to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """One star step: neighbours of each node are linked to its smallest neighbour.

    ``upward`` moves the larger neighbours of every node, otherwise the
    smaller ones and the node itself.  Both keep the components.
    """
    both = edges if not upward else edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = both.join(smallest, "a")
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(smallest.select("a", F.col("low").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edge columns ``a`` and ``b``.

    The component is the smallest node that can be reached.  Large and small
    star steps alternate until the edges no longer change, which takes few
    rounds even for long chains; only edges are shuffled, and a node with very
    many neighbours is aggregated before the shuffle.  Each round is
    checkpointed.  Self-links and rows with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a > b").distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                            F.expr("sum(cast(xxhash64(b, a) as decimal(20, 0)))")).first()
        if state == seen:
            break
        seen = state
        current = _attach_to_smallest(_attach_to_smallest(current, True), False).checkpoint()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))

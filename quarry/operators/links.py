"""The link graph of wiki pages and the long-run shares of a walk on it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

# The target of [[target]] or [[target|label]].
LINK = r"\[\[([^\[\]|\r\n]++)(?:\||\]\])"


def plain_title(title: Column) -> Column:
    """A title as links find it: spaces for underscores, none outside, the first character in upper case."""
    title = F.trim(F.translate(title, "_", " "))
    return F.concat(F.upper(F.substring(title, 1, 1)), F.substring(title, 2, 2**31 - 1))


def link_targets(body: Column) -> Column:
    """The distinct titles that a page's markup links to, without sections."""
    found = F.regexp_extract_all(body, F.lit(LINK), F.lit(1))
    return F.array_distinct(F.transform(found, lambda t: plain_title(F.substring_index(t, "#", 1))))


def latest_titles(pages: DataFrame) -> DataFrame:
    """``offset, title, redirect_title, targets`` of the last page of each title; pages without a title are left out."""
    titled = pages.where(F.col("title").isNotNull()).select(
        "offset", plain_title(F.col("title")).alias("title"), plain_title(F.col("redirect_title")).alias("redirect_title"),
        link_targets(F.col("body")).alias("targets"))
    return (titled.groupBy("title").agg(F.max_by(F.struct("offset", "redirect_title", "targets"), "offset").alias("p"))
            .select("title", "p.*"))


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """``title, target``, where the target is no redirect itself; titles on or before a circle of redirects are left out.

    ``redirects`` has one ``title, target`` row per title.  Each round doubles
    the number of redirects followed, until only circles are left.
    """
    ensure_checkpoint_dir(redirects.sparkSession)
    current, still_open = redirects.select("title", "target").checkpoint(), None
    while True:
        onward = current.select(F.col("title").alias("target"), F.col("target").alias("next"))
        followed = current.join(onward, "target", "left").select("title", F.coalesce("next", "target").alias("target")).checkpoint()
        n_open = followed.join(redirects.select(F.col("title").alias("target")), "target", "left_semi").count()
        if n_open in (0, still_open):
            return followed.join(redirects.select(F.col("title").alias("target")), "target", "left_anti").select("title", "target")
        current, still_open = followed, n_open


def article_links(latest: DataFrame) -> DataFrame:
    """Distinct ``source, target`` offsets of the articles that link to each other, redirects followed."""
    articles = latest.where("redirect_title is null")
    redirects = latest.where("redirect_title is not null").select("title", F.col("redirect_title").alias("target"))
    names = articles.select("title", F.col("offset").alias("target"))
    reached = names.unionByName(follow_redirects(redirects).withColumnRenamed("target", "to")
                                .join(names.withColumnRenamed("title", "to"), "to").select("title", "target"))
    return (articles.select(F.col("offset").alias("source"), F.explode("targets").alias("title"))
            .join(reached, "title").where("source != target").select("source", "target").distinct())


def walk_step(ranks: DataFrame, nodes: DataFrame, links: DataFrame, start: Column) -> DataFrame:
    """``node, page_rank`` after one more step along the links, which have ``node, target, chance``.

    Both joins shuffle: steps are many, and a broadcast in each would add up on the driver.
    """
    received = (ranks.join(links.hint("merge"), "node").groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("page_rank") * F.col("chance")).alias("received")))
    return (nodes.hint("merge").join(received, "node", "left")
            .select("node", (start + F.coalesce("received", F.lit(0.0))).alias("page_rank")))


def page_rank(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 1e-10,
              steps_per_round: int = 8) -> DataFrame:
    """``node, page_rank``: the share of a long walk that each node gets.

    With probability ``follow`` the walk takes any link of its node, otherwise
    it jumps to any node; from a node without links it always jumps.  ``links``
    has distinct ``source, target`` rows.

    All jumps go to every node alike, so the shares are proportional to the
    sum, over all lengths, of the walks that arrive by links alone.  That sum
    only grows; steps repeat until a round adds less than ``tolerance``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = nodes.select("node").persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    chances = links.groupBy("source").agg((F.lit(follow) / F.count("*")).alias("chance"))
    links = links.join(chances, "source").select(F.col("source").alias("node"), "target", "chance").persist(StorageLevel.MEMORY_AND_DISK)
    start = F.lit(1.0 / max(n, 1))
    ranks, total, added = nodes.withColumn("page_rank", start), min(n, 1), 1.0
    while n and added >= tolerance:
        for _ in range(steps_per_round):
            ranks = walk_step(ranks, nodes, links, start)
        ranks = ranks.checkpoint()
        before, total = total, ranks.agg(F.sum("page_rank")).first()[0]
        added = total - before
    result = ranks.select("node", (F.col("page_rank") / F.lit(float(total or 1))).alias("page_rank")).checkpoint()
    for held in (nodes, links):
        held.unpersist()
    return result

"""Similarity join of documents by their word runs, with prefixes under several token orders.

Two sets that overlap by a given share have common elements among the first
few of each, whatever order all elements are put in.  So a pair is a candidate
only if it shares enough prefix tokens under every one of several orders; the
full sets decide the rest.  All orders put frequent tokens last, as far as a
table of bounded size can tell, and differ in the sequence of the others.

Only the groups that similar documents form are wanted, so no group of
documents is paired off:

1. documents with equal sets are represented by the first of them;
2. representatives with the same first token under any order are compared and
   connected, which joins nearly all that belongs together;
3. what is left to compare are documents of different groups that share enough
   prefix tokens; this search is exhaustive, so no link is missed.

Groups are compared in tiles of bounded size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.llm.rows import total_counts, with_results
from quarry.llm.words import LOWER, WordHasher, mix, run_hashes, utf8
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

SHINGLE = 4
SIMILARITY = (85, 100)  # shared shingles over all shingles of a pair, as a fraction
ORDERS = 4
FILTERS = 3  # orders under which a pair must share prefix tokens before its sets are compared
SPARE = 15  # prefixes are longer than needed by one token in so many, and must share as many tokens more
SENT_ROWS = 2_000_000  # keys up to this number are sent to the tasks instead of being joined by a shuffle
TABLE_BITS = 16
COUNTED_AT_ONCE = 1 << 20  # tokens
TILE_DOCS = 1024
TILE_SHINGLES = 2_000_000


class ShingleSets:
    """Distinct hashes of the runs of words in a text."""

    def __init__(self, shingle: int):
        self.shingle, self.hash_words = shingle, WordHasher()

    def __call__(self, text: bytes) -> np.ndarray:
        """Sorted hashes; a text of fewer words is a single run."""
        words = self.hash_words(text.translate(LOWER))
        return np.unique(run_hashes(words, max(1, min(self.shingle, len(words)))))


class TokenOrders:
    """Several total orders of all tokens, given how many tokens fall into each cell of a table.

    Tokens are evenly spread hashes, so their upper bits choose the cell, and
    multiplying by an odd number of the order's own scatters them anew.
    """

    def __init__(self, counts: np.ndarray):
        usual = max(1.0, float(np.median(counts)))
        self.step = np.clip(np.round(8 * np.log2(np.maximum(counts, 1) / usual)), 0, 255).astype(np.uint64) << np.uint64(56)
        self.factors = mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)

    @staticmethod
    def cells(tokens: np.ndarray) -> np.ndarray:
        return (tokens >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def keys(self, tokens: np.ndarray, orders: int) -> list[np.ndarray]:
        """For each of the first ``orders`` orders, numbers that sort the tokens: by step of frequency, then scattered."""
        step = self.step[self.cells(tokens)]
        return [step | tokens * factor >> np.uint64(8) for factor in self.factors[:orders]]


class Bounds:
    """Prefix lengths and the numbers of tokens that prefixes of similar sets share."""

    def __init__(self, similarity: tuple[int, int]):
        self.top, self.bottom = similarity

    def least_partner(self, size):
        """The smallest set that can be similar to one of ``size`` tokens; also their least overlap."""
        return (size * self.top + self.bottom - 1) // self.bottom

    def shared(self, size):
        return 1 + size // SPARE

    def prefix(self, size):
        return np.minimum(size, size - self.least_partner(size) + self.shared(size))


def _signer(shingle: int, similarity: tuple[int, int], counts: np.ndarray):
    def make():
        sets, orders, bounds = ShingleSets(shingle), TokenOrders(counts), Bounds(similarity)

        def sign(text: bytes) -> tuple:
            found = sets(text)
            if not len(found):
                return 0, None, None, None
            keys = orders.keys(found, ORDERS)
            heads = np.array([k.min() for k in keys])
            first = np.sort(keys[0])[:int(bounds.prefix(len(found)))]
            return (len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                    heads.view(np.int64), first.view(np.int64))
        return sign
    return make


def _links_of_tile(shingle: int, similarity: tuple[int, int], counts: np.ndarray):
    """Links that connect the similar documents of a tile of one block, or across its two blocks."""
    tools = []  # made once per task

    def find(tile: pd.DataFrame) -> pd.DataFrame:
        if not tools:
            tools.extend([ShingleSets(shingle), TokenOrders(counts), Bounds(similarity)])
        make_set, orders, bounds = tools
        tile = tile.sort_values(["doc_id", "text"])
        sets = [make_set(utf8(t)) for t in tile["text"]]
        some = [len(s) > 0 for s in sets]  # a doc_id may have another row without words
        tile, sets = tile[some], [s for s in sets if len(s)]
        if tile.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids, block = tile["doc_id"].to_numpy(), tile["block"].to_numpy()
        kin = np.unique(tile["kin"], return_inverse=True)[1]
        across = bool((tile["low"] != tile["high"]).any())
        sizes = np.array([len(s) for s in sets])
        names, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)]
        lengths, shared = bounds.prefix(sizes), bounds.shared(sizes)
        prefix_starts = np.r_[0, np.cumsum(lengths)]
        prefixes = []
        own = [flat[a:b] for a, b in zip(starts, starts[1:])]
        for key in orders.keys(names, FILTERS):
            prefixes.append(np.concatenate([o[np.argsort(key[o])[:n]] for o, n in zip(own, lengths)]))
        marked = np.zeros(len(names), np.int64)

        def overlaps(tokens, edges, i):
            """How many of document i's ``tokens`` each document before it has too."""
            mine = tokens[edges[i]:edges[i + 1]]
            marked[mine] = 1
            both = np.add.reduceat(marked[tokens[:edges[i]]], edges[:i])
            marked[mine] = 0
            return both

        links = []
        for i in range(1, len(ids)):
            near = (kin[:i] != kin[i]) & (sizes[:i] >= bounds.least_partner(sizes[i])) \
                & (sizes[i] >= bounds.least_partner(sizes[:i]))
            if across:
                near &= block[:i] != block[i]
            for tokens in prefixes:
                if not near.any():
                    break
                near &= overlaps(tokens, prefix_starts, i) >= np.minimum(shared[:i], shared[i])
            if not near.any():
                continue
            both = overlaps(flat, starts, i)
            for j in np.flatnonzero(near & (both * bounds.bottom >= (sizes[i] + sizes[:i] - both) * bounds.top)):
                if kin[i] != kin[j]:
                    links.append((ids[i], ids[j]))
                    kin[kin == kin[i]] = kin[j]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return find


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose columns named like those of ``keys``, a stored table without repeats, are in it."""
    return rows.join(F.broadcast(keys) if keys.count() <= SENT_ROWS else keys, keys.columns, "left_semi")


def _merged(members: DataFrame) -> DataFrame:
    """``members`` with groups that mostly hold documents of a larger group made part of it.

    Copies of one text share many tokens, and each token's group lacks a few
    of them.  Such groups are poured into the largest group of their first
    document, if that one stays as it is, so that their pairs are compared
    once and not once per token.  No pair of a group is lost.
    """
    sized = members.join(members.groupBy("group").agg(F.count("*").alias("n"), F.min("doc_id").alias("lead")), "group")
    largest = sized.groupBy(F.col("doc_id").alias("lead")).agg(F.max(F.struct("n", "group"))["group"].alias("outer"))
    goes_to = sized.select("group", "n", "lead").distinct().join(largest, "lead").select("group", "n", "outer")
    stays = goes_to.where(F.col("group") == F.col("outer")).select("outer")
    poured = (members.select("group", "doc_id").join(goes_to.where(F.col("group") != F.col("outer")).join(stays, "outer"), "group")
              .join(members.select(F.col("group").alias("outer"), "doc_id"), ["outer", "doc_id"])
              .groupBy("group", "outer", "n").agg(F.count("*").alias("found")).where(2 * F.col("found") >= F.col("n"))
              .select("group", "outer"))
    return (members.join(poured, "group", "left")
            .select(F.coalesce("outer", "group").alias("group"), "doc_id", "kin", "n_shingles").distinct())


def _compare(docs: DataFrame, members: DataFrame, find) -> DataFrame:
    """Links ``a, b`` within the groups ``members``: ``group, doc_id, kin, n_shingles``.

    Documents of one ``kin`` are known to be connected.  Groups of the same or
    mostly the same documents are compared as one.  A large group is dealt
    into blocks, and each pair of blocks is a tile.
    """
    groups = (members.groupBy("group")
              .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(doc_id))").alias("x"),
                   F.sum(F.expr("xxhash64(doc_id, 1)").cast("decimal(20, 0)")).alias("s"),
                   F.min("kin").alias("low"), F.max("kin").alias("high"))
              .where("low < high").groupBy("n", "x", "s").agg(F.min("group").alias("group")).select("group").checkpoint())
    members = _merged(_only(members, groups).checkpoint()).checkpoint()
    members = _merged(members).checkpoint()
    blocks = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / TILE_DOCS, F.sum("n_shingles") / TILE_SHINGLES)).alias("blocks"))
    placed = (members.join(blocks, "group")
              .select("group", "doc_id", "kin", "blocks", F.expr("pmod(xxhash64(doc_id), blocks)").alias("block")))
    texts = _only(docs.select(F.col("doc_id").cast("long"), "text"), members.select("doc_id").distinct().checkpoint())
    tiles = (texts.join(placed, "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("group", "doc_id", "kin", "text", "block",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return tiles.groupBy("group", "low", "high").applyInPandas(find, "a long, b long").checkpoint()


def similar_document_groups(docs: DataFrame, shingle: int = SHINGLE,
                            similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents whose sets of distinct ``shingle``-word runs share at least the
    fraction ``similarity`` of their union are linked; ``component_id`` is the
    smallest ``doc_id`` that can be reached over links.  No link is missed and
    none is wrong, but for collisions of 64-bit hashes.

    A text with fewer words is a single run.  Rows with a null or empty text or
    without a ``doc_id`` link with nothing.  Other rows that share a ``doc_id``
    are one document, which resembles whatever any of them resembles.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def count_cells():
        sets = ShingleSets(shingle)

        def cells(texts: list[bytes]):
            found, size = [], 0
            for text in texts:
                found.append(TokenOrders.cells(sets(text)))
                size += len(found[-1])
                if size >= COUNTED_AT_ONCE:
                    yield np.concatenate(found)
                    found, size = [], 0
            if found:
                yield np.concatenate(found)
        return cells

    counts = total_counts(docs, count_cells, 1 << TABLE_BITS)
    find = _links_of_tile(shingle, similarity, counts)
    signed = with_results(docs.select(F.col("doc_id").cast("long"), "text"), _signer(shingle, similarity, counts),
                          "n_shingles long, digest binary, heads array<long>, prefix array<long>", keep=["doc_id"]).checkpoint()
    usable = signed.where("digest is not null and doc_id is not null")
    firsts = usable.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    distinct = _only(usable, firsts)

    heads = distinct.select(F.explode("heads").alias("group"), "doc_id", F.col("doc_id").alias("kin"), "n_shingles").distinct()
    links = _compare(docs, heads, find)

    joined = connected_components(links).withColumnRenamed("node", "doc_id").checkpoint()
    joined = F.broadcast(joined) if joined.count() <= SENT_ROWS else joined
    tokens = (distinct.join(joined, "doc_id", "left")
              .select(F.explode("prefix").alias("group"), "doc_id", F.coalesce("component", "doc_id").alias("kin"), "n_shingles"))
    open_tokens = (tokens.groupBy("group").agg(F.min("kin").alias("low"), F.max("kin").alias("high"))
                   .where("low < high").select("group").checkpoint())
    least = F.expr(f"1 + (n_shingles * {similarity[0]} + {similarity[1] - 1}) div {similarity[1]} div {SPARE}")
    shared = _only(tokens, open_tokens).distinct().checkpoint()
    able = (shared.groupBy("doc_id", "n_shingles").agg(F.count("*").alias("n")).where(F.col("n") >= least)
            .select("doc_id", "n_shingles"))
    links = links.union(_compare(docs, shared.join(able, ["doc_id", "n_shingles"]), find))

    # Texts that share a doc_id may have different representatives, which belong together.
    rows = usable.join(firsts.select("digest", F.col("doc_id").alias("first")), "digest").select("doc_id", "first").distinct()
    several = rows.groupBy("doc_id").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    links = links.union(rows.join(several, "doc_id").select("first", "low"))

    components = connected_components(links).withColumnRenamed("node", "doc_id")
    classes = (firsts.select("digest", "doc_id").join(components, "doc_id", "left")
               .select("digest", F.coalesce("component", "doc_id").alias("component")))
    return (signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
            .join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return similar_document_groups(spark.read.parquet(table_path(root, "documents")))

"""Near-duplicate documents: shingle sets that overlap by three quarters or more.

Every document is reduced to a SetSketch: 256 registers, each holding the
smallest of many exponentially distributed hash values on a logarithmic
scale.  Two registers agree with the probability that the sets overlap by, so

1. documents with equal shingle sets are represented by the first of them;
2. bands of registers group documents that may be similar, and the connected
   groups are gathered, large ones in tiles of bounded size;
3. within a tile, a joint likelihood of two sketches and the known set sizes
   rules out most pairs, and the full shingle sets decide the rest.

A tile returns only the links that join its documents, never all its pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.llm.rows import with_results
from quarry.llm.words import LOWER, WordHasher, mix, run_hashes, utf8
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

SHINGLE = 5
SIMILARITY = (3, 4)  # shared shingles over all shingles of a pair, as a fraction
REGISTERS = 256
BASE = 1.001
BANDS, BAND_ROWS = 96, 6
SCREEN = 0.6  # estimates below this are five standard deviations under the threshold
TILE_DOCS = 1024
TILE_SHINGLES = 2_000_000


class Sketcher:
    """Shingle sets, their SetSketch registers and the bands of a sketch."""

    def __init__(self, shingle: int = SHINGLE):
        self.shingle = shingle
        self.hash_words = WordHasher()
        rng = np.random.default_rng(7)
        self.bands = np.stack([rng.permutation(REGISTERS)[:BAND_ROWS] for _ in range(BANDS)])

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted distinct hashes of the runs of words; a shorter text is one run."""
        words = self.hash_words(text.translate(LOWER))
        return np.unique(run_hashes(words, max(1, min(self.shingle, len(words)))))

    def registers(self, shingles: np.ndarray) -> np.ndarray:
        """The sketch of a non-empty set.

        Each element meets the registers in an order of its own, with growing
        values: its j-th value lies in the j-th of equally likely intervals.
        So the search ends once every register holds a value of the intervals
        seen, which a large set reaches after one value per element or less.
        """
        m = REGISTERS
        low = np.full(m, 2.0)
        first = (shingles >> np.uint64(40)).astype(np.int64)
        step = (shingles >> np.uint64(20)).astype(np.int64) | 1
        done, more = 0, max(1, min(m, 6 * m // len(shingles)))
        while done < m and low.max() >= done / m:
            j = np.arange(done, min(m, done + more), dtype=np.int64)
            at = (first[:, None] + step[:, None] * j) % m
            noise = mix(shingles[:, None] + j.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
            value = (j + (noise >> np.uint64(11)).astype(np.float64) / (1 << 53)) / m
            np.minimum.at(low, at.ravel(), value.ravel())
            done += len(j)
        smallest = np.maximum(-np.log1p(-np.minimum(low, 1 - 1e-16)), 1e-300)
        return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)) + 16384, 0, 65535).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        values = registers[self.bands].astype(np.uint64)
        key = np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_ROWS):
            key = mix(key * np.uint64(65537) + values[:, i])
        return key.view(np.int64)


def _signer(shingle: int):
    def make():
        sketcher = Sketcher(shingle)

        def sign(text: bytes) -> tuple:
            found = sketcher.shingles(text)
            if not len(found):
                return 0, None, None
            return (len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                    sketcher.band_keys(sketcher.registers(found)))
        return sign
    return make


def may_be_similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray,
                   screen: float = SCREEN) -> np.ndarray:
    """Whether the likeliest similarity of a sketch with each other one reaches ``screen``.

    Given both set sizes, the numbers of registers that are larger, smaller
    and equal have a likelihood that is concave in the similarity, so its
    slope at ``screen`` tells on which side the maximum lies.
    """
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u
    shrink = (BASE - 1) / BASE
    p = lambda x: -np.log1p(-x * shrink) / np.log(BASE)
    slope = lambda x: shrink / (np.log(BASE) * (1 - x * shrink))
    x, y = np.maximum(u - v * screen, 1e-9), np.maximum(v - u * screen, 1e-9)
    gain = v * slope(x) + u * slope(y)
    equal = np.maximum(1 - p(x) - p(y), 1e-9)
    return (len(one) - more - less) * gain / equal >= more * v * slope(x) / p(x) + less * u * slope(y) / p(y)


def _links_of_tile(shingle: int, similarity: tuple[int, int]):
    top, bottom = similarity

    def find(tile: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the similar documents of a tile of one block, or across its two blocks."""
        sketcher = Sketcher(shingle)
        tile = tile.sort_values(["doc_id", "text"])
        sets = [sketcher.shingles(utf8(t)) for t in tile["text"]]
        some = [len(s) > 0 for s in sets]  # a doc_id may have another row without words
        tile, sets = tile[some], [s for s in sets if len(s)]
        if tile.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids, block = tile["doc_id"].to_numpy(), tile["block"].to_numpy()
        across = bool((tile["low"] != tile["high"]).any())
        sketches = np.stack([sketcher.registers(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        names, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(len(names), bool)
        group = np.arange(len(ids))
        links = []
        for i in range(1, len(ids)):
            near = (group[:i] != group[i]) & (np.minimum(sizes[:i], sizes[i]) * bottom
                                              >= np.maximum(sizes[:i], sizes[i]) * top)
            if across:
                near &= block[:i] != block[i]
            near = np.flatnonzero(near)
            near = near[may_be_similar(sketches[i], sketches[near], sizes[i], sizes[near])]
            if not len(near):
                continue
            own = flat[starts[i]:starts[i + 1]]
            marked[own] = True
            both = np.array([np.count_nonzero(marked[flat[starts[j]:starts[j + 1]]]) for j in near])
            marked[own] = False
            for j in near[both * bottom >= (sizes[i] + sizes[near] - both) * top]:
                if group[i] != group[j]:
                    links.append((ids[i], ids[j]))
                    group[group == group[i]] = group[j]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return find


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE,
                          similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents whose sets of distinct ``shingle``-word runs share at least the
    fraction ``similarity`` of their union are linked; ``component_id`` is the
    smallest ``doc_id`` that can be reached over links, and ``kept`` marks the
    document that has it.  Bands miss a pair at the threshold about twice in a
    million times and more similar pairs far more rarely; no link is wrong.

    A text with fewer words is a single run.  Null and empty texts have no
    runs and link with nothing, as do rows without a ``doc_id``, which are
    kept.  Rows that share a ``doc_id`` are one document, which resembles
    whatever any of them resembles.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = with_results(docs.select(F.col("doc_id").cast("long"), "text"), _signer(shingle),
                          "n_shingles long, digest binary, bands array<long>", keep=["doc_id"]).checkpoint()
    firsts = (signed.where("digest is not null and doc_id is not null").groupBy("digest")
              .agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")))
    banded = firsts.select("first", F.explode("bands").alias("band"))
    # Stored, so that the join shuffles both sides plainly and Spark can split a very common band.
    shared = (banded.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high"))
              .where("low < high").checkpoint())
    maybe = connected_components(banded.join(shared, "band").select(F.col("first").alias("a"), F.col("low").alias("b")))

    sizes = (maybe.join(signed.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node")
             .groupBy("component")
             .agg(F.ceil(F.greatest(F.count("*") / TILE_DOCS, F.sum("n_shingles") / TILE_SHINGLES)).alias("blocks")))
    members = (maybe.join(sizes, "component")
               .select(F.col("node").alias("doc_id"), "component", "blocks",
                       F.expr("pmod(xxhash64(node), blocks)").alias("block")))
    tiles = (docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("doc_id", "text", "component", "block",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = tiles.groupBy("component", "low", "high").applyInPandas(_links_of_tile(shingle, similarity), "a long, b long")
    linked = connected_components(links)

    classes = (firsts.select("digest", "first").join(linked.withColumnRenamed("node", "first"), "first", "left")
               .select("digest", F.coalesce("component", "first").alias("component")))
    return (signed.join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")))

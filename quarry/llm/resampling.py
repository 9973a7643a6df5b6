"""Importance resampling: draw the documents that look most like a target collection.

Documents and target texts are compared by their runs of one to three words,
hashed into buckets by CRC-32.  A bucket's gain is the logarithm of how much
more often the target has it than the corpus, and a document's weight is the
sum over its runs.  Adding Gumbel noise to the weights and taking the highest
scores draws documents in proportion to their weights, without replacement.

The checksums are computed for many runs at once: distinct runs are grouped by
length in bytes, each group is a matrix of bytes with one row per run, and all
checksums of a group advance together from one byte column to the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import words_of
from quarry.operators.numbering import numbered
from quarry.llm.rows import total_counts, with_batch_results
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

LONGEST_RUN = 3
BUCKETS = 10_000
MIN_WORDS = 20
SHARE = (5, 100)  # drawn documents over documents long enough to be drawn
SEED = 42
CHUNK_WORDS = 1 << 18
LONG_BYTES = 256  # runs beyond this length are few and far apart, so each is hashed by itself
RESULTS = ("n_features", "weight", "score", "rank")


def crc_table() -> np.ndarray:
    """The effect of each byte value on a reflected CRC-32."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    return value.astype(np.uint32)


CRC = crc_table()


def crc32_of_slices(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice ``raw[start:start + length]``."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(group):
            continue
        length = int(lengths[group[0]])
        if length > LONG_BYTES:
            out[group] = [zlib.crc32(raw[s:s + length]) for s in starts[group]]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(raw, length)[starts[group]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = CRC[(crc ^ column).astype(np.uint8)] ^ (crc >> np.uint32(8))
        out[group] = ~crc
    return out


class RunHasher:
    """Hash buckets of all runs of one to ``longest`` words in a list of texts."""

    def __init__(self, longest: int = LONGEST_RUN, buckets: int = BUCKETS):
        self.longest, self.buckets = longest, buckets

    def _chunks(self, words: list[list[bytes]]) -> Iterator[list[tuple[int, list[bytes], int]]]:
        """Pieces ``(text, words, n)`` of bounded total size; runs start at the first ``n`` words of a piece."""
        chunk, size = [], 0
        for text, own in enumerate(words):
            for start in range(0, len(own), CHUNK_WORDS):
                piece = own[start:start + CHUNK_WORDS + self.longest - 1]
                chunk.append((text, piece, min(CHUNK_WORDS, len(own) - start)))
                size += len(piece)
                if size >= CHUNK_WORDS:
                    yield chunk
                    chunk, size = [], 0
        if chunk:
            yield chunk

    def __call__(self, words: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(text, bucket)`` arrays that together hold every run of every text once."""
        for chunk in self._chunks(words):
            flat = [w for _, piece, _ in chunk for w in piece]
            sizes = np.array([len(piece) for _, piece, _ in chunk])
            text = np.repeat([t for t, _, _ in chunk], sizes)
            ends = np.cumsum(sizes)
            place = np.arange(len(flat))
            starts_run = place < np.repeat(ends - sizes + [n for _, _, n in chunk], sizes)
            ends = np.repeat(ends, sizes)

            raw = np.frombuffer(b" ".join(flat), np.uint8)
            width = np.fromiter(map(len, flat), np.int64, len(flat))
            stop = np.cumsum(width + 1) - 1
            start = stop - width
            codes = pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            base = int(codes.max()) + 1
            for n in range(1, self.longest + 1):
                first = np.flatnonzero(starts_run & (place + n <= ends))
                if not len(first):
                    continue
                key = codes[first]
                for k in range(1, n):
                    key = key * base + codes[first + k]
                same, distinct = pd.factorize(key)
                one = np.empty(len(distinct), np.int64)
                one[same] = first
                crc = crc32_of_slices(raw, start[one], stop[one + n - 1] - start[one])
                yield text[first], (crc % np.uint32(self.buckets)).astype(np.int64)[same]


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def make():
        hasher = RunHasher(longest, buckets)
        return lambda batch: (found for _, found in hasher([words_of(t) for t in batch]))
    return total_counts(texts, make, buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log-ratio of a bucket's shares in target and corpus, in whole thousandths."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))))


def _weigher(gains: np.ndarray, longest: int):
    def make():
        hasher = RunHasher(longest, len(gains))

        def weigh(texts: list[bytes]):
            words = [words_of(t) for t in texts]
            n_features, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for text, found in hasher(words):
                n_features += np.bincount(text, minlength=len(texts))
                weight += np.bincount(text, gains[found], minlength=len(texts))
            return [len(w) for w in words], n_features, weight.astype(np.int64)
        return weigh
    return make


def resample(docs: DataFrame, target: DataFrame, share: tuple[int, int] = SHARE, min_words: int = MIN_WORDS,
             seed: int = SEED, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
             keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` with ``n_features, weight, score, rank``; ``rank`` is null for documents not drawn.

    Of the documents with at least ``min_words`` words, the fraction ``share``
    with the highest scores is drawn, ties to the smaller ``doc_id``.  The noise
    in the scores depends on ``seed`` and ``doc_id`` only.  ``keep`` names the
    input columns to carry along, by default all; they are sorted with the
    scores, so leave out texts that are joined again later anyway.

    Null and empty texts have no runs, weigh 0 and are never drawn when
    ``min_words`` is positive.  Every repeated row counts and is scored; rows
    without a ``doc_id`` share one noise value.  Input columns named like a
    result give way to it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in RESULTS]
    weighed = with_batch_results(docs.withColumn("_id", F.col("doc_id")), _weigher(gains, longest),
                                 "_words long, n_features long, weight long", keep=[*kept, "_id"])
    drawn_hex = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(drawn_hex, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (weighed.withColumn("score", F.col("weight") + noise)
              .withColumn("_long", F.col("_words") >= min_words).drop("_words").checkpoint())
    n_drawn = scored.where("_long").count() * share[0] // share[1]
    ranked = numbered(scored, [F.desc("_long"), F.desc("score"), F.asc("_id")], "_number")
    rank = F.when(F.col("_long") & (F.col("_number") <= n_drawn), F.col("_number"))
    return ranked.select(*kept, "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return resample(spark.read.parquet(table_path(root, "documents")),
                    spark.read.parquet(table_path(root, "benchmark")), keep=["doc_id"])

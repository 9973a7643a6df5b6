"""Phrase mining: word sequences that occur together far more often than their parts do apart.

Phrases of two to four words are counted exactly in compact counters of the
quotient-filter kind.  Words that are frequent enough get numbers; the numbers
of a phrase are packed side by side and sent through an invertible
permutation.  The top bits of the result, the quotient, name a filter; the
remaining bits are stored in full beside the count, so nothing is lost and the
phrase can be read back.  Every task builds sorted filters of its texts, and
filters with the same quotient are merged across tasks.  The permutation
spreads even the most common phrases evenly over the filters.

A phrase is never more frequent than any pair of neighbours in it.  So pairs
are counted first, and longer phrases only where all their pairs are frequent;
the rare ones, by far the most, are neither stored nor sent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.numbering import numbered
from quarry.llm.words import LOWER, mix
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

MIN_COUNT = 30
TOP = 2000
COVERED = (80, 100)  # a phrase goes if a longer one around it has at least this share of its count
VOCABULARY_BYTES = 256 << 20  # numbered words up to this size are sent to the tasks
MARK_BITS = 1 << 28  # at most so many bits mark the frequent pairs; with fewer, more rare phrases are counted in vain
CHUNK_WORDS = 1 << 21
FILTER_WORDS = 1 << 20  # words of the corpus per filter

BREAKS = r".,;:!?\x0A-\x0D"
WORD = rf"[^ \t{BREAKS}]+"
BREAK = b"\xff"  # a byte that no UTF-8 text holds
NORMAL = LOWER.translate(bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10))


class PhraseFilter:
    """Packs up to four (or ``longest`` = 2) word numbers of ``bits`` bits and splits them into a quotient and a remainder."""

    def __init__(self, bits: int, quotient_bits: int, longest: int = 4):
        if not 1 <= bits <= 31:
            raise ValueError("word numbers must have 1 to 31 bits")
        half = longest // 2 * bits
        self.longest, self.bits, self.half = longest, np.uint64(bits), np.uint64(half)
        self.mask = np.uint64((1 << half) - 1)
        self.low = np.uint64(half - min(quotient_bits, half))
        self.width = (int(self.half) + int(self.low) + 7) // 8

    def phrases(self, ids: np.ndarray, marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of every phrase in a sequence of word numbers, in which 0 separates.

        With ``marks``, only phrases of three and more words whose pairs are all marked.
        """
        ids = ids.astype(np.uint64)
        good = ids > 0
        pair = ids[:-1] << self.bits | ids[1:]
        two = good[:-1] & good[1:]
        if self.longest == 2:
            return ids[:-1][two], ids[1:][two]
        if marks is not None:
            place = _mark_places(pair, 8 * len(marks))
            two &= (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        three = two[:-1] & two[1:]
        four = three[:-1] & two[2:]
        if marks is not None:
            two = np.zeros_like(two)
        return (np.concatenate([pair[two], pair[:-1][three], pair[:-2][four]]),
                np.concatenate([np.zeros(np.count_nonzero(two), np.uint64), ids[2:][three] << self.bits, pair[2:][four]]))

    def permute(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = low ^ (mix(high) & self.mask)
        return high ^ (mix(~low) & self.mask), low

    def restore(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = high ^ (mix(~low) & self.mask)
        return high, low ^ (mix(high) & self.mask)

    def pack(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The remainders, one row of ``width`` bytes each."""
        rest = high & np.uint64((1 << int(self.low)) - 1)
        both = np.stack([rest >> (np.uint64(64) - self.half), rest << self.half | low], axis=1)
        return np.ascontiguousarray(both.astype(">u8").view(np.uint8).reshape(-1, 16)[:, 16 - self.width:])

    def unpack(self, quotient: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        rows = np.frombuffer(packed, np.uint8).reshape(-1, self.width)
        full = np.zeros((len(rows), 16), np.uint8)
        full[:, 16 - self.width:] = rows
        top, bottom = full.view(">u8").astype(np.uint64).T
        rest = bottom >> self.half | top << (np.uint64(64) - self.half)
        return rest | np.uint64(quotient) << self.low, bottom & self.mask

    def words(self, high: np.ndarray, low: np.ndarray) -> list[list[int]]:
        """The word numbers of each phrase."""
        one = np.uint64((1 << int(self.bits)) - 1)
        parts = [high, low] if self.longest == 2 else [high >> self.bits, high & one, low >> self.bits, low & one]
        table = np.stack(parts, axis=1).astype(np.int64)
        return [row[:n].tolist() for row, n in zip(table, np.count_nonzero(table, axis=1))]


def _mark_places(pairs: np.ndarray, size: int) -> np.ndarray:
    return mix(pairs) & np.uint64(size - 1)


def pair_marks(pairs: DataFrame, bits: int, most_bits: int = MARK_BITS) -> np.ndarray:
    """A bitmap with a bit set for each of the ``pairs``; few other pairs share one."""
    size = min(most_bits, max(1 << 15, 1 << (16 * pairs.count()).bit_length()))

    def places(batches):
        for batch in batches:
            if len(batch):
                left, right = np.stack(batch["ids"]).astype(np.uint64).T
                yield pd.DataFrame({"place": _mark_places(left << np.uint64(bits) | right, size).astype(np.int64) + 1})
    parts = (pairs.select("ids").mapInPandas(places, "place long").groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks")))
    marks = np.zeros(size // 8, np.uint8)
    for bucket, part in parts.collect():
        marks[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return marks


def add_up(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order with the sums of their counts."""
    if not len(high):
        return high, low, n
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    return high[first], low[first], np.add.reduceat(n[order], first)


def _smallest_type(n: np.ndarray) -> np.ndarray:
    return n.astype(np.min_scalar_type(int(n.max())))


def _filters(keys: PhraseFilter, make_reader, marks: np.ndarray | None):
    """Yield sorted filters ``quotient, remainders, counts`` over the texts of a task."""
    def build(batches):
        read = make_reader()

        def filters(parts):
            ids = np.concatenate([x for part in parts for x in (part, [0])])
            high, low = keys.permute(*keys.phrases(ids, marks))
            high, low, n = add_up(high, low, np.ones(len(high), np.int64))
            rows, quotient = keys.pack(high, low), high >> keys.low
            found, starts = np.unique(quotient, return_index=True)
            ends = np.r_[starts[1:], len(quotient)].astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), pa.array([rows[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                 pa.array([_smallest_type(n[s:e]).tobytes() for s, e in zip(starts, ends)], pa.binary())],
                names=["quotient", "remainders", "counts"])

        parts, size = [], 0
        for batch in batches:
            for ids in read(batch):
                parts.append(ids)
                size += len(ids) + 1
                if size >= CHUNK_WORDS:
                    yield filters(parts)
                    parts, size = [], 0
        if parts:
            yield filters(parts)
    return build


def _merge(keys: PhraseFilter, min_count: int):
    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        quotient = int(filters["quotient"].iloc[0])
        parts = []
        for packed, counts in zip(filters["remainders"], filters["counts"]):
            high, low = keys.unpack(quotient, packed)
            parts.append((high, low, np.frombuffer(counts, f"u{len(counts) // len(high)}").astype(np.int64)))
        high, low, n = add_up(*[np.concatenate(column) for column in zip(*parts)])
        often = n >= min_count
        ids = pd.Series(keys.words(*keys.restore(high[often], low[often])), dtype=object)
        return pd.DataFrame({"ids": ids, "a": n[often]})
    return merge


def _reader_of_texts(numbers: dict[str, dict[bytes, int]]):
    def make():
        def read(batch):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                number = numbers.get(lang)
                if number:
                    words = (text.as_py() or b"").translate(NORMAL).replace(BREAK, b" " + BREAK + b" ").split()
                    yield np.array([number.get(w, 0) for w in words], np.int64)
        return read
    return make


def _reader_of_numbers():
    return lambda batch: (np.asarray(ids.values.to_numpy(zero_copy_only=False), np.int64) for ids in batch.column(0))


def _numbered_texts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``ids``: the word numbers of each text in order, 0 for breaks and words without number, by a join."""
    rows = texts.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    words = rows.select("_row", "lang", F.posexplode(F.expr(f"regexp_extract_all(text, r'[{BREAKS}]|{WORD}', 0)"))
                        .alias("place", "word"))
    return (words.join(vocabulary.select("lang", "word", "id"), ["lang", "word"], "left")
            .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("id", F.lit(0)).cast("int").alias("id")))).alias("w"))
            .select(F.col("w.id").alias("ids")).checkpoint())


def frequent_phrases(texts: DataFrame, vocabulary: DataFrame, n_words: int, min_count: int = MIN_COUNT,
                     vocabulary_bytes: int = VOCABULARY_BYTES) -> DataFrame:
    """``ids, a``: every phrase of two to four numbered words with its count, if that is at least ``min_count``.

    ``texts`` has ``lang`` and ``text``, ``vocabulary`` has ``id, lang, word``
    with ids from 1.  A vocabulary beyond ``vocabulary_bytes`` is joined to the
    words of the texts instead of being sent to the tasks.
    """
    size, n_bytes = vocabulary.agg(F.max("id"), F.sum(F.octet_length("word") + F.lit(100))).first()
    shape = max(1, int(size or 0).bit_length()), (n_words // FILTER_WORDS).bit_length()
    if (n_bytes or 0) <= vocabulary_bytes:
        numbers: dict[str, dict[bytes, int]] = {}
        listed = vocabulary.select("id", "lang", F.col("word").cast("binary")).toArrow()
        for id_, lang, word in zip(*(column.to_pylist() for column in listed.columns)):
            numbers.setdefault(lang, {})[word] = id_
        source, reader = texts.select("lang", "text"), _reader_of_texts(numbers)
    else:
        source, reader = _numbered_texts(texts, vocabulary), lambda: _reader_of_numbers()

    def counted(longest: int, marks: np.ndarray | None = None) -> DataFrame:
        keys = PhraseFilter(*shape, longest)
        filters = source.mapInArrow(_filters(keys, reader, marks), "quotient long, remainders binary, counts binary")
        return filters.groupBy("quotient").applyInPandas(_merge(keys, min_count), "ids array<long>, a long")
    pairs = counted(2).checkpoint()
    return pairs.unionByName(counted(4, pair_marks(pairs, shape[0])))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, covered: tuple[int, int] = COVERED,
                 vocabulary_bytes: int = VOCABULARY_BYTES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    A phrase lies between marks ``. , ; : ! ?`` and line breaks, in lower case.
    Cut in two, its score is two million times its count ``a`` over the sum of
    the counts ``l`` and ``r`` of the parts, rounded down; the cut that scores
    lowest counts, the first of several.  A phrase goes if a longer one that
    contains it occurs at least ``covered`` times as often.  ``n`` is the number
    of words in the language.

    A missing language is ``und``; null and empty texts have no words; every
    repeated row counts.  Only ``lang`` and ``text`` of the input are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    small, capital = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.translate(F.coalesce("text", F.lit("")), capital, small).alias("text"))
    words = (texts.select("lang", F.explode(F.expr(f"regexp_extract_all(text, r'{WORD}', 0)")).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")).checkpoint())
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).checkpoint()
    vocabulary = numbered(words.where(F.col("n") >= min_count), [F.desc("n"), F.asc("lang"), F.asc("word")], "id")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    phrases = frequent_phrases(texts, vocabulary, n_words, min_count, vocabulary_bytes).checkpoint()

    counts = phrases.select("ids", F.col("a").alias("f")).union(vocabulary.select(F.array("id"), "n")).checkpoint()
    part = lambda ids, f: counts.select(F.col("ids").alias(ids), F.col("f").alias(f))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
            .withColumn("left", F.slice("ids", 1, F.col("k")))
            .withColumn("right", F.slice("ids", F.col("k") + 1, F.size("ids")))
            .join(part("left", "l"), "left").join(part("right", "r"), "right")
            .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")))
    scored = (cuts.groupBy("ids").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("ids", "a", "cut.score", "cut.l", "cut.r"))
    inner = (phrases.where(F.size("ids") > 2)
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.size("ids") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("ids") - F.col("size") + 1)))
             .groupBy(F.slice("ids", F.col("start"), F.col("size")).alias("ids")).agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, "ids", "left")
            .where(F.coalesce(covered[1] * F.col("longer") < covered[0] * F.col("a"), F.lit(True))).drop("longer"))
    named = (kept.select("*", F.posexplode("ids").alias("place", "id")).join(vocabulary.select("id", "lang", "word"), "id")
             .groupBy("ids", "a", "l", "r", "score", "lang")
             .agg(F.array_join(F.array_sort(F.collect_list(F.struct("place", "word")))["word"], " ").alias("phrase")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (named.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return mine_phrases(spark.read.parquet(table_path(root, "documents")))

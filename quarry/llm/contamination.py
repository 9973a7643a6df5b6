"""Benchmark decontamination: where do passages of test items occur in documents?

The search is Wu and Manber's, over words.  All test strings of one length are
searched together: a table tells for every pair of words how far the search
may jump before a test string can end, so most words are never looked at; the
last pair of words selects the few test strings that can end at a position,
and a direct comparison confirms them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import with_results
from quarry.llm.words import LOWER, utf8
from quarry.sources.tables import table_path

WINDOW = 13
MIN_SHARE = 20  # a document is contaminated when a twentieth of its words are hit
BLOCK_BYTES = 16 << 20
TEXT_BYTES = 64 << 20  # distinct texts that are searched for one block of items at a time
SPANS = "array<struct<start: long, end: long>>"

# Word characters are ASCII digits and letters and everything beyond ASCII.
SEPARATORS = LOWER.translate(bytes.maketrans(
    bytes(c for c in range(128) if not chr(c).isalnum()),
    b" " * sum(not chr(c).isalnum() for c in range(128))))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(SEPARATORS).split()


class PhraseIndex:
    """Finds every occurrence of a set of equally long word sequences."""

    def __init__(self, length: int, phrases: dict[tuple, set]):
        self.length, self.phrases = length, phrases
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.endings: dict[tuple, list[tuple]] = defaultdict(list)
        for phrase in phrases:
            for end in range(self.block, length + 1):
                key = phrase[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.endings[phrase[-self.block:]].append(phrase)

    def find(self, words: list[bytes]):
        """Yield ``(start, phrase)`` for every occurrence, in order of its end."""
        length, block, far, shift = self.length, self.block, self.far, self.shift
        end, n = length, len(words)
        while end <= n:
            key = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            jump = shift.get(key, far)
            if jump:
                end += jump
                continue
            for phrase in self.endings[key]:
                if words[end - length] == phrase[0] and tuple(words[end - length:end]) == phrase:
                    yield end - length, phrase
            end += 1


def build_indexes(items: list[tuple], window: int = WINDOW) -> list[PhraseIndex]:
    """One index per window length, from ``(item_id, text)`` rows."""
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(utf8(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[i:i + size])].add(item)
    return [PhraseIndex(size, dict(phrases)) for size, phrases in by_length.items()]


def _searcher(items: list[tuple], window: int):
    def make():
        indexes = build_indexes(items, window)

        def search(text: bytes) -> tuple:
            words = words_of(text)
            spans, found = [], set()
            for index in indexes:
                for start, phrase in index.find(words):
                    found |= index.phrases[phrase]
                    if spans and spans[-1][0] <= start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(spans[-1][1], start + index.length))
                    else:
                        spans.append((start, start + index.length))
            return len(words), spans, [str(x) for x in found]
        return search
    return make


# Length of the union of spans: walk them by start and count what lies beyond the part already covered.
COVERED_WORDS = """
    aggregate(array_sort({spans}), named_struct('n', 0L, 'reached', 0L),
              (s, x) -> named_struct('n', s.n + greatest(0L, x.end - greatest(x.start, s.reached)),
                                     'reached', greatest(s.reached, x.end)),
              s -> s.n)"""


def _fingerprint():
    return lambda text: (len(words_of(text)), hashlib.blake2b(text, digest_size=16).digest())


def _search_block(window: int):
    def search(items: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(items) and len(texts):
            find = _searcher(list(zip(items["item_id"], items["text"])), window)()
            for key, text in zip(texts["_key"], texts["text"]):
                _, spans, found = find(utf8(text))
                if found:
                    rows.append((key, [{"start": a, "end": b} for a, b in spans], found))
        return pd.DataFrame(rows, columns=["_key", "_spans", "_items"])
    return search


def _search_in_blocks(docs: DataFrame, items: DataFrame, window: int, keep: list[str],
                      item_blocks: int) -> DataFrame:
    """The rows of ``docs`` with ``_words, _spans, _items``, from pairs of blocks of items and of distinct texts."""
    judged = with_results(docs, _fingerprint, "_words long, _key binary", keep=keep)
    texts = (with_results(docs, _fingerprint, "_words long, _key binary", keep=["text"])
             .where("_words > 0").select("_key", "text").dropDuplicates(["_key"]))
    text_blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_BYTES
    deal = lambda n, *columns: F.pmod(F.xxhash64(*columns), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = items.withColumn("item_block", deal(item_blocks, "item_id", "text")).withColumn("text_block", each(text_blocks))
    searched = texts.withColumn("text_block", deal(text_blocks, "_key")).withColumn("item_block", each(item_blocks))
    pair = ["item_block", "text_block"]
    hits = (held.groupBy(*pair).cogroup(searched.groupBy(*pair))
            .applyInPandas(_search_block(window), f"_key binary, _spans {SPANS}, _items array<string>")
            .groupBy("_key").agg(F.flatten(F.collect_list("_spans")).alias("_spans"),
                                 F.flatten(F.collect_list("_items")).alias("_items")))
    return (judged.join(hits, "_key", "left")
            .withColumn("_spans", F.coalesce("_spans", F.expr(f"cast(array() as {SPANS})")))
            .withColumn("_items", F.coalesce("_items", F.expr("cast(array() as array<string>)"))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: int = MIN_SHARE,
                       keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` with ``n_words, n_hit, n_items, items, contaminated``.

    A word is hit when it lies inside an occurrence of ``window`` consecutive
    words of a test item, or of a whole item that is shorter.  ``items`` are
    the ids, as sorted strings, of the items that occur.  A document is
    contaminated when at least one in ``min_share`` of its words is hit.
    ``keep`` names the input columns to carry along, by default all.

    A benchmark of at most ``block_bytes`` is sent to all tasks.  A larger one
    is dealt into blocks of about that size, and the distinct texts likewise;
    each pair of blocks is searched by itself, so a large benchmark costs more
    passes, not more memory.  Null and empty texts have no words and no hits,
    items without words never occur, and every repeated row is judged.
    """
    keep = docs.columns if keep is None else keep
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    if n_bytes <= block_bytes:
        found = with_results(docs, _searcher([tuple(r) for r in items.collect()], window),
                             f"_words long, _spans {SPANS}, _items array<string>", keep=keep)
    else:
        found = _search_in_blocks(docs, items, window, keep, 1 + n_bytes // block_bytes)
    hit = F.expr(COVERED_WORDS.format(spans="_spans"))
    found = found.withColumn("_hit", hit).withColumn("_items", F.array_sort(F.array_distinct("_items")))
    results = {"n_words": F.col("_words"), "n_hit": F.col("_hit"), "n_items": F.size("_items").cast("long"),
               "items": F.col("_items"),
               "contaminated": (F.col("_hit") > 0) & (min_share * F.col("_hit") >= F.col("_words"))}
    return found.select(*[c for c in keep if c not in results], *[v.alias(k) for k, v in results.items()])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its share of benchmark words and a digest of the items found in it."""
    found = find_contamination(spark.read.parquet(table_path(root, "documents")),
                               spark.read.parquet(table_path(root, "benchmark")), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")

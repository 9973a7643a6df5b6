"""Repeated passages: remove long word runs that an earlier document has already.

Seed and extend, without listing pairs of documents:

1. every document is winnowed to few anchors, the smallest hashes among the
   short runs of any ``length`` words in a row, so two documents that share a
   passage of that length share an anchor inside it;
2. documents are joined on anchors that several documents have;
3. from each shared anchor the passage is extended both ways to all runs of
   ``length`` words around it, and runs are matched across documents by a
   128-bit hash, which keeps the smallest ``doc_id`` of each;
4. overlapping matches merge into maximal repeats, whose words are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import with_results
from quarry.llm.words import WordHasher, mix, run_hashes
from quarry.session import ensure_checkpoint_dir, work_dir
from quarry.sources.tables import table_path

LENGTH = 50
SEED = 16
KEY = ["doc_id", "version"]
SECOND = 0x5851F42D4C957F2D  # sets the second half of a run's hash apart from the first


def anchor_of_runs(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """For every run of ``length`` words, the smallest hash of its ``seed``-word runs."""
    low, width, span = run_hashes(words, seed), 1, length - seed + 1
    while width < span and len(low):
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        width += step
    return low


def _profiler(length: int, seed: int):
    def make():
        hash_words = WordHasher()

        def profile(text: bytes) -> tuple:
            words = text.split()
            joined = b" ".join(words)
            anchors = np.unique(anchor_of_runs(hash_words(joined), length, seed))
            return (len(words), hashlib.sha256(joined).hexdigest(), anchors.view(np.int64))
        return profile
    return make


def _runs_at_anchors(length: int, seed: int):
    """Emit the runs of ``length`` words whose anchor other documents have too."""
    def emit(batches):
        hash_words = WordHasher()
        for batch in batches:
            for doc_id, version, text, anchors in zip(*(batch.column(i) for i in range(4))):
                words = hash_words(text.as_py().encode("utf-8", "surrogatepass"))
                shared = np.asarray(anchors.values.to_numpy()).view(np.uint64)
                starts = np.flatnonzero(np.isin(anchor_of_runs(words, length, seed), shared))
                one, two = run_hashes(words, length), run_hashes(mix(words ^ np.uint64(SECOND)), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[starts].view(np.int64)), pa.array(two[starts].view(np.int64)),
                     pa.array(np.full(len(starts), doc_id.as_py(), np.int64)),
                     pa.array(np.full(len(starts), version.as_py(), np.int64)), pa.array(starts.astype(np.int32))],
                    names=["one", "two", "doc_id", "version", "start"])
    return emit


def _without_runs(text: str | None, starts: np.ndarray | None, length: int) -> tuple[int, str | None]:
    """How many words the runs at ``starts`` cover, and the other words of the text."""
    if text is None or starts is None:
        return 0, None
    words = text.encode("utf-8", "surrogatepass").split()
    edge = np.zeros(len(words) + 1, np.int64)
    at = np.unique(starts)
    edge[at] += 1
    edge[at + length] -= 1
    keep = np.cumsum(edge[:-1]) == 0
    kept = b" ".join(w for w, k in zip(words, keep) if k)
    return int(len(words) - keep.sum()), kept.decode("utf-8", "surrogatepass")


def _cut(text: Column, starts: Column, length: int) -> Column:
    """``n_removed`` and ``kept`` of a text without the runs at ``starts``; 0 and null if there are none."""
    @F.pandas_udf("n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without_runs(t, at, length) for t, at in zip(texts, starts)],
                            columns=["n_removed", "kept"])
    return cut(F.when(starts.isNotNull(), text), starts)


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text``: rows that repeat a ``doc_id`` with another text differ in ``version``."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text"))


def _marked(docs: DataFrame, length: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Where each row of ``docs`` has repeats, and the texts that were searched for them.

    The first table is ``doc_id, version, n_words, text_sha256, copied, starts``:
    ``copied`` marks rows whose words are all those of an earlier document,
    ``starts`` lists the repeated runs of the others and is null without any.
    The second is ``doc_id, version, text``, one row per key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows, key = _identified(docs), KEY
    profiles = with_results(rows, _profiler(length, seed), "n_words long, text_sha256 string, anchors array<long>",
                            keep=key).checkpoint()
    firsts = (profiles.where(F.col("n_words") >= length).groupBy("text_sha256")
              .agg(F.min(F.struct(*key)).alias("first"), F.min_by("anchors", F.struct(*key)).alias("anchors")))
    anchored = firsts.select("first.doc_id", F.explode("anchors").alias("anchor"))
    shared = (anchored.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor").checkpoint())
    # Joins with a stored table shuffle both sides plainly, so Spark can split a very common key.
    seeds = anchored.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    path = f"{work_dir(docs.sparkSession, 'repeats')}/seeded.parquet"  # texts take far less room there than in a checkpoint
    (rows.join(seeds, "doc_id").dropDuplicates(key).select(*key, "text", "anchors")
     .write.option("compression", "zstd").parquet(path))
    seeded = docs.sparkSession.read.parquet(path)

    # The runs are many but quick to find again, so they are not stored for their two uses.
    runs = seeded.mapInArrow(_runs_at_anchors(length, seed),
                             "one long, two long, doc_id long, version long, start int")
    earliest = (runs.groupBy("one", "two").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("one", "two", "low").checkpoint())
    repeats = (runs.join(earliest, ["one", "two"]).where("doc_id > low")
               .groupBy(*key).agg(F.collect_list("start").alias("starts")))
    marks = (profiles.drop("anchors").join(firsts.select("text_sha256", "first"), "text_sha256", "left")
             .join(repeats, key, "left")
             .select(*key, "n_words", "text_sha256",
                     F.coalesce(F.col("first.doc_id") < F.col("doc_id"), F.lit(False)).alias("copied"), "starts"))
    return marks, seeded.select(*key, "text")


def find_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """``doc_id, version, n_words, n_removed, kept, text_sha256`` for each row of ``docs``.

    A run of ``length`` words is a repeat when a document with a smaller
    ``doc_id`` has the same run; every word inside a repeat is removed.  Runs
    are judged on the texts as given.  ``kept`` holds the remaining words,
    joined by single spaces, where any were removed and is null elsewhere;
    ``text_sha256`` is the digest of all words of the text joined that way.

    Words are separated by ASCII white space.  Null and empty texts have no
    words.  Rows without a ``doc_id`` are left out; rows that repeat one are
    each judged by their own text, whose hash is ``version``.
    """
    marks, texts = _marked(docs, length, seed)
    cut = marks.join(texts, KEY, "left").withColumn("cut", _cut(F.col("text"), F.col("starts"), length))
    return cut.select(*KEY, "n_words",
                      F.when(F.col("copied"), F.col("n_words")).otherwise(F.col("cut.n_removed")).alias("n_removed"),
                      F.when(F.col("copied"), F.lit("")).otherwise(F.col("cut.kept")).alias("kept"), "text_sha256")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` without the repeated words; ``n_chars``, if present, is kept in step.

    Texts without repeats, null texts and rows without a ``doc_id`` stay as they are.
    """
    marks, _ = _marked(docs, length, SEED)
    # Only positions meet the documents here, so their texts are shuffled once.
    found = (marks.where("copied or starts is not null").dropDuplicates(KEY)
             .select(F.col("doc_id").alias("_doc"), "version", "copied", "starts"))
    joined = docs.join(found, (docs["doc_id"] == found["_doc"]) & (F.xxhash64(docs["text"]) == found["version"]), "left")
    kept = F.when(found["copied"], F.lit("")).otherwise(_cut(docs["text"], found["starts"], length)["kept"])
    changes = {"text": F.coalesce(kept, docs["text"])}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changes["n_chars"] = F.when(found["_doc"].isNotNull(), F.length(kept).cast(kind)).otherwise(docs["n_chars"])
    return joined.select(*[changes.get(c, docs[c]).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and a digest of what is left of it without repeated passages."""
    found = find_repeats(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", "n_words", "n_removed",
                        F.when(F.col("n_removed") == 0, F.col("text_sha256"))
                        .otherwise(F.sha2("kept", 256)).alias("kept_sha256"))

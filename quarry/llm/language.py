"""Language identification from hashed subwords.

A text is the average of the embeddings of its letter groups, hashed into a
fixed number of buckets, followed by a linear layer and a softmax.  Both are
trained together by stochastic gradient descent.  Since the layer is linear,
a trained model needs only one small vector per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.quality import held_out
from quarry.llm.rows import with_results
from quarry.sources.tables import table_path

UNKNOWN = "und"
BUCKETS = 1 << 13
SAMPLE = 4_000  # labelled rows to learn from, at most
WIDTH = 16
BLOCK = 1 << 20


class SubwordCounter:
    """Counts the hashed groups of one to four characters inside the words of a text.

    Text is lower-cased; everything ASCII but letters separates words, and a
    word's first and last groups include a mark for its edge.
    """

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        self.fold = np.zeros(128, np.uint32)
        self.fold[97:123] = np.arange(97, 123)

    def __call__(self, text: str) -> np.ndarray:
        counts = np.zeros(self.buckets, np.int64)
        for i in range(0, len(text), BLOCK):
            part = np.frombuffer(f" {text[i:i + BLOCK].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
            ascii_part = part < 128
            letters = np.where(ascii_part, self.fold[np.where(ascii_part, part, 0)], part)
            edge = letters == 0
            group, inner = letters * np.uint32(0x9E3779B1), np.zeros(len(letters), bool)
            counts += self._count(group[~edge])
            for size in (2, 3, 4):
                group = (group[:-1] ^ (group[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + letters[size - 1:]
                inner = inner[:-1] | (edge[size - 2:-1] if size > 2 else False)
                alone = edge[:len(group)] & edge[size - 1:] if size == 2 else False
                counts += self._count(group[~(inner | alone)])
        return counts

    def _count(self, groups: np.ndarray) -> np.ndarray:
        mixed = (groups ^ (groups >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        return np.bincount((mixed >> np.uint32(16)) % np.uint32(self.buckets), minlength=self.buckets)


@dataclass
class LanguageModel:
    """``scores`` has a row per bucket and a column per language; ``floor`` is the calibrated rejection level."""
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    heat: float
    floor: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        logits = (counts @ self.scores / max(1, counts.sum()) + self.bias) / self.heat
        weights = np.exp(logits - logits.max())
        return weights / weights.sum()


def fit_languages(counts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], buckets: int = BUCKETS,
                  width: int = WIDTH, epochs: int = 12, rate: float = 0.5, batch: int = 32,
                  lost_share: float = 0.005, seed: int = 5) -> LanguageModel:
    """Train on sparse bucket counts, ``(buckets, counts)`` per text, and calibrate on a tenth set aside.

    Calibration picks the softmax temperature that makes the probabilities of
    the tenth likeliest, then the level that all but ``lost_share`` of its
    right answers reach.
    """
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(counts))
    aside, use = order[:len(counts) // 10], order[len(counts) // 10:]
    embed = rng.normal(0, 1 / width, (buckets, width))
    layer, bias = np.zeros((width, len(names))), np.zeros(len(names))

    def rows(which):
        x = np.zeros((len(which), buckets))
        for i, k in enumerate(which):
            x[i, counts[k][0]] = counts[k][1]
        return x / np.maximum(1, x.sum(axis=1, keepdims=True))

    def softmax(z):
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(use), max(1, len(use) // batch)):
            x = rows(part)
            hidden = x @ embed
            error = softmax(hidden @ layer + bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            # Averages over thousands of buckets are small, so their embeddings take longer steps.
            embed, layer, bias = (embed - step * 100 * (x.T @ (error @ layer.T)),
                                  layer - step * 10 * (hidden.T @ error), bias - step * error.sum(axis=0))
    scores, heat, floor = embed @ layer, 1.0, 0.0
    if len(aside):
        logits = np.concatenate([rows(p) @ scores for p in np.array_split(aside, len(aside) // 256 + 1)]) + bias
        right = np.arange(len(aside)), target[aside]
        heat = min(np.geomspace(0.05, 5, 60), key=lambda t: -np.log(softmax(logits / t)[right] + 1e-12).mean())
        sure = softmax(logits / heat)
        found = sure.max(axis=1)[sure.argmax(axis=1) == target[aside]]
        floor = float(np.quantile(found, lost_share)) if len(found) else 0.0
    return LanguageModel(names, scores.astype(np.float32), bias, float(heat), floor)


def train_languages(docs: DataFrame, sample: int = SAMPLE, buckets: int = BUCKETS) -> LanguageModel:
    """Fit on at most ``sample`` rows with a text and a ``lang``, chosen by a hash of their ``doc_id`` and text.

    All languages give equally many rows, as far as they have them, so a rare
    one is learnt too.  Rows that repeat are taken once.  Whole texts are
    counted in the tasks; the driver gets at most ``buckets`` counts per row.
    Without any labelled row the model knows no language.
    """
    def make():
        count = SubwordCounter(buckets)

        def sparse(text: bytes) -> tuple:
            counts = count(text.decode("utf-8", "surrogatepass"))
            at = np.flatnonzero(counts)
            return at, counts[at]
        return sparse

    labelled = (docs.where("lang is not null and text is not null and doc_id is not null")
                .select("lang", "text", F.xxhash64("doc_id", "text").alias("key")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = (labelled.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= sample)
              .orderBy("place", "lang").limit(sample).select("lang", "key"))
    rows = with_results(labelled.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"]), make,
                        "at array<int>, n array<long>", keep=["key", "lang"]).toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0), 1.0, 0.0)
    rows = rows.sort_values(["key", "lang"])
    return fit_languages(list(zip(rows["at"], rows["n"])), rows["lang"].tolist(), buckets)


def identify_language(docs: DataFrame, model: LanguageModel, reject: bool = True,
                      keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and its probability ``score``.

    ``und`` with score 0 stands for a text that is null or has no letter.  With ``reject``,
    a text whose best language stays under the model's calibrated level is ``und`` too.
    """
    def make():
        count = SubwordCounter(len(model.scores))

        def identify(text: bytes) -> tuple:
            text = text.decode("utf-8", "surrogatepass")
            if not model.languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            p = model.probabilities(count(text))
            best = int(p.argmax())
            return (UNKNOWN if reject and p[best] < model.floor else model.languages[best]), float(p[best])
        return identify
    return with_results(docs, make, "lang_pred string, score double", keep=keep)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest language of every document, learnt from two thirds of them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    model = train_languages(docs.where(~held_out(1, 3)))
    return (identify_language(docs, model, reject=False, keep=["doc_id"])
            .select("doc_id", held_out(1, 3).alias("held_out"), "lang_pred", "score"))

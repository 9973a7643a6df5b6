"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength, here a weighted sum of
text statistics, and the chance that one document is preferred to another is
the logistic function of the difference of their strengths.  The weights are
learnt from preference pairs, each a good and a bad document; the threshold is
a quantile of the strengths of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import with_results
from quarry.sources.tables import table_path

SAMPLE = 20_000  # labelled rows to learn from, at most
PAIRS_PER_ROW = 8
ACCEPT = 0.7

_GROUPS = {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789",
    "stop": b".,;:", "call": b"!?", "quote": b"\"'()-", "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "line": b"\n", "beyond": bytes(range(128, 256)),
}


class TextStatistics:
    """A fixed number of statistics of a text: shares of characters, and how its words and lines repeat."""

    names = [*_GROUPS, *(f"root_{g}" for g in _GROUPS), "word_length", "distinct_words", "distinct_lines",
             "short", "log_words", "upper_start"]

    def __init__(self):
        self.groups = np.zeros((256, len(_GROUPS)))
        for i, chars in enumerate(_GROUPS.values()):
            self.groups[list(chars), i] = 1

    def __call__(self, text: bytes) -> np.ndarray:
        counts = np.zeros(256)
        for i in range(0, len(text), 1 << 22):
            counts += np.bincount(np.frombuffer(text, np.uint8, min(1 << 22, len(text) - i), i), minlength=256)
        shares = counts @ self.groups / max(1, len(text))
        words, lines = text.split(), text.split(b"\n")
        n = max(1, len(words))
        return np.concatenate([shares, np.sqrt(shares), [
            min(30, len(text) / n) / 10, len(set(words)) / n ** 0.9, len(set(lines)) / len(lines),
            1 / (1 + len(words)), np.log1p(len(words)) / 10, counts[65:91].sum() / n]])


@dataclass
class RankingModel:
    """Strength is ``statistics @ weights``; ``score`` maps it to 0..1 with the threshold at ``accept``."""
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    threshold: float
    slope: float
    accept: float

    def strength(self, statistics: np.ndarray) -> np.ndarray:
        return (statistics - self.centre) / self.scale @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        shift = np.log(self.accept / (1 - self.accept))
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.strength(statistics) - self.threshold) + shift, -30, 30)))


def fit_ranking(good: np.ndarray, bad: np.ndarray, accept: float = ACCEPT, pairs_per_row: int = PAIRS_PER_ROW,
                penalty: float = 1e-4, rounds: int = 60, seed: int = 11) -> RankingModel:
    """Learn weights from pairs of a good and a bad document.

    Each document meets ``pairs_per_row`` random ones of the other kind.  The
    logistic loss of the differences is minimised by Newton steps.  The
    threshold is the quantile of all strengths at the share of bad documents.
    """
    both = np.concatenate([good, bad])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    rng = np.random.default_rng(seed)
    one = np.concatenate([np.repeat(np.arange(len(good)), pairs_per_row), rng.integers(len(good), size=len(bad) * pairs_per_row)])
    two = np.concatenate([rng.integers(len(bad), size=len(good) * pairs_per_row), np.repeat(np.arange(len(bad)), pairs_per_row)])
    x = (good[one] - bad[two]) / scale
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        lost = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
        gradient = penalty * w - x.T @ lost / len(x)
        curve = (x * (lost * (1 - lost))[:, None]).T @ x / len(x) + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w -= step * min(1, 2 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    strengths = (both - centre) / scale @ w
    ordered = np.sort(strengths)
    cut = min(max(1, len(bad)), len(both) - 1)
    threshold = (ordered[cut - 1] + ordered[cut]) / 2
    return RankingModel(w, centre, scale, threshold, 4 / (np.std(strengths) + 1e-9), accept)


def train_ranking(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, accept: float = ACCEPT) -> RankingModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of ``doc_id``.

    The chosen ids go to every task, and only the statistics of these documents
    reach the driver.  Labels other
    than 0 and 1 are ignored.  Without both kinds there is nothing to prefer,
    and every document gets the score ``accept``.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = with_results(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
                        lambda: (lambda measure: lambda text: (measure(text),))(TextStatistics()),
                        "statistics array<double>", keep=["doc_id", "quality"]).toPandas()
    rows = rows.sort_values("doc_id")
    kinds = [np.array(rows["statistics"][rows["quality"] == q].tolist()) for q in (1, 0)]
    if not all(map(len, kinds)):
        size = len(TextStatistics.names)
        return RankingModel(np.zeros(size), np.zeros(size), np.ones(size), 0.0, 1.0, accept)
    return fit_ranking(*kinds, accept=accept)


def score_quality(docs: DataFrame, model: RankingModel, keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``model.accept``).

    Null and empty texts are scored like any other, by statistics that are all zero.
    """
    def make():
        measure = TextStatistics()

        def judge(text: bytes) -> tuple:
            score = float(model.score(measure(text)))
            return score, int(score >= model.accept)
        return judge
    return with_results(docs, make, "score double, predicted int", keep=keep)


def held_out(remainder: int, parts: int):
    """Whether the checksum of ``doc_id`` puts a row into the part that is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    model = train_ranking(docs, labels.where(~held_out(2, 4)))
    return (score_quality(docs, model, keep=["doc_id"])
            .select("doc_id", held_out(2, 4).alias("held_out"), "score", "predicted"))

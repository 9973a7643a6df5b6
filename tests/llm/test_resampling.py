"""Importance resampling against a plain recomputation on small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from quarry.operators.numbering import numbered
from quarry.llm.resampling import RunHasher, crc32_of_slices, resample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string, lang string"


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resampling(rows, target, share=(5, 100), min_words=20, size=10000):
    def counts(texts):
        out = [0] * size
        for text in texts:
            for run in runs(text)[1]:
                out[zlib.crc32(run) % size] += 1
        return out
    s, t = counts(r[1] for r in rows), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + size) / ((s[b] + 1) * (sum(t) + size)))) for b in range(size)]
    out = []
    for doc_id, text, *_ in rows:
        n_words, found = runs(text)
        weight = sum(gain[zlib.crc32(run) % size] for run in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, n_words])
    able = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * share[0] // share[1]], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


def made_up_rows(n=150):
    """Random words with odd characters, empty and missing texts, and one very long word, all made up for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcDEé'9İ") for _ in range(rng.randint(1, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 90))), "x", None) for i in range(n)]
    rows += [(n, None, None, None), (n + 1, "", None, None), (n + 2, " ,. ", None, None), (n + 3, "a" * 5000 + " b c " * 30, None, None)]
    return rows


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_scores_and_ranks_equal_a_plain_recomputation(spark):
    rows = made_up_rows()
    target = [rows[3][1], rows[7][1], None, "b c b c"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), share=(20, 100))
    assert got.columns == ["doc_id", "text", "lang", "n_features", "weight", "score", "rank"]
    found = got.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert in_order(found) == in_order(plain_resampling(rows, target, (20, 100)))
    assert sum(r["rank"] is not None for r in found) > 20


def test_repeated_rows_and_rows_without_id_are_scored(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, None, None)] * 3 + [(None, text, None, None)] * 2
    got = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([("w1",)], "text string"), share=(1, 1))
    found = got.select("doc_id", "n_features", "weight", "score").collect()
    assert in_order(found) == in_order(r[:4] for r in plain_resampling(rows, ["w1"], (0, 1)))
    assert sorted(r["rank"] for r in got.collect()) == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", None, None)], SCHEMA), spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], SCHEMA), none).collect() == []
    assert [r["rank"] for r in resample(docs, none).collect()] == [None]


def test_texts_longer_than_a_chunk_lose_no_run(monkeypatch):
    import quarry.llm.resampling as module
    monkeypatch.setattr(module, "CHUNK_WORDS", 7)
    words = [[b"w%d" % (i % 13) for i in range(n)] for n in (0, 3, 7, 8, 40)]
    found = [(int(t), int(b)) for text, bucket in RunHasher()(words) for t, b in zip(text, bucket)]
    plain = [(t, zlib.crc32(b" ".join(own[i:i + n])) % 10000)
             for t, own in enumerate(words) for n in (1, 2, 3) for i in range(len(own) - n + 1)]
    assert sorted(found) == sorted(plain)


def test_checksums_of_slices_of_any_length():
    raw = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    starts, lengths = np.array([0, 5, 9, 100, 7, 0]), np.array([1, 4, 4, 2000, 255, 3000])
    assert crc32_of_slices(raw, starts, lengths).tolist() == [zlib.crc32(raw[s:s + n]) for s, n in zip(starts, lengths)]


def test_numbers_run_through_the_whole_table(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as seven").repartition(9)
    got = numbered(rows, [rows["seven"].desc(), rows["id"].asc()], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 1001))
    assert [(r["seven"], r["id"]) for r in got] == sorted(((i % 7, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))

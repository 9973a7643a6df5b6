"""Phrase mining against plain counting on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.collocations import PhraseFilter, mine_phrases, pair_marks

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        rows_ = []
        for p, a in phrases.items():
            if 100 * longer[p] >= 80 * a:
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows_.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(rows_)[:top], 1)]
    return sorted(out)


def made_up_rows():
    """Random words with set phrases, marks, odd white space and missing values, all made up for the test."""
    rng = random.Random(2)
    words = ["the", "The", "new", "york", "times", "san", "é", "İx", "a\x00b", "\x1fz", "q r", "🙂"]
    rows = []
    for i in range(400):
        out = []
        for _ in range(rng.randint(0, 30)):
            out.append(rng.choice(["new york times", "san\tsan", "the new york times is", *words]))
            out.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\v", " "]))
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(out)))
    return rows + [("en", None), ("en", ""), ("de", "only once here"), (None, " .. ")]


@pytest.mark.parametrize("vocabulary_bytes", [1 << 20, 0])
def test_phrases_equal_plain_counting(spark, monkeypatch, vocabulary_bytes):
    import quarry.llm.collocations as module
    monkeypatch.setattr(module, "FILTER_WORDS", 100)
    monkeypatch.setattr(module, "CHUNK_WORDS", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in mine_phrases(docs, 5, 40, vocabulary_bytes=vocabulary_bytes).collect())
    assert got == plain_phrases(rows, 5, 40)
    assert len(got) > 60


def test_empty_table_and_texts_without_phrases(spark):
    schema = "lang string, text string"
    assert mine_phrases(spark.createDataFrame([], schema)).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", "a b"), (None, None)], schema)).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 16, 17, 31])
def test_phrases_can_be_read_back_from_their_filter(bits):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << bits, 500)
    for quotient_bits in (0, 1, 9):
        keys = PhraseFilter(bits, quotient_bits)
        high, low = keys.permute(*keys.phrases(ids))
        back = []
        for h, l, row in zip(high, low, keys.pack(high, low)):
            back += keys.words(*keys.restore(*keys.unpack(int(h >> keys.low), row.tobytes())))
        plain = [ids[i:i + n].tolist() for n in (2, 3, 4) for i in range(len(ids) - n + 1) if ids[i:i + n].all()]
        assert back == plain


def test_only_phrases_of_frequent_pairs_are_counted(spark):
    marks = pair_marks(spark.createDataFrame([([1, 2],), ([2, 3],), ([3, 4],)], "ids array<long>"), 4)
    assert np.unpackbits(marks).sum() == 3
    keys = PhraseFilter(4, 0)
    found = keys.words(*keys.phrases(np.array([1, 2, 3, 4, 5, 1, 2, 0, 2, 3, 1, 2, 3]), marks))
    assert sorted(found) == [[1, 2, 3], [1, 2, 3], [1, 2, 3, 4], [2, 3, 4]]
    pairs = PhraseFilter(4, 2, longest=2)
    assert pairs.words(*pairs.phrases(np.array([1, 2, 0, 2, 3]))) == [[1, 2], [2, 3]] and pairs.width == 1

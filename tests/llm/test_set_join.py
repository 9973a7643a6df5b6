"""The similarity join against comparing all pairs of small made-up texts."""

import random
import re

import pytest

import quarry.llm.set_join as module
from quarry.llm.set_join import similar_document_groups

SCHEMA = "doc_id long, text string, component_id string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    size = min(n, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain_groups(rows, top=85):
    """Component of each row: rows with words that share a doc_id or enough shingles are connected."""
    sets = [shingles(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if not sets[i] or not sets[j] or rows[i][0] is None or rows[j][0] is None:
                continue
            both = len(sets[i] & sets[j])
            if rows[i][0] == rows[j][0] or 100 * both >= top * (len(sets[i]) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((doc_id, len(s), least.get(g)) for (doc_id, _, _), s, g in zip(rows, sets, group)), key=str)


def made_up_rows(seed=4):
    """Copies with growing numbers of edits, shared passages and odd rows, all made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(rng.randint(2, 7)))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(10):
        base = [word() for _ in range(rng.randint(40, 160))]
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + base[:rng.randint(2, 12)]))
    texts += ["", None, " \t\n", "one", "ONE", "one two three", "one two  three", "one two three four", "x " * 300, "x " * 9]
    rng.shuffle(texts)
    return [(i, text, "x") for i, text in enumerate(texts)]


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted((tuple(r) for r in similar_document_groups(docs, **options).collect()), key=str)


@pytest.mark.parametrize("tile", [1024, 4])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(module, "TILE_DOCS", tile)
    rows = made_up_rows()
    got = found(spark, rows)
    assert got == plain_groups(rows)
    assert 20 < len({r[2] for r in got}) < len(rows) - 20


def test_search_by_prefixes_alone_misses_no_link(spark, monkeypatch):
    """Without the quick first round, everything rests on the exhaustive one."""
    compare, rounds = module._compare, []

    def skip_first(docs, members, find):
        rounds.append(1)
        return compare(docs, members.where("false") if len(rounds) == 1 else members, find)
    monkeypatch.setattr(module, "_compare", skip_first)
    rows = made_up_rows(8)
    assert found(spark, rows) == plain_groups(rows)


def test_repeated_ids_and_rows_without_id(spark):
    a, b, c = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(3, a, "x"), (3, b, "x"), (3, None, "x"), (1, b, "x"), (7, a, "x"), (7, a, "x"), (None, a, "x"), (None, None, "x"), (9, c, "x")]
    expected = [(3, 4, 1), (3, 4, 1), (3, 0, 3), (1, 4, 1), (7, 4, 1), (7, 4, 1), (None, 4, None), (None, 0, None), (9, 4, 9)]
    assert found(spark, rows) == sorted(expected, key=str)


def test_empty_table(spark):
    assert found(spark, []) == []

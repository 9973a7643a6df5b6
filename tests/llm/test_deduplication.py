"""Near duplicates, repeated passages and benchmark passages against plain Python on small made-up texts."""

import random
import re
from math import comb

import pytest

import quarry.llm.near_duplicates as module
from quarry.llm.contamination import find_contamination
from quarry.operators.components import connected_components
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.repeats import find_repeats, remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def made_up_texts(seed=3):
    """Random words, copies with growing numbers of edits, shared passages and odd rows, all made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passage = [word() for _ in range(70)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(60, 160))]
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", " \t "]).join(copy))
        at = rng.randrange(len(base))
        texts.append(" ".join(base[:at] + passage[:rng.choice([49, 50, 70])] + base[at:]))
    texts += [None, "", "  \n", "one", "One", "one two three", "x" * 300_000, "same " * 400, "a b c d e"]
    rng.shuffle(texts)
    return [(i, t, "clash") for i, t in enumerate(texts)]


def split(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_texts()
    sets = {}
    for i, text, _ in rows:
        words = split(text, lower=True)
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    close = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0
    group = smallest_reachable(list(sets), close)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == [(i, len(sets[i]), group[i], group[i] == i) for i in sorted(sets)]
    assert len(set(group.values())) < len(group)


def test_bands_miss_hardly_any_pair_at_the_threshold():
    m, rows, similarity = module.REGISTERS, module.BAND_ROWS, module.SIMILARITY[0] / module.SIMILARITY[1]
    missed = sum(comb(m, k) * similarity ** k * (1 - similarity) ** (m - k) * (1 - comb(k, rows) / comb(m, rows)) ** module.BANDS
                 for k in range(m + 1))  # k registers agree, and no band lies within them
    assert missed < 5e-6


def test_groups_larger_than_a_tile_are_found_whole(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_DOCS", 3)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[i:i + 60]), "") for i in range(0, 20, 2)]  # only neighbours are similar
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_repeats_equal_a_scan_of_all_runs(spark):
    rows = made_up_texts(5)
    first, expected = {}, []
    for i, text, _ in rows:
        words = split(text)
        covered = [False] * len(words)
        for j in range(len(words) - 49):
            if first.setdefault(tuple(words[j:j + 50]), i) < i:
                covered[j:j + 50] = [True] * 50
        expected.append((i, len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c)))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: r for r in find_repeats(docs).collect()}
    assert [(i, got[i].n_words, got[i].n_removed) for i in sorted(got)] == [e[:3] for e in expected]
    assert sum(e[2] > 0 for e in expected) > 10
    cleaned = {r.doc_id: r for r in remove_repeats(docs).collect()}
    for (i, text, clash), (_, _, removed, kept) in zip(rows, expected):
        assert cleaned[i].text == (kept if removed else text) and cleaned[i].n_words == clash


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, ""), (1, text, ""), (1, "other", ""), (2, text, ""), (None, text, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id, r.n_removed) for r in find_repeats(docs).collect()) == [(1, 0), (1, 0), (1, 0), (2, 60)]
    assert remove_repeats(docs).count() == 5
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == 5 and [r.doc_id for r in groups if not r.kept] == [2]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination_equals_a_scan_of_all_windows(spark, block_bytes):
    rows = made_up_texts(7)
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    source = words_of(rows[0][1] or rows[1][1])
    items = [(1, " ".join(source[:20]).upper()), (2, "-".join(source[5:18])), (3, "one"), (4, None), (5, "..."),
             (6, " ".join(source[30:36])), (3, "one")]
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(13, len(words))
        for j in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[j:j + size]), set()).add(item)
    expected = []
    for i, text, _ in rows:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in windows:
                    found |= windows[tuple(words[j:j + size])]
                    hit |= set(range(j, j + size))
        expected.append((i, len(words), len(hit), len(found), sorted(map(str, found)), 0 < len(hit) * 20 >= len(words)))
    got = find_contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"),
                             keep=["doc_id"], block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == [(*e[:5], bool(e[5])) for e in expected]
    assert sum(e[2] > 0 for e in expected) > 2


def test_a_large_benchmark_is_not_collected(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d", ""), (1, "a b c d", ""), (2, None, ""), (3, "x y", "")], SCHEMA)
    items = spark.createDataFrame([(i, f"w{i} " * 20) for i in range(50)] + [(99, "b c")], "item_id long, text string")
    with monkeypatch.context() as patch:
        for method in ("collect", "toLocalIterator", "toPandas"):
            plain = getattr(type(docs), method)
            patch.setattr(type(docs), method, lambda self, *args, plain=plain, **named: pytest.fail("the items were collected")
                          if "text" in self.columns else plain(self, *args, **named))
        found = find_contamination(docs, items, block_bytes=100)
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in found.collect()) == [(1, 2, ["99"]), (1, 2, ["99"]), (2, 0, []), (3, 0, [])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_groups(docs).count() == find_repeats(docs).count() == find_contamination(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    assert not find_contamination(one, items).first().contaminated


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(i, 100) for i in (100, 101, 102)]


def test_a_repeated_id_without_text_does_not_disturb_its_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, ""), (2, text + " more", ""), (2, None, ""), (2, "  ", "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).where("n_shingles > 0").collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1)]

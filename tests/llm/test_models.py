"""Trained models on held-out rows, and tokenizing, search, URL rules, page text and chat pairs on small rows."""

import hashlib
import os
import random
import time

import numpy as np
import pytest

from quarry.llm import bpe, language, quality
from quarry.llm.main_text import Page, extract_main_text
from quarry.llm.preferences import format_preferences
from quarry.llm.topk import top_inner_products, whole_numbers
from quarry.llm.url_rules import HOST_RULES, RULE_SCHEMA, UrlRule, host_rule, judge_urls


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = quality.ranked_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "some text", 5)], "doc_id long, text string, score int")
    model = quality.train_ranking(docs, spark.createDataFrame([(1, 1), (9, None)], "doc_id long, quality int"))
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)


def test_language_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    model = language.train_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "żółć " * 50)], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_language(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3


def test_language_of_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert language.document_languages(spark, str(tmp_path)).collect() == []
    docs = spark.createDataFrame([(1, "some text", None)], schema)
    assert [r.lang_pred for r in language.identify_language(docs, language.train_languages(docs)).collect()] == ["und"]


def test_a_rare_language_is_learnt_from_a_small_sample(spark):
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choice(words) for _ in range(30))
    common, rare = ["the", "house", "stands", "there", "where", "this"], ["żółć", "gęś", "jaźń", "łąka", "świt"]
    rows = [(i, text(rare if i % 100 == 0 else common), "pl" if i % 100 == 0 else "en") for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:50] * 20, "doc_id long, text string, lang string")
    model = language.train_languages(docs, sample=60)
    found = language.identify_language(docs.where("doc_id % 10 = 0"), model, reject=False).collect()
    assert all(r.lang == r.lang_pred for r in found)


def test_a_query_with_one_missing_vector_is_answered_by_the_other(spark):
    rows = spark.createDataFrame([(50, None), (50, [1, 2]), (7, [3, 4])], "vec_id long, vector array<long>").coalesce(1)
    assert [tuple(r) for r in top_inner_products(rows.where("vec_id = 50"), rows).collect()] == [(50, 1, 7, 11)]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    source = bpe.read_tokenizer()
    plain, tree = Tokenizer.from_str(source), bpe.TreeEncoder(source, piece=64)
    # One after the other: what a word gave alone must not decide what it gives before a stop.
    for text in ("BELGESİ", "BELGESİ,", "belgesi", "BELGESİ.", "Straße", "STRASSE, Straße."):
        assert tree.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    rng = random.Random(4)
    # Made-up texts: long stretches without white space, combining marks, special tokens, odd spaces.
    texts = ["", " ", "a" * 5000, "thequick" * 700, "".join(rng.choice("abcdeé'!  \n<|́") for _ in range(20000)),
             "x<|endoftext|>" * 300, "It's 'S'LL''" * 300, "́" * 900 + " a", "e" + "̣́" * 700, "ΑΣ " * 90,
             "Σ" * 400, "\U0001F600" * 500, "İ" * 200, "a b c\x1cd\x0be", "Thing. thing, THING."]
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert tree.encode(text).tolist() == ids, text[:30]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    for row in bpe.encode_texts(docs, source, decode=True).collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_top_products_equal_full_scoring(spark, monkeypatch):
    import quarry.llm.topk as module
    monkeypatch.setattr(module, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(1)
    vectors = {i: (rng.integers(-3, 4, 6) / 256).tolist() for i in range(200)}  # small numbers make many ties
    rows = [*vectors.items(), (900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_numbers("embedding").alias("vector"))
    got = top_inner_products(table.where("vec_id % 50 = 0"), table).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 200, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://a.Example.NET/en/5?q#x", "a.example.net", "/en/5", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
    ("http://xexample.com/de/1", "xexample.com", "/de/1", None, "allow"),
    ("http://best-spam.example.org/en", "best-spam.example.org", "/en", "^spam^", "block"),
    ("http://x.net?/", "x.net", "", None, "allow"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "kept"), (1, url, "kept")], "page_id long, url string, word string")
    rows = judge_urls(pages, [*HOST_RULES, UrlRule("^spam^", "block"), host_rule("nowhere", "/", "block")]).collect()
    assert [tuple(r) for r in rows] == [(1, url, "kept", host, path, rule, 1 if rule and "/" in rule else 0 if rule else None, verdict)] * 2


def _fits(pattern: str, address: str) -> bool:
    """Whether a rule fits, by trying all ways to lay its characters over the address."""
    def rest(i: int, j: int) -> bool:
        if i == len(pattern):
            return True
        if pattern[i] == "*":
            return any(rest(i + 1, k) for k in range(j, len(address) + 1))
        here = address[j:j + 1]
        if pattern[i] == "^":
            return (j in (0, len(address)) and rest(i + 1, j)
                    or bool(here) and not (here.isascii() and here.isalnum() or here in "_%") and rest(i + 1, j + 1))
        return here == pattern[i] and rest(i + 1, j + 1)

    if not pattern.startswith("||"):
        return any(rest(0, j) for j in range(len(address) + 1))
    host = address.split("/")[0]
    return any(rest(2, j) for j in range(len(host) + 1) if j == 0 or host[j - 1] == ".")


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_url_rules_equal_trying_all(spark, max_bytes):
    rng = random.Random(3)
    some = lambda parts, n: "".join(rng.choice(parts) for _ in range(rng.randint(1, n)))
    urls = ["http://" + some(["a", "bc", ".", "-", "x1"], 5) + some(["/", "a", "bc", "_", "%", "+(", "ü", "x1", "."], 7)
            for _ in range(300)] + [None, "", "http://"]
    rules = [UrlRule(rng.choice(["||", "", ""]) + some(["a", "bc", "x1", "^", "*", "/", ".", "+(", "ü"], 4),
                     rng.choice(["allow", "block"]), rng.randint(0, 1)) for _ in range(150)]
    rules = list({r.pattern: r for r in rules}.values())
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(pages, spark.createDataFrame([(r.pattern, r.verdict, r.priority, None) for r in rules], RULE_SCHEMA),
                      "none", max_broadcast_bytes=max_bytes).collect()
    assert len(rows) == len(urls)
    for row in rows:
        best = min((r for r in rules if _fits(r.pattern, row.host + row.path)),
                   key=lambda r: (-r.priority, -len(r.pattern), r.pattern), default=UrlRule(None, "none"))
        assert (row.rule, row.verdict) == (best.pattern, best.verdict), row


def test_url_rules_of_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), HOST_RULES).collect() == []
    assert [r.verdict for r in judge_urls(pages, []).collect()] == ["allow"]


ARTICLE = "<h1>A title</h1><p>First   part of <b>the</b> story,<br>with some length &amp; weight.<p>Short.<p>Last part, which is longer again."
TEXT = "A title\nFirst part of the story, with some length & weight.\nShort.\nLast part, which is longer again."


@pytest.mark.parametrize("page, text", [
    (f"<html><body><nav><a href='/'>Home</a></nav><article>{ARTICLE}</article><footer>Imprint</footer>", TEXT),
    (f"<body><header><h2>Site</h2></header><div id=page><div class='side-bar menu'>Menu</div><div>{ARTICLE}</div>"
     "<section id='comments'><p>A reader wrote a long comment here, longer than all the rest of this page.</p></section></div>", TEXT),
    (f"<script>var a = '<p>no</p>'</script><main><form>Your name</form>{ARTICLE}<aside>More</aside><!-- x --></main>", TEXT),
    (None, ""), ("", ""), ("just text", "just text"), ("<nav>Menu only</nav>", ""), ("<div>" * 5000 + "deep", "deep"), ("a < b <", "a < b <")])
def test_main_text(spark, page, text):
    row = extract_main_text(spark.createDataFrame([(1, page)], "page_id long, html string"), keep=["page_id"]).first()
    assert (row.text, row.n_chars) == (text, len(text))


def paragraphs(n, size):
    return [("word " * size)[:size - 1] + "." for _ in range(n)]


@pytest.mark.parametrize("before, parts, after", [
    ("<div id=page>", [paragraphs(10, 300), paragraphs(5, 200)], "</div>"),
    ("<div><ul><li><a href='/'>Home</a><li><a href='/new'>News</a></ul>", [paragraphs(10, 300), paragraphs(1, 40)], "</div>"),
    ("", [["A short lead paragraph."], paragraphs(5, 300)], "<div><a href='/'>Home</a> | <a href='/new'>News</a></div>")])
def test_main_text_keeps_every_part_of_a_page_without_article(before, parts, after):
    page = before + "".join(f"<div>{''.join(f'<p>{p}</p>' for p in part)}</div>" for part in parts) + after
    assert Page(f"<body>{page}</body>").text() == "\n".join(p for part in parts for p in part)
    lead = f"<body>Bare text with <a href='/'>a link</a>.<div>{page}</div></body>"
    assert Page(lead).text().startswith("Bare text with a link.\n")


@pytest.mark.parametrize("page, text", [
    (f"<div class='content no-sidebar'><article>{ARTICLE}</article></div>", TEXT),
    (f"<div class=has-sidebar><div>{ARTICLE}</div></div>", TEXT),
    (f"<div class=widget aria-hidden=true><main>{ARTICLE}</main></div><p>Imprint", TEXT),
    (f"<article>{ARTICLE}</article><div class=related><article>Another title</article></div>", TEXT),
    ("<article><p>One.<section id=discussion><h2 id=related-work>Two</h2><p title='the hidden cost'>Three."
     "<p hidden>no</p><p style='display: none'>no</p><div id=comments>no</div></section></article>", "One.\nTwo\nThree.")])
def test_main_text_skips_whole_names_only(page, text):
    assert Page(f"<body>{page}").text() == text


@pytest.mark.parametrize("page, text", [
    (f"<p>See <svg viewBox='0 0 1 1'/> here <math/>now.</p>{ARTICLE}<svg><text>no</text></svg>", f"See here now.\n{TEXT}"),
    (f"<p>See <svg><title/><g><path d='M0'/></g><text>no</text></svg>here.</p>{ARTICLE}", f"See here.\n{TEXT}"),
    (f"<svg><path d='M0'>{ARTICLE}", TEXT),
    (f"<object data=a>{ARTICLE}<p>See <object data=b><p>no</p></object>here.</p>", f"{TEXT}\nSee here."),
    ("<p>See <noscript><div>no</div></noscript>here.</p>", "See here.")])
def test_main_text_goes_on_after_embedded_elements(page, text):
    assert Page(f"<body><article>{page}</article>").text() == text


@pytest.mark.parametrize("name", ["cookie-bar", "post-comments", "user-comments", "newsletter-box", "widget-area", "footer-links",
                                  "advert-box", "siteFooter", "cookieBar"])
def test_main_text_skips_boxes_named_in_several_words(name):
    box = f"<div class='{name}'><p>A whole sentence that is not part of the article.</p></div>"
    assert Page(f"<body>{box}<article>{ARTICLE}{box}</article>{box}").text() == TEXT


def test_main_text_with_quotes_in_unquoted_values():
    page = "<p>One <a title=it's>two</a> three</p><p>Don't</p><p class = \"a>b\" id='c>d'>Five</p>"
    assert Page(f"<body><article>{page}</article>").text() == "One two three\nDon't\nFive"


def test_main_text_of_many_open_elements():
    for tag in ("<div>", "<div class=a>", "<b>", "<ul><li>", "<p><table><tr><td>"):
        start = time.perf_counter()
        assert Page("<body>" + tag * 50_000 + "deep").text() == "deep"
        assert time.perf_counter() - start < 20


def test_preference_pairs(spark):
    schema = "conv_id long, turn long, role string, text string, extra int"
    # Made-up chats: 1 parts at the third turn, 2 continues, 3 has one side only, 4 is the same on both.
    chosen = [(1, 2, "assistant", "yes", 0), (1, 0, "system", None, 0), (1, 1, "user", "hi", 0), (1, 1, "user", "hi", 0),
              (2, 0, "user", "a", 0), (3, 0, "user", "a", 0), (4, 0, "user", "a", 0), (None, 0, "user", "a", 0)]
    rejected = [(1, 0, "system", "", 0), (1, 1, "user", "hi", 0), (1, 2, "assistant", "no", 0), (1, 3, "user", "why", 0),
                (2, 0, "user", "a", 0), (2, 1, "assistant", "b", 0), (4, 0, "user", "a", 0)]
    rows = {r.conv_id: r for r in format_preferences(*(spark.createDataFrame(x, schema) for x in (chosen, rejected))).collect()}
    assert sorted(rows) == [1, 2, 4] and [rows[i].n_shared for i in (1, 2, 4)] == [2, 1, 1]
    one = rows[1]
    assert one.prompt == "<|system|>\n\n<|end|>\n<|user|>\nhi\n<|end|>\n"
    assert [one.chosen[a:b] for a, b in one.chosen_mask] == ["yes\n<|end|>\n"]
    assert [one.rejected[a:b] for a, b in one.rejected_mask] == ["no\n<|end|>\n"]
    assert rows[2].chosen == "" and rows[2].rejected_mask and rows[4].rejected == ""


def test_pipeline_keeps_its_columns(spark, sf0001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    coded = corpus_pipeline.run(spark, sf0001)
    assert coded.columns == [*docs.columns, "ids", "n_tokens", "decoded_sha256"]
    assert 0 < coded.count() < docs.count()
    coder = bpe.TreeEncoder(bpe.read_tokenizer())
    for row in coded.limit(20).collect():
        assert row.decoded_sha256 == hashlib.sha256(coder.decode(np.frombuffer(row.ids, "<u4")).encode()).hexdigest()
    assert os.environ["TOKENIZER_DIR"]

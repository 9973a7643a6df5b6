"""Text processing: markup removal, tokens, lemmas, term filtering and TF-IDF.

Everything is a JVM expression or a join.  Per-document arrays are rebuilt
from an exploded ``(offset, pos, ...)`` table; when the documents are hash
partitioned by ``offset`` first, the explode, the broadcast lookups and the
regrouping all run in one stage without a further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast

# Innermost template: "{{" up to "}}" with no other "{{" between.  Single braces may stand
# inside, alone or around text, as in arguments and tables.  Possessive repeats keep the
# match from recursing, however long the template is.
TEMPLATE = r"\{\{[^{}]*+(?:(?:\{(?!\{)[^{}]*+\}|\{(?!\{)|\}(?!\}))[^{}]*+)*+\}\}"
# Innermost link: "[[" and "]]" with no other "[[" between; group 1 is what follows the first "|", or all.
LINK = r"\[\[(?:(?:[^\[\]|]|\[(?!\[))*+\|)?((?:[^\[\]]|\[(?!\[))*+)\]\]"
# Maximal runs of Unicode letters and digits.
TOKEN = r"[\p{L}\p{N}]+"
LETTERS_ONLY = r"^\p{L}+\z"


def _replace_innermost(text: Column, opening: str, pattern: str, replacement: str) -> Column:
    """Replace matches of ``pattern``, which holds no other such match, until none remain.

    Each pass replaces every innermost match; a pass that finds none marks
    the text done, and the remaining passes return it untouched.  So a page
    costs (nesting depth + 1) scans, while the number of ``opening`` marks
    only bounds the loop.
    """
    n_open = F.size(F.regexp_extract_all(text, F.lit(opening), 0))
    passes = F.filter(F.sequence(F.lit(0), n_open), lambda i: i > 0)
    start = F.struct(text.alias("text"), F.lit(False).alias("done"))

    def step(acc, _i):
        found = acc["text"].rlike(pattern)
        return (F.when(acc["done"], acc)
                .when(found, F.struct(F.regexp_replace(acc["text"], pattern, replacement).alias("text"),
                                      F.lit(False).alias("done")))
                .otherwise(F.struct(acc["text"].alias("text"), F.lit(True).alias("done"))))

    return F.aggregate(passes, start, step, lambda acc: acc["text"])


def clean_wiki_text(body: Column) -> Column:
    """Reduce wiki markup to plain text, in a fixed order of steps.

    Comments, references, templates (nested ones innermost first), tables and
    category links are removed; links, also those in the label of another
    link, and external links become their label;
    bold/italic apostrophe runs and heading "=" runs go; remaining HTML tags
    are dropped; white space runs become one space.
    """
    t = F.regexp_replace(body, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?s)<ref(?:\s[^>]*)?/>", "")
    t = F.regexp_replace(t, r"(?s)<ref(?:\s[^>]*)?>.*?</ref>", "")
    t = _replace_innermost(t, r"\{\{", TEMPLATE, "")
    t = F.regexp_replace(t, r"(?s)\{\|.*?\|\}", "")
    t = F.regexp_replace(t, r"\[\[Category:[^\]]*\]\]", "")
    t = _replace_innermost(t, r"\[\[", LINK, "$1")
    t = F.regexp_replace(t, r"\[[A-Za-z][A-Za-z0-9+.\-]*://[^\s\]]*\s+([^\]]*)\]", "$1")
    t = F.regexp_replace(t, r"'{2,}", "")
    t = F.regexp_replace(t, r"(?m)^[ \t]*=+[ \t]*(.*?)[ \t]*=+[ \t]*$", "$1")
    t = F.regexp_replace(t, r"</?[A-Za-z][^>]*>", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.regexp_replace(t, r"^ | \z", "")


def tokenize(text: Column) -> Column:
    """Maximal runs of letters and digits, in order, case kept."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def explode_tokens(docs: DataFrame, tokens: str = "tokens", keys=("offset", "title")) -> DataFrame:
    """``keys, pos, token``; a document without tokens keeps one row with null pos."""
    return docs.select(*keys, F.posexplode_outer(tokens).alias("pos", "token"))


def lemmatize_long(tokens_long: DataFrame, dictionary: DataFrame,
                   max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Adds ``lemma``: the dictionary lemma of an exactly equal form, else the token."""
    lookup = bounded_broadcast(dictionary.select(F.col("form").alias("token"), "lemma"),
                               max_broadcast_bytes)
    return (tokens_long.join(lookup, "token", "left")
            .withColumn("lemma", F.coalesce("lemma", "token")))


def term_keep(lemma: Column, is_stop: Column, min_len: int = 3) -> Column:
    """Long enough, letters only, and not a stop word (tested before lower-casing)."""
    return (F.length(lemma) >= min_len) & lemma.rlike(LETTERS_ONLY) & ~is_stop


def mark_stop_words(lemmas_long: DataFrame, stop_words: DataFrame,
                    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Adds ``is_stop`` by an exact, case-sensitive lookup in the stop list."""
    stops = bounded_broadcast(stop_words.select(F.col("word").alias("lemma"))
                              .distinct().withColumn("is_stop", F.lit(True)), max_broadcast_bytes)
    return (lemmas_long.join(stops, "lemma", "left")
            .withColumn("is_stop", F.coalesce("is_stop", F.lit(False))))


def filter_documents(docs: DataFrame, terms: str = "terms", min_terms: int = 2) -> DataFrame:
    """Drop null records and documents with fewer than ``min_terms`` terms (repeats count)."""
    return docs.where(F.col(terms).isNotNull() & (F.size(terms) >= min_terms))


def ordered_list(pos: Column, value: Column, keep: Column | None = None) -> Column:
    """Aggregate: the values ordered by position, nulls and unkept rows skipped."""
    item = F.struct(pos.alias("p"), value.alias("v"))
    cond = pos.isNotNull() if keep is None else (pos.isNotNull() & keep)
    return F.transform(F.sort_array(F.collect_list(F.when(cond, item))), lambda s: s["v"])


def build_vocabulary(terms_long: DataFrame, size: int = 20000) -> DataFrame:
    """``term_id, term, n``: the ``size`` most frequent terms, ties by term.

    Counting aggregates partially per task; the top-k keeps ``size`` rows per
    task, and numbering runs over those ``size`` rows only.
    """
    counts = terms_long.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_id"), "term", "n")


def term_frequencies(terms_long: DataFrame, vocab: DataFrame, keys: Sequence[str] = ("offset",)) -> DataFrame:
    """Raw counts of vocabulary terms per document, which ``keys`` name (the vocabulary is broadcast)."""
    v = F.broadcast(vocab.select("term_id", "term"))
    return (terms_long.join(v, "term", "inner")
            .groupBy(*keys, "term_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def inverse_document_frequency(tf: DataFrame, vocab: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``term_id, term, df, idf`` with ``idf = ln((N + 1) / (df + 1))``."""
    df = tf.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
    return (vocab.select("term_id", "term").join(df, "term_id", "left")
            .fillna(0, ["df"])
            .crossJoin(F.broadcast(n_docs))
            .select("term_id", "term", F.col("df").cast("bigint"),
                    F.log((F.col("N") + 1) / (F.col("df") + 1)).alias("idf")))


def tfidf(tf: DataFrame, idf: DataFrame, keys: Sequence[str] = ("offset",)) -> DataFrame:
    """``keys, term_id, term, weight = tf * idf``, unnormalised (idf is vocabulary-sized)."""
    return (tf.join(F.broadcast(idf.select("term_id", "idf")), "term_id")
            .select(*keys, "term_id", "term", (F.col("tf") * F.col("idf")).alias("weight")))


def sparse_rows(weights: DataFrame, docs: DataFrame, size: DataFrame, key: str = "offset") -> DataFrame:
    """One row per document: ``size``, ascending ``indices`` and aligned ``values``."""
    packed = weights.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("_e"))
    return (docs.select(key, "title").join(packed, key, "left")
            .crossJoin(F.broadcast(size))
            .select(key, "title", F.col("size").cast("int"),
                    F.coalesce(F.transform("_e", lambda e: e["term_id"]),
                               F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.transform("_e", lambda e: e["weight"]),
                               F.array().cast("array<double>")).alias("values")))

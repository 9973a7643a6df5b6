"""Wiki TF-IDF: what is the term weighting of a wiki dump?

Page records are parsed, markup is reduced to text, text is tokenized,
tokens are mapped to lemmas, short, non-alphabetic and stop-word lemmas are
dropped, and the remaining terms are weighted by TF-IDF over the most
frequent terms of the corpus.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import concepts as C
from quarry.operators import links as L
from quarry.operators import text as T
from quarry.operators.tables import top_k
from quarry.plans.outputs import RunOutputs
from quarry.session import default_parallelism
from quarry.sources import wiki as W
from quarry.sources.tables import read_table

VOCAB_SIZE = 20000
MIN_TERMS = 2
KEY = "offset"


class WikiCorpus:
    """The stages of the text job over one dump, built lazily and shared.

    The records are hash partitioned by ``offset`` once, up front.  Every
    later per-document step (explode, dictionary and stop-word lookups,
    regrouping, term counts, sparse rows) keeps that partitioning, so the
    only other shuffles are the corpus-wide term and document counts.
    """

    def __init__(self, spark: SparkSession, root: str, vocab_size: int = VOCAB_SIZE,
                 partitions: int | None = None, records: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.vocab_size = vocab_size
        raw = records if records is not None else read_table(spark, root, "page_xml", spread=False)
        # At least one partition per core, and never fewer than the input's
        # own splits, so partitions stay near the reader's split size.
        n = partitions or max(default_parallelism(spark), raw.rdd.getNumPartitions(), 1)
        self.records = raw.repartition(n, KEY)

    @cached_property
    def pages(self) -> DataFrame:
        return W.extract_wiki_pages(self.records)

    @cached_property
    def rejected(self) -> DataFrame:
        return W.rejected_page_records(self.records)

    @cached_property
    def text(self) -> DataFrame:
        return self.pages.select(KEY, "title", T.clean_wiki_text(F.col("body")).alias("text"))

    @cached_property
    def tokens(self) -> DataFrame:
        return self.text.select(KEY, "title", T.tokenize(F.col("text")).alias("tokens"))

    @cached_property
    def stop_words(self) -> DataFrame:
        return W.read_stop_words(read_table(self.spark, self.root, "stop_words"))

    @cached_property
    def dictionary(self) -> DataFrame:
        return W.lemma_dictionary(read_table(self.spark, self.root, "lemma_forms"))

    @cached_property
    def lemma_terms(self) -> DataFrame:
        """Per document: ``lemmas`` (all tokens) and ``terms`` (kept, lower-cased)."""
        long = T.explode_tokens(self.tokens)
        long = T.lemmatize_long(long, self.dictionary)
        long = T.mark_stop_words(long, self.stop_words)
        keep = T.term_keep(F.col("lemma"), F.col("is_stop"))
        return (long.groupBy(KEY, "title")
                .agg(T.ordered_list(F.col("pos"), F.col("lemma")).alias("lemmas"),
                     T.ordered_list(F.col("pos"), F.lower("lemma"), keep).alias("terms")))

    @cached_property
    def documents(self) -> DataFrame:
        return (T.filter_documents(self.lemma_terms, "terms", MIN_TERMS)
                .select(KEY, "title", "terms").persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def terms_long(self) -> DataFrame:
        return self.documents.select(KEY, "title", F.explode("terms").alias("term"))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return T.build_vocabulary(self.terms_long, self.vocab_size).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def tf(self) -> DataFrame:
        return T.term_frequencies(self.terms_long, self.vocabulary, [KEY, "title"])

    @cached_property
    def idf(self) -> DataFrame:
        n_docs = self.documents.agg(F.count(F.lit(1)).alias("N"))
        return T.inverse_document_frequency(self.tf, self.vocabulary, n_docs)

    @cached_property
    def weights(self) -> DataFrame:
        return T.tfidf(self.tf, self.idf, [KEY])

    def release(self) -> None:
        """Unpersist the cached stages that have been built."""
        for name in ("documents", "vocabulary"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    def sparse_vectors(self, weights: DataFrame | None = None) -> DataFrame:
        size = self.vocabulary.agg(F.count(F.lit(1)).alias("size"))
        return T.sparse_rows(weights if weights is not None else self.weights,
                             self.documents, size, KEY)


def extract_wiki_pages(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Well-formed page records with a non-empty body: offset, page id, title, namespace, redirect target, body.

    Writes ``pages``, and ``rejected_pages`` with the offsets of records that are not well-formed.
    """
    out = outputs or RunOutputs(spark, "extract_wiki_pages")
    corpus = WikiCorpus(spark, root)
    return out.write_accepted("pages", corpus.records, corpus.pages.select(
        KEY, "page_id", "title", "ns", "redirect_title", "body"), corpus.rejected)


def wiki_pages_from_dump(spark: SparkSession, path: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Page id, title, namespace, redirect target and body of each page in a folder of wiki dump files.

    Pages with an empty body are dropped.  Writes ``pages``, and
    ``rejected_pages`` with the records that are not well-formed.
    """
    out = outputs or RunOutputs(spark, "wiki_pages_from_dump")
    records = W.read_xml_records(spark, path).persist(StorageLevel.MEMORY_AND_DISK)
    out.write("rejected_pages", records.join(W.rejected_page_records(records), "offset").select("reason", "xml"), read_back=False)
    pages = out.write("pages", W.extract_wiki_pages(records).select("page_id", "title", "ns", "redirect_title", "body"))
    records.unpersist()
    return pages


def clean_wiki_markup(spark: SparkSession, root: str) -> DataFrame:
    """Each page's body reduced from wiki markup to plain text."""
    return WikiCorpus(spark, root).text


def tokenize_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page's runs of letters and digits, in order."""
    return WikiCorpus(spark, root).tokens


def lemmatize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each page's tokens mapped to dictionary lemmas, order and repeats kept."""
    return WikiCorpus(spark, root).lemma_terms.select(KEY, "title", "lemmas")


def read_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """The distinct stop-word entries exactly as stored."""
    return W.read_stop_words(read_table(spark, root, "stop_words"))


def filter_page_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each page's lemmas that are long, alphabetic and not stop words, lower-cased."""
    return WikiCorpus(spark, root).lemma_terms.select(KEY, "title", "terms")


def filter_short_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pages with at least two terms: the documents of the TF-IDF matrix."""
    return WikiCorpus(spark, root).documents


def assign_doc_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` is the record's offset in the dump: unique, 64-bit, and the
    same in every table of the job, with nothing to materialise first."""
    return docs.select(F.col(KEY).alias("doc_id"), KEY, "title")


def assign_page_ids(spark: SparkSession, root: str) -> DataFrame:
    """A unique 64-bit id for every document."""
    return assign_doc_ids(WikiCorpus(spark, root).documents)


def duplicate_titles(pages: DataFrame) -> DataFrame:
    return (pages.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_pages"),
                 F.max(KEY).alias("latest_offset"),
                 F.max_by("page_id", KEY).alias("latest_page_id"))
            .where(F.col("n_pages") >= 2))


def duplicate_page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles on more than one page record, with the latest record's offset and page id."""
    return duplicate_titles(WikiCorpus(spark, root).pages)


def build_term_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent terms with their 0-based indexes."""
    return WikiCorpus(spark, root).vocabulary


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each vocabulary term in each document."""
    return WikiCorpus(spark, root).tf.select(KEY, "term_id", "term", "tf")


def inverse_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and smoothed idf of each vocabulary term."""
    return WikiCorpus(spark, root).idf


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each document, unnormalised."""
    return WikiCorpus(spark, root).weights


def tfidf_sparse_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The TF-IDF matrix as one sparse vector (indices, values) per document."""
    return WikiCorpus(spark, root).sparse_vectors()


def related_wiki_pages(spark: SparkSession, root: str, offset: int | None = None, n: int = 10) -> DataFrame:
    """The ``n`` documents most similar to one by the cosine of their TF-IDF weights, ties by offset.

    ``offset`` names the document, by default the first one with a positive
    weight.  Its vector has at most one row per vocabulary term, so it is
    broadcast, and one pass over the weights scores every other document.
    """
    corpus = WikiCorpus(spark, root)
    weights = corpus.weights.where("weight > 0").select(KEY, "term", "weight")
    if offset is None:
        offset = weights.agg(F.min(KEY)).first()[0]
    given = weights.where(F.col(KEY) == F.lit(offset)).select("term", F.col("weight").alias("given"))
    length = given.agg(F.sqrt(F.sum(F.col("given") * F.col("given"))).alias("length")).first().length
    scored = (weights.where(F.col(KEY) != F.lit(offset)).join(F.broadcast(given), "term", "left").groupBy(KEY)
              .agg((F.sum(F.col("weight") * F.col("given"))
                    / F.sqrt(F.sum(F.col("weight") * F.col("weight"))) / F.lit(length)).alias("cosine"))
              .select(KEY, F.round("cosine", 9).alias("similarity")).where("similarity > 0"))
    best = top_k(scored, "similarity", n, KEY)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("similarity"), KEY)))
    return (corpus.documents.select(KEY, "title").join(F.broadcast(ranked), KEY)
            .select("rank", KEY, "title", "similarity").orderBy("rank"))


def wiki_tfidf_job(spark: SparkSession, root: str, vocab_size: int = VOCAB_SIZE,
                   outputs: RunOutputs | None = None) -> DataFrame:
    """The whole text job; returns ``offset, title, term, weight``.

    Writes ``rejected_records``, ``documents`` (with ``doc_id``),
    ``vocabulary``, ``idf``, ``weights`` and ``sparse_vectors``.
    """
    out = outputs or RunOutputs(spark, "wiki_tfidf_job")
    corpus = WikiCorpus(spark, root, vocab_size)
    out.write("rejected_records", corpus.rejected, read_back=False)
    docs = corpus.documents
    out.write("documents", docs.select(F.col(KEY).alias("doc_id"), KEY, "title", "terms"),
              read_back=False)
    out.write("vocabulary", corpus.vocabulary, read_back=False)
    idf = out.write("idf", corpus.idf)
    weights = out.write("weights", T.tfidf(corpus.tf, idf, [KEY, "title"]))
    out.write("sparse_vectors", corpus.sparse_vectors(weights), read_back=False)
    corpus.release()
    return weights.select(KEY, "title", "term", "weight")


def wiki_concepts_job(spark: SparkSession, root: str, k: int = 25, n_terms: int = 10, vocab_size: int = VOCAB_SIZE,
                      outputs: RunOutputs | None = None) -> DataFrame:
    """The ``k`` strongest concepts of the wiki, each with the ``n_terms`` terms that weigh most in it.

    A concept is a singular vector of the TF-IDF matrix, whose entries are
    large for terms that occur in the same documents.  Writes
    ``rejected_records``, ``term_vectors`` (every term's weight per concept)
    and ``document_weights`` (the same for documents, from the left singular
    vectors; matrix entry = sum of document weight x singular value x term weight).
    """
    out = outputs or RunOutputs(spark, "wiki_concepts_job")
    corpus = WikiCorpus(spark, root, vocab_size)
    out.write("rejected_records", corpus.rejected, read_back=False)
    vocabulary = [r.term for r in corpus.vocabulary.orderBy("term_id").collect()]
    weights = out.write("weights", corpus.weights)
    values, vectors = [], [[] for _ in vocabulary]
    if not weights.where("weight > 0").isEmpty():
        values, vectors = C.strongest_concepts(C.tfidf_rows(corpus.documents, vocabulary), k, len(vocabulary))
        values, vectors = values.tolist(), vectors.tolist()
    by_term = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(zip(vocabulary, vectors))],
                                    "term_id int, term string, entries array<double>")
    strength = spark.createDataFrame([(i, v) for i, v in enumerate(values, 1)], "concept int, singular_value double")
    terms = out.write("term_vectors", by_term.select("term_id", "term", F.posexplode("entries").alias("place", "weight"))
                      .select((F.col("place") + 1).alias("concept"), "term_id", "term", "weight")
                      .join(F.broadcast(strength), "concept"))
    if values:
        entries = C.document_concepts(weights, by_term.select("term_id", "entries"), values, KEY)
        pages = corpus.documents.select(KEY, "title", F.explode(F.sequence(F.lit(1), F.lit(len(values)))).alias("concept"))
        out.write("document_weights", pages.join(entries, [KEY, "concept"], "left").fillna(0.0, ["weight"]), read_back=False)
    corpus.release()
    place = F.row_number().over(Window.partitionBy("concept").orderBy(F.desc(F.abs("weight")), "term"))
    return (terms.withColumn("rank", place).where(F.col("rank") <= n_terms)
            .select("concept", "singular_value", "rank", "term", "weight"))


def wiki_page_rank_job(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Each article with the number of articles that link to it and its share of a long walk along the links.

    Links to redirects count for the article that these lead to.  Writes
    ``rejected_records``, ``titles`` (the last page of each title with the
    titles it links to), ``links`` and ``ranks``.
    """
    out = outputs or RunOutputs(spark, "wiki_page_rank_job")
    records = read_table(spark, root, "page_xml")
    out.write("rejected_records", W.rejected_page_records(records), read_back=False)
    latest = out.write("titles", L.latest_titles(W.extract_wiki_pages(records)))
    articles = latest.where("redirect_title is null").select(F.col(KEY).alias("node"), "title")
    links = out.write("links", L.article_links(latest))
    received = links.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("n_links"))
    return out.write("ranks", articles.join(L.page_rank(articles, links), "node").join(received, "node", "left")
                     .select("title", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), "page_rank"))


READ_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_words"

"""From raw documents to token ids: the cleaning steps of a training corpus, in order.

Every stage takes ``(spark, docs, tables_root)`` and returns the documents it
keeps, with the columns it was given; the last one adds the token ids and a
digest of the text that they decode to.

Null and empty texts pass the quality ranking only if it accepts them, and the
later stages leave them as they are.  Repeated rows are judged alike and stay
or go together; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_texts, read_tokenizer
from quarry.llm.contamination import find_contamination
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.quality import score_quality, train_ranking
from quarry.llm.repeats import remove_repeats
from quarry.session import work_dir
from quarry.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that the quality ranking, learnt from all labels, rejects."""
    labelled = spark.read.parquet(table_path(tables_root, "documents"))
    model = train_ranking(labelled, spark.read.parquet(table_path(tables_root, "labels")))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Cut passages of fifty words and more that an earlier document has."""
    return remove_repeats(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = find_contamination(docs, spark.read.parquet(table_path(tables_root, "benchmark")))
    return found.where("not contaminated").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Add the token ids of every text, and the digest of the text decoded from them."""
    coded = encode_texts(docs, read_tokenizer(), decode=True)
    return coded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality ranking", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written as Parquet and read by the next."""
    docs = spark.read.parquet(table_path(tables_root, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

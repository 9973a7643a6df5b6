"""Wiki dump records, the stop-word list and the lemma dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields read from each <page> element; attributes of <text> are ignored.
# ns and id are read as text and cast afterwards, so that an odd value in a
# well-formed record gives a null field instead of rejecting the record.
PAGE_SCHEMA = ("title string, ns string, id string, redirect struct<_title: string>, "
               "revision struct<text: string>, _corrupt_record string")
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}


def read_xml_records(spark, path: str, tag: str = "page") -> DataFrame:
    """One row per ``<tag>`` element of large XML dumps: ``offset, xml``.

    A record runs from ``<tag>`` to the next ``</tag>`` of the same file; what
    lies outside is ignored, also an element that its file does not finish.
    Files are read as text cut at the opening tags, so a large dump is split
    across tasks like any text file, and a broken record leaves the others as
    they are.  ``offset`` is a unique id that grows with the position in a file.
    """
    close = f"</{tag}>"
    return (spark.read.option("lineSep", f"<{tag}>").option("recursiveFileLookup", True).text(path)
            .where(F.contains("value", F.lit(close)))
            .select(F.monotonically_increasing_id().alias("offset"),
                    F.concat(F.lit(f"<{tag}>"), F.substring_index("value", close, 1), F.lit(close)).alias("xml")))


# Anything but white space and comments after the root element.
AFTER_PAGE = r"(?s)</page\s*>(?:\s|<!--.*?-->)*+\S"


def parse_page_records(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse one ``<page>`` element per row with Spark's XML reader (JVM-side).

    Returns ``offset, page_id, title, ns, redirect_title, body, malformed``;
    entities in the text are decoded by the parser.  The parsed record passes
    through a generator, which filters are not pushed below, so each record
    is parsed once and where its row lies.
    """
    parsed = F.struct(F.from_xml(F.col(xml_col), PAGE_SCHEMA, XML_OPTIONS).alias("p"),
                      F.col(xml_col).rlike(AFTER_PAGE).alias("goes_on"))
    return records.select("offset", F.inline(F.array(parsed))).select(
        "offset",
        F.col("p.id").try_cast("bigint").alias("page_id"),
        F.col("p.title").alias("title"),
        F.col("p.ns").try_cast("int").alias("ns"),
        F.col("p.redirect._title").alias("redirect_title"),
        F.col("p.revision.text").alias("body"),
        (F.col("p._corrupt_record").isNotNull() | F.col("goes_on")).alias("malformed"))


def extract_wiki_pages(records: DataFrame) -> DataFrame:
    """Well-formed pages with a non-empty body; redirects and all namespaces kept."""
    parsed = parse_page_records(records)
    return (parsed.where(~F.col("malformed") & F.col("body").isNotNull() & (F.col("body") != ""))
            .drop("malformed"))


def rejected_page_records(records: DataFrame) -> DataFrame:
    parsed = parse_page_records(records)
    return (parsed.where(F.col("malformed"))
            .select("offset", F.lit("malformed_xml").alias("reason")))


def read_stop_words(words: DataFrame, col: str = "word") -> DataFrame:
    """The distinct entries as stored: not trimmed, not case-folded."""
    return words.select(F.col(col).alias("word")).distinct()


def lemma_dictionary(forms: DataFrame) -> DataFrame:
    """One lemma per form; a form listed with several takes the smallest."""
    return forms.groupBy("form").agg(F.min("lemma").alias("lemma"))

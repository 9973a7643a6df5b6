"""URL filters: many pattern rules, few of which are ever tried on a URL.

A rule is written like the lines of public filter lists: ``||`` stands for the
start of a host or of one of its parent domains, ``*`` for anything, and ``^``
for a separator or the end.  Each rule is filed under the rarest of the
literal words that a matching URL must contain.  The words of a URL fetch the
rules filed under them, and only those are tried as regular expressions.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast
from quarry.sources.tables import table_path

WORD = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs that fit ``pattern``; rules of a higher ``priority`` go before, then longer ones."""
    pattern: str
    verdict: str
    priority: int = 0
    name: str | None = None


def host_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains, where the path starts with ``path``."""
    return UrlRule(f"||{host}{path}", verdict, 1, f"{host}{path}")


HOST_RULES = [host_rule("net", "/", "block"), host_rule("example.net", "/en/", "allow"),
              host_rule("example.com", "/de/", "block"), host_rule("org", "/fr/", "allow")]
# Addresses that advertise or harvest clicks, whatever their domain.
PATTERN_RULES = [UrlRule(p, "block") for p in (
    "^spam^", "^casino^", "^pills^", "^viagra^", "^porn^", "^xxx^", "^adserver^", "^doubleclick^", "^clickbait^",
    "^torrent^", "^warez^")]


RULE_SCHEMA = "pattern string, verdict string, priority int, name string"


def to_regex(pattern: Column) -> Column:
    """The regular expression for a rule's pattern, over the host and path of a URL."""
    anchored = pattern.startswith("||")
    text = F.regexp_replace(F.when(anchored, F.substr(pattern, F.lit(3))).otherwise(pattern),
                            r"([\x00-\x7F&&[^A-Za-z0-9*^]])", r"\\$1")
    text = F.replace(F.replace(text, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit("(?:^|[^A-Za-z0-9_%]|$)"))
    return F.concat(F.when(anchored, F.lit(r"^(?:[^/]*\.)?")).otherwise(F.lit("")), text)


def literal_words(pattern: Column) -> Column:
    """The whole words that every fitting URL contains; words at an open end or a ``*`` may go on."""
    text = F.when(pattern.startswith("||"), pattern).otherwise(F.concat(F.lit("*"), pattern))
    return F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])"), 1)


def url_host(url: Column | str) -> Column:
    """From the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column | str) -> Column:
    """From the end of the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(address: Column) -> Column:
    """The distinct words of an address, and the empty one under which rules without words are filed."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(address, F.lit(f"({WORD})"), 1)))


def file_rules(rules: DataFrame, addresses: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each rule as ``word, regex, priority, length, name, verdict``, under its literal word that is rarest in ``addresses``.

    Rules without such a word are filed under the empty one.
    """
    called = F.coalesce("name", "pattern")
    ready = (rules.where("pattern is not null")
             .select(F.explode_outer(literal_words(F.col("pattern"))).alias("word"),
                     F.struct(to_regex(F.col("pattern")).alias("regex"), F.coalesce("priority", F.lit(0)).alias("priority"),
                              F.length(called).alias("length"), called.alias("name"), "verdict").alias("rule"))
             .withColumn("word", F.coalesce("word", F.lit(""))))
    counts = (addresses.select(F.explode(_words(F.col("address"))).alias("word"))
              .join(bounded_broadcast(ready.select("word").distinct(), max_broadcast_bytes), "word", "left_semi")
              .groupBy("word").count())
    return (ready.join(counts, "word", "left")
            .groupBy("rule").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))["word"].alias("word"))
            .select("word", "rule.*"))


def judge_urls(pages: DataFrame, rules: DataFrame | list[UrlRule], default: str = "allow", url: str = "url",
               max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule``, ``rule_priority`` and ``verdict``.

    ``rules`` is a list, or a table with the columns of ``RULE_SCHEMA``.  The
    rule is the fitting one of the highest priority, then the longest, then
    the first in the alphabet; ``rule`` is its name or pattern.  Where none
    fits, ``rule`` is null and ``verdict`` is ``default``.  A null URL, or one
    without ``://``, has an empty host and path.  Input columns named like a
    result give way to it.

    Any number of rules may be given: their index goes to every task if it
    takes at most ``max_broadcast_bytes``, and is joined by a shuffle beyond.
    """
    if isinstance(rules, list):
        rules = pages.sparkSession.createDataFrame([astuple(r) for r in rules], RULE_SCHEMA)
    results = ["host", "path", "rule", "rule_priority", "verdict"]
    kept = [c for c in pages.columns if c not in results]
    rows = (pages.select(F.struct(*kept).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"))
            .withColumn("address", F.concat("host", "path")))
    index = bounded_broadcast(file_rules(rules, rows, max_broadcast_bytes), max_broadcast_bytes)

    fits = F.expr("address rlike regex")
    best = F.struct((-F.col("priority")).alias("a"), (-F.col("length")).alias("b"), "name", "verdict")
    tried = (rows.withColumn("row", F.monotonically_increasing_id())
             .withColumn("word", F.explode(_words(F.col("address"))))
             .join(index, "word", "left")
             .groupBy("row").agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"),
                                 F.min(F.when(fits, best)).alias("best")))
    return tried.select("page.*", "host", "path", F.col("best.name").alias("rule"), (-F.col("best.a")).alias("rule_priority"),
                        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every page's URL; ``rule`` names the host rule that decided."""
    judged = judge_urls(spark.read.parquet(table_path(root, "pages")).select("page_id", "url"), HOST_RULES + PATTERN_RULES)
    listed = F.col("rule_priority") == 1
    return judged.select("page_id", "host", "path", F.when(listed, F.col("rule")).alias("rule"), "verdict",
                         F.when(~listed, F.col("rule")).alias("pattern"))

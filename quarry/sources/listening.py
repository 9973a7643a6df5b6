"""Listening data: the play log, the artist catalog and the artist aliases.

All three arrive as text lines ``(line_no, line)``.  Parsing is strict and
JVM-side; malformed lines are kept apart with a reason instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import SMALL_INT_TEXT, int32_or_null, is_int_text, strip_control


def _split_int_fields(lines: DataFrame, fields, names: list[str],
                      fast_valid: str | None = None) -> DataFrame:
    """Type each of ``names`` from the split ``fields`` and add ``reject_reason``.

    Validity is one ``transform`` over the split array (1 a non-integer
    field, 2 an out-of-range one), so a filter on the reason that Catalyst
    pushes below the projection still splits each line only once or twice.
    """
    n = len(names)
    split = lines.select("line_no", "line", fields.alias("_f"))

    def code(x):
        return (F.when(~is_int_text(x), F.lit(1))
                .when(int32_or_null(x).isNull(), F.lit(2)).otherwise(F.lit(0)))

    worst = F.array_max(F.transform(F.col("_f"), code))
    reason = F.when(F.size("_f") != n, F.lit("field_count"))
    if fast_valid:
        reason = (F.when(F.col("line").rlike(fast_valid), F.lit(None).cast("string"))
                  .when(F.size("_f") != n, F.lit("field_count")))
    reason = (reason.when(worst == 1, F.lit("not_an_integer"))
              .when(worst == 2, F.lit("out_of_range")))
    return split.select("line_no", "line",
                        *[int32_or_null(F.get(F.col("_f"), i)).alias(names[i]) for i in range(n)],
                        reason.alias("reject_reason"))


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Split each line at single spaces after dropping trailing empty fields.

    Returns ``line_no, line, user_id, artist_id, n_plays, reject_reason``; a
    valid line has exactly three 32-bit integer fields and a null reason.
    """
    fields = F.split(F.regexp_replace("line", r" +\z", ""), " ", -1)
    fast = rf"^{SMALL_INT_TEXT} {SMALL_INT_TEXT} {SMALL_INT_TEXT} *\z"
    return _split_int_fields(lines, fields, ["user_id", "artist_id", "n_plays"], fast)


def ingest_play_log(lines: DataFrame) -> DataFrame:
    """``line_no, user_id, artist_id, n_plays`` for every valid log line."""
    return (parse_play_lines(lines).where(F.col("reject_reason").isNull())
            .select("line_no", "user_id", "artist_id", "n_plays"))


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """Tab-separated ``variant_id, canonical_id`` with a reject reason."""
    fields = F.split(F.regexp_replace("line", r"\t+\z", ""), "\t", -1)
    fast = rf"^{SMALL_INT_TEXT}\t{SMALL_INT_TEXT}\t*\z"
    return _split_int_fields(lines, fields, ["variant_id", "canonical_id"], fast)


def ingest_artist_aliases(lines: DataFrame) -> DataFrame:
    """One ``canonical_id`` per ``variant_id`` from the alias lines."""
    return last_aliases(parse_alias_lines(lines))


def last_aliases(parsed: DataFrame) -> DataFrame:
    """One ``canonical_id`` per ``variant_id``: the valid line with the greatest line_no wins.

    ``max_by`` aggregates partially before the shuffle, so a variant repeated
    on many lines costs one row per map task.
    """
    valid = parsed.where(F.col("reject_reason").isNull())
    return (valid.groupBy("variant_id")
            .agg(F.max_by("canonical_id", "line_no").alias("canonical_id")))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("line_no", "line", F.col("reject_reason").alias("reason")))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Split at the first tab into id and name; reason for lines that are dropped."""
    parts = lines.select("line_no", "line", F.split(F.col("line"), "\t", 2).alias("_p"))
    texts = parts.select("line_no", "line", F.size("_p").alias("_n"),
                         F.get(F.col("_p"), 0).alias("_id"), F.get(F.col("_p"), 1).alias("_name"))
    typed = texts.select("*", int32_or_null(F.col("_id")).alias("artist_id"))
    return typed.select(
        "line_no", "line", "artist_id", strip_control(F.col("_name")).alias("name"),
        F.when(F.col("_n") < 2, F.lit("no_tab"))
         .when(~is_int_text(F.col("_id")), F.lit("not_an_integer"))
         .when(F.col("artist_id").isNull(), F.lit("out_of_range"))
         .alias("reject_reason"))


def ingest_artist_catalog(lines: DataFrame) -> DataFrame:
    """``line_no, artist_id, name`` for each line with a tab and an integer id."""
    return (parse_catalog_lines(lines).where(F.col("reject_reason").isNull())
            .select("line_no", "artist_id", "name"))

"""Record linkage: how well does a score threshold separate true matches?

The input is ``pair_lines`` (``line_no, block, line``): CSV blocks of
already-compared record pairs.  Pairs are parsed, profiled, scored by
summing five comparison fields, and cross-tabulated per threshold against
their true match status.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.linkage import (THRESHOLDS, fit_match_model, flag_threshold, match_probability, match_score,
                                      score_distribution, threshold_crosstab)
from quarry.operators.profile import column_summary, ranked_counts, row_count, summary_long
from quarry.operators.split import split_sides
from quarry.operators.tables import head_rows
from quarry.operators.thresholds import best_thresholds, threshold_quality
from quarry.plans.outputs import RunOutputs
from quarry.sources.pairs import (FLAG_FIELDS, NAME_FIELDS, NUMERIC_FIELDS, accepted_pairs, bind_pair_fields, pair_file_headers,
                                  parse_pair_lines, read_pair_blocks as parse_blocks, read_pair_files,
                                  rejected_pairs)
from quarry.sources.tables import read_table


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return parse_blocks(read_table(spark, root, "pair_lines"))


def read_pair_blocks(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Typed record pairs, one per accepted data line; writes ``pairs`` and ``rejected_pairs``."""
    out = outputs or RunOutputs(spark, "read_pair_blocks")
    parsed = parse_pair_lines(read_table(spark, root, "pair_lines"))
    return out.write_accepted("pairs", parsed, accepted_pairs(parsed), rejected_pairs(parsed))


def preview_pair_blocks(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` record pairs in file order, the same on every run."""
    return head_rows(_pairs(spark, root), n, ["line_no"])


def pair_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of parsed pairs; header, empty and rejected lines are not pairs."""
    return row_count(_pairs(spark, root))


def pair_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per match flag, most frequent first."""
    return ranked_counts(_pairs(spark, root), "is_match")


def pair_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each numeric pair column."""
    return column_summary(_pairs(spark, root), NUMERIC_FIELDS)


def pair_summary_long(spark: SparkSession, root: str) -> DataFrame:
    """The column summary as one double per (statistic, column); null where a statistic is undefined."""
    return summary_long(pair_column_summary(spark, root))


def pair_match_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's score: the sum of the last-name, postcode and three birth-date comparisons, nulls as 0."""
    return match_score(_pairs(spark, root)).select("line_no", "id_1", "id_2", "score", "is_match")


def pair_threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each pair once per threshold (4.0, 2.0) with whether its score reaches it."""
    scored = pair_match_scores(spark, root)
    return flag_threshold(scored, THRESHOLDS).select(
        "line_no", "threshold", "score", "above", "is_match")


def pair_threshold_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Pairs above and below each threshold, split by match flag; an empty cell is null."""
    return threshold_crosstab(match_score(_pairs(spark, root)), THRESHOLDS)


def pair_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per exact score and match flag, the table from which a threshold is chosen."""
    return score_distribution(match_score(_pairs(spark, root)))


def linkage_threshold_report(spark: SparkSession, root: str,
                             thresholds=THRESHOLDS, outputs: RunOutputs | None = None) -> DataFrame:
    """The whole linkage job; returns the threshold crosstab.

    Writes to the run folder: ``rejected_lines`` (line_no, block, line,
    reason), ``pairs`` (the typed table), ``match_counts``, ``summary_long``,
    ``score_distribution`` and ``crosstab``.
    """
    out = outputs or RunOutputs(spark, "linkage_threshold_report")
    parsed = parse_pair_lines(read_table(spark, root, "pair_lines"),
                              keep=("line_no", "block")).persist(StorageLevel.MEMORY_AND_DISK)
    out.write("rejected_lines", rejected_pairs(parsed, keep=("line_no", "block")), read_back=False)
    pairs = out.write("pairs", accepted_pairs(parsed, keep=("line_no", "block")))
    parsed.unpersist()
    return _write_report(out, pairs, thresholds)


def linkage_report_from_files(spark: SparkSession, path: str, thresholds=THRESHOLDS,
                              outputs: RunOutputs | None = None) -> DataFrame:
    """The whole linkage job on a folder of CSV files, whose headers tell the order of their columns.

    Returns and writes what :func:`linkage_threshold_report` does, with
    ``file`` in place of the block and line number, and the ``headers`` found.
    """
    out = outputs or RunOutputs(spark, "linkage_report_from_files")
    lines = read_pair_files(spark, path)
    headers = out.write("headers", pair_file_headers(lines))
    parsed = parse_pair_lines(bind_pair_fields(lines, headers),
                              keep=("file", "source_line")).persist(StorageLevel.MEMORY_AND_DISK)
    out.write("rejected_lines", rejected_pairs(parsed, keep=("file",), line_col="source_line")
              .withColumnRenamed("source_line", "line"), read_back=False)
    pairs = out.write("pairs", accepted_pairs(parsed, keep=("file",)))
    parsed.unpersist()
    return _write_report(out, pairs, thresholds)


def link_records(scored: DataFrame, threshold: float) -> DataFrame:
    """Each record id of the scored pairs with its entity: ``record_id, entity_id, n_records``.

    A pair links its records when its score reaches ``threshold``; records
    that any chain of links joins are one entity, named by its smallest id.
    """
    records = scored.select(F.explode(F.array("id_1", "id_2")).alias("record_id")).distinct()
    links = scored.where(F.col("score") >= F.lit(float(threshold))).select(F.col("id_1").alias("a"), F.col("id_2").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "record_id")
    entities = records.join(found, "record_id", "left").select(
        "record_id", F.coalesce("component", "record_id").alias("entity_id"))
    sizes = entities.groupBy("entity_id").agg(F.count("*").alias("n_records"))
    return entities.join(sizes, "entity_id").select("record_id", "entity_id", "n_records")


def linked_records_job(spark: SparkSession, root: str, threshold: float = 4.0,
                       outputs: RunOutputs | None = None) -> DataFrame:
    """Group records into entities by the pairs that score at least ``threshold``; one row per record.

    Writes ``rejected_lines``, ``links`` (the linking pairs with their scores)
    and ``entities``.  The true match status takes no part.
    """
    out = outputs or RunOutputs(spark, "linked_records_job")
    parsed = parse_pair_lines(read_table(spark, root, "pair_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    out.write("rejected_lines", rejected_pairs(parsed), read_back=False)
    scored = out.write("scores", match_score(accepted_pairs(parsed)).select("line_no", "id_1", "id_2", "score"))
    parsed.unpersist()
    out.write("links", scored.where(F.col("score") >= F.lit(float(threshold))), read_back=False)
    return out.write("entities", link_records(scored, threshold))


def learned_linkage_job(spark: SparkSession, root: str, held_out: float = 0.1, seed: int = 42,
                        outputs: RunOutputs | None = None) -> DataFrame:
    """Precision, recall and F1 on held-out pairs of the plain sum score and of a model learned from labelled pairs.

    Rows of the same two records are on one side.  Each score's threshold is
    the one with the best F1 on the train side; without train rows it and the
    learned score are null, and no model is saved.  Writes ``rejected_lines``,
    ``model``, ``scores`` (each pair's side and both scores) and ``report``.
    """
    out = outputs or RunOutputs(spark, "learned_linkage_job")
    parsed = parse_pair_lines(read_table(spark, root, "pair_lines"))
    pairs = out.write_accepted("pairs", parsed, accepted_pairs(parsed), rejected_pairs(parsed))
    records = F.concat_ws(":", F.least("id_1", "id_2"), F.greatest("id_1", "id_2"))
    sided = split_sides(match_score(pairs, name="sum").withColumn("records", records), "records", (1 - held_out, held_out), seed=seed)
    train = out.hold(sided.where("side = 'train'"))
    if train.isEmpty():
        scored = sided.withColumn("learned", F.lit(None).cast("double"))
    else:
        fit_match_model(train, NAME_FIELDS + FLAG_FIELDS).write().overwrite().save(out.path("model"))
        scored = match_probability(PipelineModel.load(out.path("model")), sided)
    scores = out.write("scores", scored.select("line_no", "id_1", "id_2", "side", "sum", "learned", "is_match"))
    out.release()
    by_name = scores.unpivot(["side", "is_match"], ["sum", "learned"], "name", "score")
    names = spark.createDataFrame([("sum",), ("learned",)], "name string")
    thresholds = out.write("thresholds", names.join(best_thresholds(by_name.where("side = 'train'")), "name", "left"))
    return out.write("report", threshold_quality(by_name.where("side = 'test'"), thresholds).withColumnRenamed("name", "score"))


def _write_report(out: RunOutputs, pairs: DataFrame, thresholds) -> DataFrame:
    """Write the profile, score distribution and crosstab of typed pairs; returns the crosstab."""
    out.write("row_count", row_count(pairs), read_back=False)
    out.write("match_counts", ranked_counts(pairs, "is_match"), read_back=False)
    out.write("summary_long", summary_long(column_summary(pairs, NUMERIC_FIELDS)), read_back=False)
    dist = out.write("score_distribution", score_distribution(match_score(pairs)))
    return out.write("crosstab", threshold_crosstab(dist, thresholds, from_distribution=True))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw ``pair_lines`` table, used by the
# tests to check the reports above.

def _sql_int(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({expr} AS INTEGER) END")


def _sql_double(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, "
            r"'[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({expr} AS DOUBLE) END")


def _pairs_sql() -> str:
    from quarry.sources.pairs import FLAG_FIELDS, ID_FIELDS, NAME_FIELDS, PAIR_FIELDS
    raw = ",\n    ".join(
        f"CASE WHEN f[{i + 1}] <> '?' THEN f[{i + 1}] END AS r_{n}" for i, n in enumerate(PAIR_FIELDS))
    typed = []
    for n in PAIR_FIELDS:
        if n in ID_FIELDS or n in FLAG_FIELDS:
            typed.append(f"{_sql_int('r_' + n)} AS {n}")
        elif n in NAME_FIELDS:
            typed.append(f"{_sql_double('r_' + n)} AS {n}")
        else:
            typed.append(f"CASE upper(r_{n}) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS {n}")
    bad = " OR ".join(f"(r_{n} IS NOT NULL AND {n} IS NULL)" for n in PAIR_FIELDS)
    cols = ", ".join(PAIR_FIELDS)
    return f"""WITH split_lines AS (
  SELECT line_no, string_split(line, ',') AS f FROM pair_lines
  WHERE NOT contains(line, 'id_1') AND line <> ''
), raw AS (
  SELECT line_no, len(f) AS nf,
    {raw}
  FROM split_lines
), typed AS (
  SELECT line_no, nf, {', '.join('r_' + n for n in PAIR_FIELDS)},
    {', '.join(typed)}
  FROM raw
), pairs AS (
  SELECT line_no, {cols} FROM typed
  WHERE nf = 12 AND NOT ({bad})
    AND id_1 IS NOT NULL AND id_2 IS NOT NULL AND is_match IS NOT NULL
), scored AS (
  SELECT line_no, id_1, id_2, is_match,
    COALESCE(CAST(cmp_lname_c1 AS DOUBLE), 0) + COALESCE(CAST(cmp_plz AS DOUBLE), 0)
      + COALESCE(CAST(cmp_by AS DOUBLE), 0) + COALESCE(CAST(cmp_bd AS DOUBLE), 0)
      + COALESCE(CAST(cmp_bm AS DOUBLE), 0) AS score
  FROM pairs
)"""


PAIRS_SQL = _pairs_sql()

READ_PAIR_BLOCKS_SQL = PAIRS_SQL + "\nSELECT * FROM pairs"
PAIR_ROW_COUNT_SQL = PAIRS_SQL + "\nSELECT COUNT(*)::BIGINT AS n FROM pairs"
PAIR_MATCH_COUNTS_SQL = PAIRS_SQL + """
SELECT is_match, COUNT(*)::BIGINT AS n FROM pairs GROUP BY is_match ORDER BY n DESC, is_match"""
PAIR_COLUMN_SUMMARY_SQL = PAIRS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS field, COUNT({c})::BIGINT AS n, AVG({c}::DOUBLE) AS mean, "
    f"STDDEV_SAMP({c}::DOUBLE) AS stddev, MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max FROM pairs"
    for c in NUMERIC_FIELDS)
PAIR_SUMMARY_LONG_SQL = PAIRS_SQL + ", summary AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS field, COUNT({c})::DOUBLE AS count, AVG({c}::DOUBLE) AS mean, "
    f"STDDEV_SAMP({c}::DOUBLE) AS stddev, MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max FROM pairs"
    for c in NUMERIC_FIELDS) + ")\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS metric, field, {m} AS value FROM summary"
    for m in ["count", "mean", "stddev", "min", "max"])
PAIR_MATCH_SCORES_SQL = PAIRS_SQL + "\nSELECT line_no, id_1, id_2, score, is_match FROM scored"
PAIR_THRESHOLD_FLAGS_SQL = PAIRS_SQL + """
SELECT line_no, t.threshold, score, score >= t.threshold AS above, is_match
FROM scored CROSS JOIN (VALUES (4.0::DOUBLE), (2.0::DOUBLE)) t(threshold)"""
PAIR_THRESHOLD_CROSSTAB_SQL = PAIRS_SQL + """
SELECT t.threshold, score >= t.threshold AS above,
  NULLIF(COUNT(*) FILTER (WHERE is_match), 0)::BIGINT AS n_true,
  NULLIF(COUNT(*) FILTER (WHERE NOT is_match), 0)::BIGINT AS n_false
FROM scored CROSS JOIN (VALUES (4.0::DOUBLE), (2.0::DOUBLE)) t(threshold)
GROUP BY 1, 2"""
PAIR_SCORE_DISTRIBUTION_SQL = PAIRS_SQL + """
SELECT score, is_match, COUNT(*)::BIGINT AS n FROM scored GROUP BY score, is_match"""

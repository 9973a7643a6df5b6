"""Artist recommendation from a listening log with implicit feedback.

Inputs are three text tables of ``(line_no, line)``: the play log
(``user artist count``), the artist catalog (``id TAB name``) and the alias
list (``variant TAB canonical``).  Artist ids are resolved one alias hop,
profiled, factorised with implicit-feedback ALS, and ranked per user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as R
from quarry.operators.foldin import best_items, fold_in_users
from quarry.operators.names import PER_EDIT, first_namesakes
from quarry.operators.numbering import numbered
from quarry.operators.profile import column_ranges
from quarry.operators.split import split_sides
from quarry.plans.outputs import RunOutputs
from quarry.sources import listening as S
from quarry.sources.tables import read_table
from quarry.session import default_parallelism, ensure_checkpoint_dir

DEFAULT_USER = 999001
RATINGS_PER_BLOCK = 5_000_000
ALS_PARAMS = dict(rank=10, reg=0.01, alpha=1.0, max_iter=5, seed=42)


def _plays(spark, root):
    return S.ingest_play_log(read_table(spark, root, "play_lines"))


def _aliases(spark, root):
    return S.ingest_artist_aliases(read_table(spark, root, "alias_lines"))


def _catalog(spark, root):
    return S.ingest_artist_catalog(read_table(spark, root, "artist_lines"))


def _canonical(spark, root):
    return R.canonicalize_ids(_plays(spark, root), _aliases(spark, root))


def _ingest(spark, root, table: str, name: str, parse, accept, outputs: RunOutputs | None) -> DataFrame:
    """Parse a table of lines once and write its accepted and rejected lines."""
    out = outputs or RunOutputs(spark, f"ingest_{name}")
    parsed = parse(read_table(spark, root, table))
    return out.write_accepted(name, parsed, accept(parsed), S.rejected_lines(parsed))


def _accepted(*columns: str):
    return lambda parsed: parsed.where(F.col("reject_reason").isNull()).select(*columns)


def ingest_play_log(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Valid play-log lines as (line_no, user_id, artist_id, n_plays); writes ``plays`` and ``rejected_plays``."""
    return _ingest(spark, root, "play_lines", "plays", S.parse_play_lines,
                   _accepted("line_no", "user_id", "artist_id", "n_plays"), outputs)


def ingest_artist_catalog(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Catalog lines with a tab and an integer id as (line_no, artist_id, trimmed name).

    Writes ``catalog`` and ``rejected_catalog``.
    """
    return _ingest(spark, root, "artist_lines", "catalog", S.parse_catalog_lines,
                   _accepted("line_no", "artist_id", "name"), outputs)


def ingest_artist_aliases(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """One canonical id per variant id, the last valid line winning; writes ``aliases`` and ``rejected_aliases``."""
    return _ingest(spark, root, "alias_lines", "aliases", S.parse_alias_lines, S.last_aliases, outputs)


def play_id_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest user and artist ids of the parsed log, as written."""
    r = column_ranges(_plays(spark, root), ["user_id", "artist_id"])
    return r.select("min_user_id", "max_user_id", "min_artist_id", "max_artist_id")


def canonical_plays(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """The parsed log with aliased artist ids replaced by their canonical id (one hop, rows not merged).

    Writes ``canonical_plays``.
    """
    out = outputs or RunOutputs(spark, "canonical_plays")
    return out.write("canonical_plays", _canonical(spark, root).select("line_no", "user_id", "artist_id", "n_plays"))


def canonical_play_totals(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Total plays and lines per (user, canonical artist); writes ``play_totals``."""
    out = outputs or RunOutputs(spark, "canonical_play_totals")
    return out.write("play_totals", R.play_totals(_canonical(spark, root)).select(
        "user_id", "artist_id", "total_plays", "n_lines"))


def unresolved_alias_chains(spark: SparkSession, root: str) -> DataFrame:
    """Aliases whose target is itself an alias, with the id the second hop would reach."""
    return R.alias_chains(_aliases(spark, root))


def _pair_level(plays: DataFrame) -> DataFrame:
    """Lines and plays per (user, artist): the shuffle is keyed on both ids, so
    a listener with a huge share of the log is spread over many tasks."""
    return R.play_totals(plays, ["user_id", "artist_id"])


def listener_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: lines, distinct artists, plays and share of all lines.

    Distinct artists are counted from the (user, artist) level, whose rows
    are combined per task before the shuffle by user; no task receives a
    listener's raw rows.
    """
    pairs = _pair_level(_canonical(spark, root))
    per_user = pairs.groupBy("user_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_artists"),
        F.sum("total_plays").alias("total_plays"))
    # Stored, so that the log is parsed and shuffled once for the rows and their total.
    ensure_checkpoint_dir(spark)
    per_user = per_user.checkpoint()
    total = per_user.agg(F.sum("n_lines").alias("_all"))
    return (per_user.crossJoin(F.broadcast(total))
            .select("user_id", F.col("n_lines").cast("bigint"), "n_artists",
                    F.col("total_plays").cast("bigint"),
                    (F.col("n_lines") / F.col("_all")).alias("share")))


def artist_listener_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical artist: distinct listeners, lines and plays (two-level, skew-safe)."""
    pairs = _pair_level(_canonical(spark, root))
    return pairs.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_listeners"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("total_plays").cast("bigint").alias("total_plays"))


def lookup_artists_by_id(spark: SparkSession, root: str,
                         ids: Sequence[int] | None = None) -> DataFrame:
    """Catalog lines whose artist id is in ``ids``; by default the three ids on most lines, which have several names."""
    catalog = _catalog(spark, root)
    if ids is not None:
        return catalog.where(F.col("artist_id").isin([int(i) for i in ids]))
    most = catalog.groupBy("artist_id").count().orderBy(F.desc("count"), "artist_id").limit(3)
    return catalog.join(F.broadcast(most), "artist_id", "left_semi").select("line_no", "artist_id", "name")


def _history(plays: DataFrame, user_id: int) -> DataFrame:
    return (plays.where(F.col("user_id") == int(user_id))
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.col("n_plays").cast("bigint")).alias("total_plays")))


def user_history_artists(spark: SparkSession, root: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """The canonical artists one listener played, with line and play counts."""
    return _history(_canonical(spark, root), user_id)


def history_names(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Catalog lines of the artists in ``history``, each line once (semi-join)."""
    return catalog.join(history.select("artist_id"), "artist_id", "left_semi").select(
        "line_no", "artist_id", "name")


def user_history_names(spark: SparkSession, root: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """Catalog lines of the artists one listener played, each line once."""
    return history_names(_catalog(spark, root), _history(_canonical(spark, root), user_id))


def attach_names(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per ranked artist and catalog line; a null name when there is none."""
    return ranked.join(catalog.select("artist_id", "name"), "artist_id", "left")


def top_artist_names(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five most played canonical artists, ranked, with every catalog name they have."""
    totals = R.play_totals(_canonical(spark, root), ["artist_id"])
    top = (totals.orderBy(F.desc("total_plays"), F.asc("artist_id")).limit(n)
           .withColumn("_k", F.lit(1)))
    ranked = R.top_n_per_key(top, "_k", "total_plays", "artist_id", n)
    return (attach_names(ranked, _catalog(spark, root))
            .select(F.col("rank").cast("int"), "artist_id", "total_plays", "name"))


def als_blocks(training: DataFrame) -> int:
    """User and item blocks for ALS: one per core, and more where a block would hold too many ratings."""
    return max(default_parallelism(training.sparkSession), -(-training.count() // RATINGS_PER_BLOCK))


def _training(spark, root) -> DataFrame:
    plays = _canonical(spark, root).select("user_id", "artist_id", "n_plays")
    parts = default_parallelism(spark)
    if plays.rdd.getNumPartitions() < parts:
        plays = plays.repartition(parts)
    return plays.persist(StorageLevel.MEMORY_AND_DISK)


def _fit(spark, root, training=None):
    training = training if training is not None else _training(spark, root)
    return R.fit_implicit_als(training, num_blocks=als_blocks(training), **ALS_PARAMS), training


def item_latent_factors(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's latent vector from implicit-feedback ALS on the canonical log."""
    model, _ = _fit(spark, root)
    return R.item_factors(model)


def user_latent_factors(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's latent vector from the same fit."""
    model, _ = _fit(spark, root)
    return R.user_factors(model)


def score_user_artist_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Predicted preference (factor dot product) for every played (user, artist)."""
    model, training = _fit(spark, root)
    pairs = training.select("user_id", "artist_id").distinct()
    return R.score_pairs(model, pairs).select("user_id", "artist_id", "prediction")


def candidate_pairs(spark: SparkSession, root: str,
                    users: Sequence[int] = (DEFAULT_USER,)) -> DataFrame:
    """Every listed user paired with every artist of the canonical log."""
    return R.candidate_pairs(spark, users, _canonical(spark, root))


def recommend_for_users(spark: SparkSession, root: str,
                        users: Sequence[int] = (DEFAULT_USER,), n: int = 5) -> DataFrame:
    """Top artists per listed user, played ones included, ties to the smaller id."""
    model, _ = _fit(spark, root)
    return R.recommend_for_users(spark, model, users, n)


def recommend_unheard(spark: SparkSession, root: str,
                      users: Sequence[int] = (DEFAULT_USER,), n: int = 5) -> DataFrame:
    """Top artists per listed user among artists that user never played."""
    model, training = _fit(spark, root)
    return R.recommend_for_users(spark, model, users, n, seen=training)


def recommend_all_users(spark: SparkSession, root: str, n: int = 5, outputs: RunOutputs | None = None) -> DataFrame:
    """Top artists for every listener in one batch; writes ``recommendations``."""
    out = outputs or RunOutputs(spark, "recommend_all_users")
    model, training = _fit(spark, root)
    result = out.write("recommendations", R.recommend_all(model, n))
    training.unpersist()
    return result


def artist_recommendation_job(spark: SparkSession, root: str, user_id: int = DEFAULT_USER,
                              n: int = 5, outputs: RunOutputs | None = None) -> DataFrame:
    """The whole recommender job for one user; returns the top ``n`` with names.

    Writes ``rejected_plays``, ``rejected_catalog``, ``rejected_aliases``,
    ``plays``, ``catalog``, ``aliases``, ``id_ranges``, ``canonical_plays``,
    ``history_names``, ``user_factors``, ``item_factors`` and
    ``recommendations``.
    """
    out = outputs or RunOutputs(spark, "artist_recommendation_job")
    play_parsed = S.parse_play_lines(read_table(spark, root, "play_lines")).persist(
        StorageLevel.MEMORY_AND_DISK)
    out.write("rejected_plays", S.rejected_lines(play_parsed), read_back=False)
    plays = out.write("plays", play_parsed.where(F.col("reject_reason").isNull())
                      .select("line_no", "user_id", "artist_id", "n_plays"))
    play_parsed.unpersist()
    cat_parsed = S.parse_catalog_lines(read_table(spark, root, "artist_lines"))
    out.write("rejected_catalog", S.rejected_lines(cat_parsed), read_back=False)
    catalog = out.write("catalog", cat_parsed.where(F.col("reject_reason").isNull())
                        .select("line_no", "artist_id", "name"))
    alias_lines = read_table(spark, root, "alias_lines")
    out.write("rejected_aliases", S.rejected_lines(S.parse_alias_lines(alias_lines)), read_back=False)
    aliases = out.write("aliases", S.ingest_artist_aliases(alias_lines))
    out.write("id_ranges", column_ranges(plays, ["user_id", "artist_id"]), read_back=False)
    canonical = out.write("canonical_plays", R.canonicalize_ids(plays, aliases))
    out.write("history_names", history_names(catalog, _history(canonical, user_id)), read_back=False)
    parts = default_parallelism(spark)
    training = canonical.select("user_id", "artist_id", "n_plays")
    if training.rdd.getNumPartitions() < parts:
        training = training.repartition(parts)
    training = out.hold(training)
    model = R.fit_implicit_als(training, num_blocks=als_blocks(training), **ALS_PARAMS)
    out.write("user_factors", R.user_factors(model), read_back=False)
    out.write("item_factors", R.item_factors(model), read_back=False)
    recs = R.recommend_for_users(spark, model, [user_id], n)
    named = attach_names(recs, catalog).select("user_id", "rank", "artist_id", "score", "name")
    result = out.write("recommendations", named)
    out.release()
    for factors in (model.userFactors, model.itemFactors):
        factors.unpersist()
    return result


def recommender_holdout_job(spark: SparkSession, root: str, n: int = 5, held_out: float = 0.1, seed: int = 42,
                            outputs: RunOutputs | None = None) -> DataFrame:
    """How many held-out (listener, artist) pairs the factors hit with ``n`` suggestions, and how many popularity does.

    Both suggest artists that the listener has no training row for.  Only
    listeners with training and held-out pairs count.  Writes ``split``,
    ``user_factors``, ``item_factors`` and ``suggestions``.
    """
    out = outputs or RunOutputs(spark, "recommender_holdout_job")
    pair = F.concat_ws(":", "user_id", "artist_id")
    plays = split_sides(_canonical(spark, root).withColumn("pair", pair), "pair", (1 - held_out, held_out),
                        ("train", "held out"), seed).drop("pair")
    plays = out.write("sided_plays", plays)
    split = out.write("split", plays.select("user_id", "artist_id", "side").distinct())
    known = split.where("side = 'train'").drop("side")
    asked = split.where("side = 'held out'").drop("side").join(known.select("user_id").distinct(), "user_id", "left_semi")
    asked = out.hold(asked)
    users = asked.select("user_id").distinct()

    training = plays.where("side = 'train'").select("user_id", "artist_id", "n_plays")
    if not users.isEmpty():
        parts = default_parallelism(spark)
        training = out.hold(training if training.rdd.getNumPartitions() >= parts else training.repartition(parts))
        model = R.fit_implicit_als(training, num_blocks=als_blocks(training), **ALS_PARAMS)
        out.write("user_factors", R.user_factors(model), read_back=False)
        out.write("item_factors", R.item_factors(model), read_back=False)
        seen = out.hold(known.join(users, "user_id", "left_semi"))
        by_factors = R.recommend_all_unseen(model, seen, n)
        by_plays = R.popular_unseen(R.play_totals(training, ["artist_id"]), seen, n)
        suggestions = out.write("suggestions", by_factors.withColumn("model", F.lit("factors"))
                                .unionByName(by_plays.withColumn("model", F.lit("popularity"))))
        hits = suggestions.join(asked, ["user_id", "artist_id"]).groupBy("model").agg(F.count("*").alias("n_hits"))
    else:
        hits = spark.createDataFrame([], "model string, n_hits bigint")
    models = spark.createDataFrame([("factors",), ("popularity",)], "model string")
    totals = asked.agg(F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_held_out"))
    result = out.write("hit_rates", models.crossJoin(F.broadcast(totals)).join(hits, "model", "left").select(
        "model", "n_users", "n_held_out", F.coalesce("n_hits", F.lit(0).cast("bigint")).alias("n_hits"),
        F.try_divide(F.coalesce("n_hits", F.lit(0)), F.col("n_held_out")).alias("hit_rate")))
    out.release()
    return result


def new_listener_recommendations_job(spark: SparkSession, root: str, n: int = 5, new: float = 0.1, seed: int = 42,
                                     outputs: RunOutputs | None = None) -> DataFrame:
    """Top ``n`` artists for listeners who are not in the fit, from the saved artist factors and their own plays.

    A share ``new`` of the listeners stands in for those who join later: the
    factors are fitted on the others only.  New listeners who played no artist
    that the factors know get no rows.  Writes ``split``, ``item_factors``,
    ``new_user_factors`` and ``recommendations``.
    """
    out = outputs or RunOutputs(spark, "new_listener_recommendations_job")
    plays = out.write("canonical_plays", _canonical(spark, root).select("user_id", "artist_id", "n_plays"))
    split = out.write("split", split_sides(plays.select("user_id").distinct(), "user_id", (1 - new, new), ("known", "new"), seed))
    sided = split_sides(plays, "user_id", (1 - new, new), ("known", "new"), seed)
    known = sided.where("side = 'known'").select("user_id", "artist_id", "n_plays")
    if known.isEmpty():
        items = out.write("item_factors", spark.createDataFrame([], "artist_id int, features array<float>"))
    else:
        parts = default_parallelism(spark)
        known = out.hold(known if known.rdd.getNumPartitions() >= parts else known.repartition(parts))
        model = R.fit_implicit_als(known, num_blocks=als_blocks(known), **ALS_PARAMS)
        items = out.write("item_factors", R.item_factors(model))
    totals = R.play_totals(sided.where("side = 'new'"))
    users = out.write("new_user_factors", fold_in_users(totals, items, ALS_PARAMS["rank"], ALS_PARAMS["reg"], ALS_PARAMS["alpha"]))
    result = out.write("recommendations", best_items(users, items, n))
    out.release()
    return result


def artist_alias_suggestions_job(spark: SparkSession, root: str, per_edit: int = PER_EDIT,
                                 outputs: RunOutputs | None = None) -> DataFrame:
    """Artists whose name nearly equals that of a more played one, with that artist as suggested canonical id.

    Names are compared in lower case and may differ in one of ``per_edit``
    characters.  Artists that are aliases already take no part.  Writes
    ``suggestions`` and ``alias_lines``, the same as lines for the alias list.
    """
    out = outputs or RunOutputs(spark, "artist_alias_suggestions_job")
    aliases = _aliases(spark, root).select(F.col("variant_id").alias("artist_id"))
    names = (_catalog(spark, root).where("name != ''").select("artist_id", F.lower("name").alias("name")).distinct()
             .join(aliases, "artist_id", "left_anti"))
    plays = artist_listener_counts(spark, root).select("artist_id", "total_plays")
    named = out.write("names", names.join(plays, "artist_id", "left").select(
        F.col("artist_id").alias("id"), "name",
        F.struct((-F.coalesce("total_plays", F.lit(0))).alias("fewer_plays"), "artist_id").alias("place")))
    found = out.write("suggestions", first_namesakes(named, per_edit).select(
        F.col("id").alias("artist_id"), F.col("first_id").alias("suggested_id"), "distance"))
    lines = found.select("artist_id", F.concat_ws("\t", "artist_id", "suggested_id").alias("line"))
    out.write("alias_lines", numbered(lines, [F.col("artist_id")], "line_no").select("line_no", "line"), read_back=False)
    return found


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw line tables.

_INT = "[+-]?[0-9]+"

LISTENING_SQL = rf"""WITH play_fields AS (
  SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM play_lines
), plays AS (
  SELECT line_no, TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS artist_id,
         TRY_CAST(f[3] AS INTEGER) AS n_plays
  FROM play_fields
  WHERE len(f) = 3
    AND regexp_full_match(f[1], '{_INT}') AND regexp_full_match(f[2], '{_INT}')
    AND regexp_full_match(f[3], '{_INT}')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
), alias_fields AS (
  SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM alias_lines
), alias_valid AS (
  SELECT line_no, TRY_CAST(f[1] AS INTEGER) AS variant_id, TRY_CAST(f[2] AS INTEGER) AS canonical_id
  FROM alias_fields
  WHERE len(f) = 2 AND regexp_full_match(f[1], '{_INT}') AND regexp_full_match(f[2], '{_INT}')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
), aliases AS (
  SELECT variant_id, arg_max(canonical_id, line_no) AS canonical_id FROM alias_valid GROUP BY variant_id
), catalog_split AS (
  SELECT line_no, line, strpos(line, chr(9)) AS p FROM artist_lines
), catalog AS (
  SELECT line_no, TRY_CAST(substr(line, 1, p - 1) AS INTEGER) AS artist_id,
         regexp_replace(substr(line, p + 1), '^[\x01-\x20\x00]+|[\x01-\x20\x00]+$', '', 'g') AS name
  FROM catalog_split
  WHERE p > 0 AND regexp_full_match(substr(line, 1, p - 1), '{_INT}')
    AND TRY_CAST(substr(line, 1, p - 1) AS INTEGER) IS NOT NULL
), canonical AS (
  SELECT p.line_no, p.user_id, COALESCE(a.canonical_id, p.artist_id) AS artist_id, p.n_plays
  FROM plays p LEFT JOIN aliases a ON p.artist_id = a.variant_id
)"""

INGEST_PLAY_LOG_SQL = LISTENING_SQL + "\nSELECT line_no, user_id, artist_id, n_plays FROM plays"
INGEST_ARTIST_CATALOG_SQL = LISTENING_SQL + "\nSELECT line_no, artist_id, name FROM catalog"
INGEST_ARTIST_ALIASES_SQL = LISTENING_SQL + "\nSELECT variant_id, canonical_id FROM aliases"
PLAY_ID_RANGES_SQL = LISTENING_SQL + """
SELECT MIN(user_id) AS min_user_id, MAX(user_id) AS max_user_id,
       MIN(artist_id) AS min_artist_id, MAX(artist_id) AS max_artist_id FROM plays"""
CANONICAL_PLAYS_SQL = LISTENING_SQL + "\nSELECT line_no, user_id, artist_id, n_plays FROM canonical"
CANONICAL_PLAY_TOTALS_SQL = LISTENING_SQL + """
SELECT user_id, artist_id, SUM(n_plays)::BIGINT AS total_plays, COUNT(*)::BIGINT AS n_lines
FROM canonical GROUP BY user_id, artist_id"""
UNRESOLVED_ALIAS_CHAINS_SQL = LISTENING_SQL + """
SELECT a.variant_id, a.canonical_id, b.canonical_id AS next_id
FROM aliases a JOIN aliases b ON a.canonical_id = b.variant_id"""
LISTENER_ACTIVITY_PROFILE_SQL = LISTENING_SQL + """
SELECT user_id, COUNT(*)::BIGINT AS n_lines, COUNT(DISTINCT artist_id)::BIGINT AS n_artists,
       SUM(n_plays)::BIGINT AS total_plays,
       COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM canonical) AS share
FROM canonical GROUP BY user_id"""
ARTIST_LISTENER_COUNTS_SQL = LISTENING_SQL + """
SELECT artist_id, COUNT(DISTINCT user_id)::BIGINT AS n_listeners, COUNT(*)::BIGINT AS n_lines,
       SUM(n_plays)::BIGINT AS total_plays
FROM canonical GROUP BY artist_id"""
LOOKUP_ARTISTS_BY_ID_SQL = LISTENING_SQL + """
SELECT line_no, artist_id, name FROM catalog WHERE artist_id IN (
  SELECT artist_id FROM catalog GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 3)"""
USER_HISTORY_ARTISTS_SQL = LISTENING_SQL + f"""
SELECT artist_id, COUNT(*)::BIGINT AS n_lines, SUM(n_plays)::BIGINT AS total_plays
FROM canonical WHERE user_id = {DEFAULT_USER} GROUP BY artist_id"""
USER_HISTORY_NAMES_SQL = LISTENING_SQL + f"""
SELECT line_no, artist_id, name FROM catalog
WHERE artist_id IN (SELECT artist_id FROM canonical WHERE user_id = {DEFAULT_USER})"""
TOP_ARTIST_NAMES_SQL = LISTENING_SQL + """, ranked AS (
  SELECT artist_id, SUM(n_plays)::BIGINT AS total_plays FROM canonical
  GROUP BY artist_id ORDER BY total_plays DESC, artist_id LIMIT 5
), numbered AS (
  SELECT (row_number() OVER (ORDER BY total_plays DESC, artist_id))::INTEGER AS rank, artist_id, total_plays
  FROM ranked
)
SELECT n.rank, n.artist_id, n.total_plays, c.name
FROM numbered n LEFT JOIN catalog c ON n.artist_id = c.artist_id"""
CANDIDATE_PAIRS_SQL = LISTENING_SQL + f"""
SELECT {DEFAULT_USER}::INTEGER AS user_id, artist_id FROM (SELECT DISTINCT artist_id FROM canonical)"""

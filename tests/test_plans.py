"""The plan shapes the jobs rely on at scale, read from ``explain``."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from quarry.operators import recommend as R
from quarry.operators import text as T


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_text_regrouping_needs_no_second_shuffle(spark):
    docs = spark.createDataFrame(
        [(i, f"t{i}", ["Cats", "ran", "the", "dogs"]) for i in range(20)],
        "offset long, title string, tokens array<string>").repartition(4, "offset")
    lemmas = spark.createDataFrame([("ran", "run"), ("Cats", "Cat")], "form string, lemma string")
    stops = spark.createDataFrame([("the",)], "word string")
    long = T.mark_stop_words(T.lemmatize_long(T.explode_tokens(docs), lemmas), stops)
    keep = T.term_keep(F.col("lemma"), F.col("is_stop"))
    grouped = long.groupBy("offset", "title").agg(
        T.ordered_list(F.col("pos"), F.lower("lemma"), keep).alias("terms"))
    plan = _plan(grouped)
    # the documents are partitioned by offset once; lookup sides are broadcast
    assert len(re.findall(r"Exchange hashpartitioning\(offset", plan)) == 1
    assert "REPARTITION_BY_NUM" in plan or "REPARTITION_BY_COL" in plan
    assert "BroadcastHashJoin" in plan


def test_top_n_limits_each_task_before_the_shuffle(spark):
    scored = spark.createDataFrame(
        [(u, a, float((u * 7 + a) % 11)) for u in range(3) for a in range(50)],
        "user_id int, artist_id int, score double")
    plan = _plan(R.top_n_per_key(scored, "user_id", "score", "artist_id", 5))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    assert plan.rfind("Exchange") > plan.find("Final")


def test_alias_resolution_does_not_shuffle_the_log(spark):
    plays = spark.createDataFrame([(i, i % 5, 100 + i % 7, 1) for i in range(100)],
                                  "line_no long, user_id int, artist_id int, n_plays int")
    aliases = spark.createDataFrame([(101, 100), (102, 100)], "variant_id int, canonical_id int")
    plan = _plan(R.canonicalize_ids(plays, aliases))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_listener_profile_counts_distinct_in_two_levels(spark, sf0001):
    from quarry.plans import recommend as P
    plan = _plan(P.listener_activity_profile(spark, sf0001))
    assert "Expand" not in plan
    assert "count(distinct" not in plan.lower()

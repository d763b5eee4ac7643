"""Join, date-conflict, backfill and histogram attachment rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinesift.operators.reconcile import backfill_zero, dates_conflict, join_suffixed
from cinesift.plans import movies as M


def test_null_safe_join_with_suffixes(spark):
    left = spark.createDataFrame([("a", "L1"), (None, "L2")], "k string, title string")
    right = spark.createDataFrame([("a", "R1"), ("a", "R2"), (None, "R3"), ("b", "R4")], "k string, title string")
    rows = sorted(tuple(r) for r in join_suffixed(left, right, "k", ["title"]).fillna("-").collect())
    assert rows == [("-", "L2", "R3"), ("a", "L1", "R1"), ("a", "L1", "R2")]
    strict = join_suffixed(left, right, "k", ["title"], null_safe=False)
    assert strict.count() == 2


def test_date_conflicts(spark):
    d = dt.date
    df = spark.createDataFrame([(d(1996, 1, 2), d(1964, 12, 31)), (d(1996, 1, 1), d(1964, 12, 31)),
                                (None, d(1960, 1, 1))], "w date, c date")
    flags = [r[0] for r in df.select(dates_conflict(F.col("w"), F.col("c"), "1996-01-01", "1965-01-01")).collect()]
    assert flags == [True, False, False]


def test_backfill_zero(spark):
    df = spark.createDataFrame([(0.0, 5.0), (7.0, 5.0), (None, 5.0), (0.0, None)], "p double, f double")
    assert [r[0] for r in df.select(backfill_zero(F.col("p"), F.col("f"))).collect()] == [5.0, 7.0, None, None]


def test_attach_histogram_fills_zero(spark):
    films = spark.createDataFrame([(1,), (2,), (1,)], "kaggle_id bigint")
    hist = spark.createDataFrame([(1, 3, None)], "movieId bigint, rating_0_5 bigint, rating_1_0 bigint")
    rows = sorted(tuple(r) for r in M.attach_histogram(films, hist).collect())
    assert rows == [(1, 3, 0), (1, 3, 0), (2, 0, 0)]
    assert [tuple(r) for r in M.unrated_films(
        M.attach_histogram(films, hist).withColumns({"imdb_id": F.lit("x"), "title": F.lit("t")})).collect()] \
        == [("x", 2, "t")]


def test_match_summary_counts(spark):
    wiki = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("z", 4)], "imdb_id string, src_pos bigint")
    cat = spark.createDataFrame([("a", 10), ("a", 11), (None, 12), (None, 13), ("c", 14)],
                                "imdb_id string, id bigint")
    row = M.wiki_catalog_match_summary(M.CleanInputs(wiki, wiki, [], cat)).first().asDict()
    assert row == {"wiki_films": 4, "catalog_films": 5, "matched_wiki": 1, "matched_catalog": 2,
                   "pairs": 4, "null_key_pairs": 2}


def test_title_mismatches(spark):
    pairs = spark.createDataFrame(
        [("a", 1, 10, " Heat ", "heat"), ("b", 2, 20, "Heat", "Ran"), ("c", 3, 30, None, "Ran"), ("d", 4, 40, None, None)],
        "imdb_id string, src_pos bigint, kaggle_id bigint, title_wiki string, title_kaggle string")
    assert sorted(r["imdb_id"] for r in M.title_mismatches(pairs).collect()) == ["b", "c"]


def test_unique_left_join_matches_null_safe_join(spark):
    from cinesift.operators.reconcile import join_unique_left
    left = spark.createDataFrame([("a", "L1"), (None, "L2"), ("b", "L3")], "k string, title string")
    right = spark.createDataFrame([("a", "R1"), ("a", "R2")] + [(None, f"N{i}") for i in range(50)] + [("c", "R4")],
                                  "k string, title string")
    fast = join_unique_left(left, right, "k", ["title"])
    plain = join_suffixed(left, right, "k", ["title"])
    assert fast.columns == plain.columns
    assert sorted(map(repr, fast.collect())) == sorted(map(repr, plain.collect()))
    assert fast.where("k IS NULL").count() == 50
    assert "BroadcastNestedLoopJoin" not in fast._jdf.queryExecution().executedPlan().toString()

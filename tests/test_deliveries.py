"""Later ratings files: rejected fields, anomalies and merging. All lines are made up for the tests."""

from __future__ import annotations

import pytest

from cinesift.plans import deliveries as D
from cinesift.plans import loads as L
from cinesift.sinks.targets import ParquetTarget
from cinesift.sources import tables

LINES = "line_no long, userId string, movieId string, rating string, timestamp string"


def test_rejected_fields(spark):
    lines = spark.createDataFrame([
        (0, "userId", "movieId", "rating", "timestamp"), (1, " 7 ", "+8", "4", "100"), (2, None, "8", "NaN", "100"),
        (3, "17.0", "8", "3,5", "1e3"), (4, "1", None, "4.5", ""), (5, "9223372036854775808", "8", ".5", "5\n")], LINES)
    assert sorted(tuple(r) for r in D.rejected_rating_values(lines).collect() if r["line_no"]) == sorted([
        (3, "userId", "17.0"), (3, "rating", "3,5"), (3, "timestamp", "1e3"), (4, "timestamp", ""),
        (5, "userId", "9223372036854775808"), (5, "rating", ".5"), (5, "timestamp", "5\n")] + [(4, "movieId", None)],
        key=lambda r: (r[0], r[1]))
    assert D.rejected_rating_values(lines).where("line_no = 0").count() == 4
    assert sorted(tuple(r) for r in D.typed_delivery(lines).collect()) == [(1, 7, 8, 4.0, 100), (2, None, 8, None, 100)]


def test_half_stars_before_they_existed(spark):
    first = D.HALF_STARS_SINCE
    loaded = spark.createDataFrame([(1, 1, 4.5, first - 1), (1, 1, 4.5, first), (None, 1, 0.5, 5), (1, 1, None, 5),
                                    (1, 1, 4.0, 5)], tables.RATINGS_SCHEMA)
    lines = spark.createDataFrame([(3, "1", "1", "4.5", "7"), (4, "x7", "1", "4.5", "7")], LINES)
    found = sorted(tuple(r)[:2] + tuple(r)[4:] for r in D.half_star_anomalies(loaded, lines).collect())
    assert found == [("delivery", 3, 4.5, 7), ("loaded", None, 0.5, 5), ("loaded", None, 4.5, first - 1)]


def test_merging_adds_each_new_rating_once(spark, scratch):
    history = spark.createDataFrame([(1, 1, 4.0, 10), (1, 1, 4.0, 10), (None, 2, None, 20)], tables.RATINGS_SCHEMA)
    history.coalesce(1).write.parquet(f"{scratch}/history")
    target = L.ratings_target(f"{scratch}/target")
    L.load_ratings(spark, f"{scratch}/history", target, f"{scratch}/log")
    lines = spark.createDataFrame([
        (0, "1", "1", "4", "10"), (1, None, "2", None, "20"), (2, "1", "1", "4.0", "11"), (3, "1", "1", "4.0", "11"),
        (4, None, "3", "", "30"), (5, "x7", "3", "1", "30")], LINES)
    added = L.merge_delivery(lines, target, f"{scratch}/rejects")
    assert sorted(tuple(r) for r in added.collect()) == [(2, 1, 1, 4.0, 11), (4, None, 3, None, 30)]
    assert L.merge_delivery(lines, target, f"{scratch}/rejects").count() == 0
    loaded = L.read_loaded_ratings(spark, target)
    assert sorted(r["index"] for r in loaded.collect()) == [0, 1, 2, 3, 4]
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1
    # a run that stopped after adding a part of the rows: the next adds the rest
    L.load_ratings(spark, f"{scratch}/history", target, f"{scratch}/log")
    L.merge_delivery(lines.where("line_no = 4"), target, f"{scratch}/rejects")
    assert [r["line_no"] for r in L.merge_delivery(lines, target, f"{scratch}/rejects").collect()] == [2]


def test_database_rows_and_missing_columns(spark, scratch):
    movies = spark.createDataFrame([(1, ["Ana \"Lo\"", "Bé", None]), (2, []), (3, None), (3, None)],
                                   "kaggle_id long, director array<string>")
    target = ParquetTarget(f"{scratch}/movies")
    L.database_rows(movies).write.parquet(target.path)
    for _ in range(2):
        held = sorted((tuple(r) for r in L.load_movies_database(movies, target).collect()), key=repr)
        assert held == [(1, '["Ana \\"Lo\\"","Bé",null]'), (2, "[]"), (3, None), (3, None)]
    with pytest.raises(L.MissingColumns, match="rating_9_0"):
        L.load_movies_database(movies.selectExpr("*", "1L AS rating_9_0"), target)
    assert spark.read.parquet(target.path).count() == 4

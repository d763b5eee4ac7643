"""Rating histograms, statistics and sketches on hand-made events."""

from __future__ import annotations

import datetime as dt

from cinesift.operators.reshape import level_label
from cinesift.plans import ratings as RT
from cinesift.sources.tables import RATINGS_SCHEMA

EVENTS = [
    (1, 10, 4.0, 100), (2, 10, 4.0, 200), (None, 10, 3.0, 300), (1, 10, 4.0, 100),
    (3, 20, 0.5, 400), (3, 20, 0.5, 500), (4, None, 5.0, 600), (5, 30, None, 700),
]


def ratings(spark, rows=EVENTS):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_level_labels():
    assert [level_label(x) for x in (0.5, 1.0, 5.0, 0.25)] == ["rating_0_5", "rating_1_0", "rating_5_0",
                                                               "rating_0_25"]


def test_histogram_null_versus_zero(spark):
    rows = {r["movieId"]: r.asDict() for r in RT.rating_histogram(ratings(spark)).collect()}
    assert sorted(rows) == [10, 20]
    assert rows[10] == {"movieId": 10, "rating_0_5": None, "rating_3_0": 0, "rating_4_0": 3, "rating_5_0": None}
    assert rows[20]["rating_0_5"] == 2


def test_explicit_levels_fix_the_schema(spark):
    df = RT.rating_histogram(ratings(spark), levels=[x / 2 for x in range(1, 11)])
    assert df.columns == ["movieId"] + [level_label(x / 2) for x in range(1, 11)]


def test_level_counts(spark):
    rows = sorted(tuple(r) for r in RT.rating_level_counts(ratings(spark)).collect())
    assert rows == [(10, 3.0, 0), (10, 4.0, 3), (20, 0.5, 2)]


def test_stats_and_top(spark):
    stats = {r["movieId"]: tuple(r)[1:] for r in RT.film_rating_stats(ratings(spark)).collect()}
    assert stats[10] == (4, 2, 3.75, 100, 300)
    assert 30 not in stats
    top = [tuple(r) for r in RT.most_rated_films(ratings(spark)).collect()]
    assert top == [(1, 10, 4), (2, 20, 2), (3, None, 1)]


def test_monthly_counts_and_typed(spark):
    rows = ratings(spark, [(1, 1, 4.0, 0), (1, 1, 4.0, 2678399), (1, 1, 4.0, 2678400), (1, 1, None, 5)])
    got = sorted(tuple(r) for r in RT.monthly_rating_counts(rows).collect())
    assert got == [(dt.date(1970, 1, 1), 4.0, 2), (dt.date(1970, 2, 1), 4.0, 1)]
    typed = RT.typed_ratings(rows).orderBy("rated_at").first()
    assert typed["rated_at"] == dt.datetime(1970, 1, 1)


def test_repeats_and_orphans(spark):
    reps = [tuple(r) for r in RT.repeated_rating_rows(ratings(spark)).collect()]
    assert reps == [(1, 10, 4.0, 100, 2)]
    cat_ids = spark.createDataFrame([(10,), (99,)], "id bigint")
    orphans = sorted((tuple(r) for r in RT.orphan_ratings(ratings(spark), cat_ids).collect()), key=repr)
    assert orphans == [(20, 2), (30, 1), (None, 1)]


def test_sketch_bounds(spark):
    rows = [(u, 1, float(1 + u % 10) / 2, u) for u in range(5000)] + [(u % 40, 2, 3.0, u) for u in range(400)]
    df = ratings(spark, rows)
    est = {r["movieId"]: r["raters_estimate"] for r in RT.approx_distinct_raters(df).collect()}
    assert abs(est[1] - 5000) <= 0.05 * 5000 and abs(est[2] - 40) <= 5
    med = {r["movieId"]: r["median_rating"] for r in RT.approx_median_rating(df).collect()}
    values = sorted(r[2] for r in rows if r[1] == 1)
    n = len(values)
    allowed = {values[i] for i in range(max(0, (n + 1) // 2 - 1 - max(1, n // 100)),
                                        min(n, (n + 1) // 2 + max(1, n // 100)))}
    assert med[1] in allowed and med[2] == 3.0
    hh = {r["movieId"]: r["share_estimate"] for r in RT.approx_heavy_hitter_films(df).collect()}
    assert set(hh) == {1, 2} and abs(hh[2] - 400 / 5400) < 1e-9


def test_histogram_of_no_ratings(spark):
    empty = ratings(spark, [(1, None, None, 5)])
    assert RT.rating_histogram(empty).columns == ["movieId"]
    assert RT.rating_histogram(empty).count() == 0

"""The Spark jobs against plain-Python computations over whole test tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from cinesift import jobs
from conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def table(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


def raw(folder):
    d = data_dir(folder)
    wiki = duckdb.sql(f"select src_pos, record from '{d}/wiki_records.parquet'").fetchall()
    rel = duckdb.sql(f"select * from '{d}/film_catalog.parquet'")
    cat = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    rat = duckdb.sql(f"select userId, movieId, rating, timestamp from '{d}/film_ratings.parquet'").fetchall()
    return d, wiki, cat, rat


@pytest.fixture(scope="module", params=FOLDERS)
def inputs(request):
    return raw(request.param)


def test_movies_schema(spark):
    df = jobs.movies_with_ratings(spark, data_dir("sf0.01"))
    assert df.columns[:31] == [
        "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection", "wikipedia_url",
        "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity", "vote_average", "vote_count",
        "genres", "original_language", "overview", "spoken_languages", "country", "production_companies",
        "production_countries", "distributor", "producers", "director", "starring", "cinematography", "editors",
        "writers", "composers", "based_on"]
    assert df.columns[31:] == [f"rating_{x // 2}_{5 * (x % 2)}" for x in range(1, 11)]
    types = dict(df.dtypes)
    assert types["kaggle_id"] == "bigint" and types["release_date"] == "date"
    assert types["country"] == "array<string>" and types["rating_0_5"] == "bigint"


def test_typed_ratings_rows(spark):
    d, _, _, rat = raw("sf0.01")
    got = jobs.typed_ratings(spark, d).collect()
    assert len(got) == len(rat)
    sample = {(r["userId"], r["movieId"], r["rating"], r["rated_at"]) for r in got}
    epoch = dt.datetime(1970, 1, 1)
    assert {(u, m, x, epoch + dt.timedelta(seconds=t)) for u, m, x, t in rat} == sample


def test_sketches_within_bounds_on_whole_tables(spark, inputs):
    d, _, _, rat = inputs
    users = {}
    ratings_of = {}
    for u, m, r, _ in rat:
        if u is not None:
            users.setdefault(m, set()).add(u)
        if r is not None:
            ratings_of.setdefault(m, []).append(r)
    est = {r["movieId"]: r["raters_estimate"] for r in jobs.approx_distinct_raters(spark, d).collect()}
    assert set(est) == set(users)
    for m, us in users.items():
        n = len(us)
        assert abs(est[m] - n) <= (5 if n <= 100 else 0.05 * n)
    med = {r["movieId"]: r["median_rating"] for r in jobs.approx_median_rating(spark, d).collect()}
    assert set(med) == set(ratings_of)
    for m, values in ratings_of.items():
        values.sort()
        n = len(values)
        target = (n + 1) // 2
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == med[m]]
        assert any(abs(p - target) <= slack for p in positions)
    total = len(rat)
    counts = {}
    for _, m, _, _ in rat:
        counts[m] = counts.get(m, 0) + 1
    hh = {r["movieId"]: r["share_estimate"] for r in jobs.approx_heavy_hitter_films(spark, d).collect()}
    assert {m for m, c in counts.items() if c / total >= 0.01} <= set(hh)
    assert all(counts[m] / total >= 0.009 and abs(hh[m] - counts[m] / total) <= 0.001 for m in hh)

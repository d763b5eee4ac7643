"""Invariants: results do not depend on partitioning, and counts add up."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cinesift import jobs
from cinesift.plans import movies as M
from cinesift.plans import ratings as RT
from cinesift.sources import tables
from conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def reshuffled(spark):
    """The sf0.01 tables rewritten as many small files in a different row layout."""
    folder = tempfile.mkdtemp(prefix="cinesift-reshuffled-")
    src = data_dir("sf0.01")
    for name, parts in (("wiki_records", 5), ("film_catalog", 3), ("film_ratings", 7)):
        df = spark.read.parquet(tables.table_path(src, name))
        df.repartition(parts).write.parquet(tables.table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", ["clean_wiki_movies", "movies_with_ratings", "rating_histogram",
                                  "wiki_null_profile", "rejected_values", "film_rating_stats"])
def test_results_do_not_depend_on_layout(spark, reshuffled, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = rows(getattr(jobs, name)(spark, data_dir("sf0.01")))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        second = rows(getattr(jobs, name)(spark, reshuffled))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second


def test_histogram_cells_sum_to_countable_ratings(spark):
    ratings = tables.read_film_ratings(spark, tables.table_path(data_dir("sf0.01"), "film_ratings"))
    hist = RT.rating_histogram(ratings)
    cells = [c for c in hist.columns if c.startswith("rating_")]
    total = hist.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in cells).alias("n")).agg(F.sum("n")).first()[0]
    countable = ratings.where("movieId IS NOT NULL AND rating IS NOT NULL AND userId IS NOT NULL").count()
    assert total == countable


def test_attaching_the_histogram_keeps_every_movie(spark):
    folder = data_dir("sf0.01")
    inputs = jobs._inputs(spark, folder)
    films = M.movies_table(M.join_wiki_catalog(inputs.wiki, inputs.catalog))
    assert jobs.movies_with_ratings(spark, folder).count() == films.count()


@pytest.mark.parametrize("name", ["monthly_rating_counts", "typed_ratings", "wiki_release_date", "clean_catalog"])
def test_results_do_not_depend_on_session_zone(spark, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows(getattr(jobs, name)(spark, data_dir("sf0.01"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("name", ["clean_wiki_movies", "parse_money_token", "rejected_values"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = rows(getattr(jobs, name)(spark, data_dir("sf0.01")))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = rows(getattr(jobs, name)(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient

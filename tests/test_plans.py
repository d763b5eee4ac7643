"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from cinesift import jobs
from conftest import data_dir

NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["movies_with_ratings", "clean_wiki_movies", "rating_histogram",
                                  "film_rating_stats", "rejected_values", "wiki_key_values",
                                  "orphan_ratings", "ratings_load_audit"])
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in text for node in NO_PYTHON)


def test_histogram_counts_ratings_once_with_pushed_filters(spark):
    from cinesift.operators import reshape
    from cinesift.sources import tables
    ratings = tables.read_film_ratings(spark, tables.table_path(data_dir("sf0.01"), "film_ratings"))
    counts = reshape.level_counts(ratings, name="_n")
    text = plan_text(counts)
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text
    assert "PushedFilters: [IsNotNull(movieId), IsNotNull(rating)]" in text
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in text
    wide = plan_text(jobs.rating_histogram(spark, data_dir("sf0.01")))
    assert "film_ratings" not in wide


def test_no_unpartitioned_window_over_ratings(spark):
    for name in ("ratings_load_audit", "film_rating_stats", "monthly_rating_counts", "approx_heavy_hitter_films"):
        text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert "SinglePartition" not in text, name


@pytest.mark.parametrize("name", ["movies_with_ratings", "join_wiki_catalog", "backfill_zero", "title_mismatches",
                                  "language_value_counts", "wiki_catalog_match_summary", "wiki_only_films",
                                  "rated_non_adult_films", "orphan_ratings", "bulk_load_ratings"])
def test_no_cross_joins(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

"""Streaming jobs: exactly-once results across batch boundaries and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cinesift.plans import ratings as RT
from cinesift.sources import tables
from cinesift.streaming import ratings as S
from conftest import data_dir

PARTS = 6


@pytest.fixture(scope="module")
def arrivals(spark):
    """The sf0.01 ratings cut into time-ordered deliveries, each a folder of files."""
    base = tempfile.mkdtemp(prefix="cinesift-arrivals-")
    src = tables.read_film_ratings(spark, tables.table_path(data_dir("sf0.01"), "film_ratings"))
    bounds = src.approxQuantile("timestamp", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *bounds, None]
    parts = []
    for i in range(PARTS):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("timestamp") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("timestamp") <= edges[i + 1])
        path = f"{base}/part{i}"
        src.where(cond).repartition(2).write.parquet(path)
        parts.append(path)
    return src, parts


def deliver(spark, parts, source):
    """Copy deliveries into the stream's source folder (new files appear there)."""
    for p in parts:
        spark.read.schema(tables.RATINGS_SCHEMA).parquet(p).write.mode("append").parquet(source)


def test_append_exactly_once_across_restarts(spark, arrivals, scratch):
    src, parts = arrivals
    source, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    deliver(spark, parts[:3], source)
    S.start_ratings_append(S.ratings_stream(spark, source, max_files_per_trigger=1), target, ckpt)
    deliver(spark, parts[3:], source)
    S.start_ratings_append(S.ratings_stream(spark, source, max_files_per_trigger=2), target, ckpt)
    S.start_ratings_append(S.ratings_stream(spark, source), target, ckpt)
    got = S.read_appended(spark, target)
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_histogram_stream_equals_batch_counts(spark, arrivals, scratch):
    src, parts = arrivals
    source, log, ckpt = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt"
    deliver(spark, parts[:2], source)
    S.start_counts(S.level_counts_stream(S.ratings_stream(spark, source, 1)), log, ckpt)
    deliver(spark, parts[2:], source)
    S.start_counts(S.level_counts_stream(S.ratings_stream(spark, source, 3)), log, ckpt)
    got = S.latest_counts(spark, log, ("movieId", "rating"), S.LEVEL_COUNTS_SCHEMA, "ratings")
    want = RT.rating_level_counts(src)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_monthly_stream_equals_batch_counts(spark, arrivals, scratch):
    src, parts = arrivals
    source, log, ckpt = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt"
    deliver(spark, parts[:4], source)
    S.start_counts(S.monthly_counts_stream(S.ratings_stream(spark, source, 2)), log, ckpt)
    deliver(spark, parts[4:], source)
    S.start_counts(S.monthly_counts_stream(S.ratings_stream(spark, source, 1)), log, ckpt)
    got = S.latest_counts(spark, log, ("month", "rating"), S.MONTHLY_SCHEMA, "ratings")
    want = RT.monthly_rating_counts(src)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    final = S.finalized_months(spark, log)
    assert 0 < final.count() < got.count()


def test_finalized_months_table_holds_only_final_counts(spark, arrivals, scratch):
    src, parts = arrivals
    source, target, ckpt = f"{scratch}/in", f"{scratch}/final", f"{scratch}/ckpt"
    deliver(spark, parts[:3], source)
    S.start_finalized_months(S.ratings_stream(spark, source, 1), target, ckpt)
    deliver(spark, parts[3:], source)
    S.start_finalized_months(S.ratings_stream(spark, source, 2), target, ckpt)
    S.start_finalized_months(S.ratings_stream(spark, source), target, ckpt)
    final = S.read_finalized_months(spark, target)
    want = RT.monthly_rating_counts(src)
    assert final.count() > 0
    assert final.exceptAll(want).count() == 0
    assert final.groupBy("month", "rating").count().where("count > 1").count() == 0
    newest = want.agg(F.max("month")).first()[0]
    assert final.where(F.col("month") == F.lit(newest)).count() == 0


def test_monthly_stream_ignores_only_very_late_rows(spark, scratch):
    day = 86400
    early = [(1, 1, 4.0, 10 * day)]
    later = [(1, 1, 4.0, 300 * day)]
    late_ok = [(2, 1, 4.0, 250 * day)]     # 50 days behind: counted
    too_late = [(3, 1, 4.0, 20 * day)]     # 280 days behind: may be dropped
    source, log, ckpt = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt"
    for rows in (early, later, late_ok, too_late):
        spark.createDataFrame(rows, tables.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        S.start_counts(S.monthly_counts_stream(S.ratings_stream(spark, source)), log, ckpt)
    got = {(str(r["month"]), r["ratings"]) for r in
           S.latest_counts(spark, log, ("month", "rating"), S.MONTHLY_SCHEMA, "ratings").collect()}
    assert ("1970-09-01", 1) in got and ("1970-10-01", 1) in got
    assert ("1970-01-01", 1) in got


def test_compacted_counts_equal_the_log(spark, arrivals, scratch):
    src, parts = arrivals
    source, log, ckpt = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt"
    deliver(spark, parts[:3], source)
    S.start_counts(S.level_counts_stream(S.ratings_stream(spark, source, 1)), log, ckpt)
    S.compact_counts(spark, log, ("movieId", "rating"), S.LEVEL_COUNTS_SCHEMA, "ratings", f"{scratch}/snap1")
    deliver(spark, parts[3:], source)
    S.start_counts(S.level_counts_stream(S.ratings_stream(spark, source, 2)), log, ckpt)
    got = S.latest_counts(spark, log, ("movieId", "rating"), S.LEVEL_COUNTS_SCHEMA, "ratings",
                          snapshot_path=f"{scratch}/snap1")
    want = RT.rating_level_counts(src)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    source = f"{scratch}/film_ratings.parquet"
    rows = spark.range(30).selectExpr("id AS userId", "id % 4 AS movieId", "3.5D AS rating", "id AS timestamp")
    rows.repartition(3).write.parquet(source)
    S.start_ratings_append(S.ratings_stream(spark, source), f"{scratch}/out", f"{scratch}/progress")
    assert S.read_appended(spark, f"{scratch}/out").count() == 30

"""Ratings loads and the full refresh: numbering, batches, reruns and restarts."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinesift import jobs
from cinesift.plans import loads as L
from cinesift.session import table_of_rows
from cinesift.sinks.targets import JdbcTarget, ParquetTarget
from cinesift.sources import tables
from conftest import data_dir

BATCH = 20_000


@pytest.fixture(scope="module")
def split_ratings(spark):
    """The sf0.01 ratings rewritten as several files, as a large delivery would be."""
    folder = tempfile.mkdtemp(prefix="cinesift-split-") + "/ratings"
    src = tables.read_film_ratings(spark, tables.table_path(data_dir("sf0.01"), "film_ratings"))
    src.repartition(5).write.parquet(folder)
    return folder


def expected_rows(folder):
    files = sorted(glob.glob(os.path.join(folder, "*.parquet")))
    rows = []
    for f in files:
        rows += pq.read_table(f).to_pylist()
    return [(i, r["userId"], r["movieId"], r["rating"], r["timestamp"]) for i, r in enumerate(rows)]


def loaded(spark, path):
    return sorted(tuple(r) for r in L.read_loaded_ratings(spark, L.ratings_target(path)).collect())


def test_bulk_load_numbers_rows_in_file_order(spark, split_ratings, scratch):
    target = L.ratings_target(f"{scratch}/ratings")
    result = L.load_ratings(spark, split_ratings, target, f"{scratch}/log", batch_rows=BATCH, batches_per_wave=2)
    want = expected_rows(split_ratings)
    assert result.total_rows == len(want) and result.batches == -(-len(want) // BATCH)
    assert loaded(spark, f"{scratch}/ratings") == sorted(want, key=lambda r: r[0])
    audit = sorted(tuple(r) for r in L.load_audit_from_log(spark, f"{scratch}/log", result.load_id).collect())
    numbered, _ = L.numbered_ratings(spark, split_ratings)
    assert audit == sorted(tuple(r) for r in L.ratings_load_audit(numbered, BATCH).collect())
    assert audit[-1][4] == len(want)
    again = L.load_ratings(spark, split_ratings, target, f"{scratch}/log", batch_rows=BATCH)
    assert again.load_id != result.load_id
    assert loaded(spark, f"{scratch}/ratings") == sorted(want, key=lambda r: r[0])


def test_load_replaces_earlier_contents(spark, split_ratings, scratch):
    target = L.ratings_target(f"{scratch}/ratings")
    stale = spark.createDataFrame([(10 ** 9, 1, 1, 1.0, 1, 999)],
                                  "index bigint, userId bigint, movieId bigint, rating double, "
                                  "timestamp bigint, batch bigint")
    stale.write.partitionBy("batch").parquet(target.path)
    L.load_ratings(spark, split_ratings, target, f"{scratch}/log", batch_rows=BATCH)
    assert loaded(spark, target.path) == sorted(expected_rows(split_ratings), key=lambda r: r[0])


def test_resume_after_stop_between_and_inside_batches(spark, split_ratings, scratch, monkeypatch):
    target = L.ratings_target(f"{scratch}/ratings")
    log = f"{scratch}/log"
    real_write = L._write_wave
    calls = {"n": 0}

    def stop_between(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise KeyboardInterrupt("stopped between waves")
        return real_write(*args, **kwargs)

    monkeypatch.setattr(L, "_write_wave", stop_between)
    with pytest.raises(KeyboardInterrupt):
        L.load_ratings(spark, split_ratings, target, log, resume=True, batch_rows=BATCH, batches_per_wave=1)

    def stop_inside(*args, **kwargs):
        real_write(*args, **kwargs)
        raise KeyboardInterrupt("stopped after writing, before recording")

    monkeypatch.setattr(L, "_write_wave", stop_inside)
    with pytest.raises(KeyboardInterrupt):
        L.load_ratings(spark, split_ratings, target, log, resume=True, batch_rows=BATCH, batches_per_wave=1)

    monkeypatch.setattr(L, "_write_wave", real_write)
    done = L.load_ratings(spark, split_ratings, target, log, resume=True, batch_rows=BATCH, batches_per_wave=1)
    assert done.written_batches == list(range(2, done.batches))
    assert loaded(spark, target.path) == sorted(expected_rows(split_ratings), key=lambda r: r[0])
    finished = L.load_ratings(spark, split_ratings, target, log, resume=True, batch_rows=BATCH)
    assert finished.written_batches == []


def test_full_refresh_twice_gives_same_targets(spark, scratch):
    folder = data_dir("sf0.01")
    targets = L.RefreshTargets(ParquetTarget(f"{scratch}/movies"), L.ratings_target(f"{scratch}/ratings"),
                               f"{scratch}/log")
    first = {r["table_name"]: r["row_count"] for r in jobs.full_refresh_movie_data(spark, folder, targets).collect()}
    movies_1 = sorted(map(repr, spark.read.parquet(f"{scratch}/movies").collect()))
    ratings_1 = loaded(spark, f"{scratch}/ratings")
    second = {r["table_name"]: r["row_count"] for r in jobs.full_refresh_movie_data(spark, folder, targets).collect()}
    assert first == second
    assert movies_1 == sorted(map(repr, spark.read.parquet(f"{scratch}/movies").collect()))
    assert ratings_1 == loaded(spark, f"{scratch}/ratings")
    assert first["ratings"] == tables.read_film_ratings(spark, tables.table_path(folder, "film_ratings")).count()
    assert first["movies"] == jobs.movies_with_ratings(spark, folder).count()
    check = {r["table_name"]: r["matches"] for r in jobs.refresh_count_check(spark, folder, targets).collect()}
    assert check == {"movies": True, "ratings": True}


def test_refresh_stops_before_touching_targets_on_bad_catalog(spark, scratch):
    from cinesift.plans.catalog import CatalogValidationError
    targets = L.RefreshTargets(ParquetTarget(f"{scratch}/movies"), L.ratings_target(f"{scratch}/ratings"),
                               f"{scratch}/log")
    with pytest.raises(CatalogValidationError):
        jobs.full_refresh_movie_data(spark, data_dir("odd"), targets)
    assert not os.path.exists(f"{scratch}/movies") and not os.path.exists(f"{scratch}/ratings")


def test_refresh_writes_rejects_and_quarantine_before_failing(spark, scratch):
    from cinesift.plans.catalog import CatalogValidationError
    targets = L.RefreshTargets(ParquetTarget(f"{scratch}/movies"), L.ratings_target(f"{scratch}/ratings"),
                               f"{scratch}/log", rejects_path=f"{scratch}/rejects",
                               quarantine_path=f"{scratch}/quarantine")
    with pytest.raises(CatalogValidationError):
        jobs.full_refresh_movie_data(spark, data_dir("odd"), targets)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.where("source = 'film_catalog'").count() == 10
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
    assert not os.path.exists(f"{scratch}/movies")


def test_csv_load_numbers_rows_in_file_order(spark, scratch):
    import csv

    src = tables.read_film_ratings(spark, tables.table_path(data_dir("sf0.01"), "film_ratings"))
    folder = f"{scratch}/csv"
    src.repartition(3).write.option("header", True).csv(folder)
    files = sorted(glob.glob(os.path.join(folder, "*.csv")))
    want = []
    for f in files:
        with open(f, newline="") as fh:
            for row in csv.DictReader(fh):
                want.append(tuple(None if row[c] == "" else (float(row[c]) if c == "rating" else int(row[c]))
                                  for c in ("userId", "movieId", "rating", "timestamp")))
    target = L.ratings_target(f"{scratch}/ratings")
    result = L.load_ratings(spark, files, target, f"{scratch}/log", batch_rows=BATCH)
    assert result.total_rows == len(want) and result.written_batches == list(range(result.batches))
    assert loaded(spark, target.path) == [(i, *r) for i, r in enumerate(want)]
    again = L.load_ratings(spark, files, target, f"{scratch}/log", resume=True, batch_rows=BATCH)
    assert again.written_batches == []


def test_full_refresh_from_csv_ratings(spark, scratch):
    folder = data_dir("sf0.01")
    src = tables.read_film_ratings(spark, tables.table_path(folder, "film_ratings"))
    src.repartition(2).write.option("header", True).csv(f"{scratch}/ratings_csv")
    files = sorted(glob.glob(f"{scratch}/ratings_csv/*.csv"))
    targets = L.RefreshTargets(ParquetTarget(f"{scratch}/movies"), L.ratings_target(f"{scratch}/ratings"),
                               f"{scratch}/log")
    counts = {r["table_name"]: r["row_count"] for r in L.full_refresh(
        spark, tables.table_path(folder, "wiki_records"), tables.table_path(folder, "film_catalog"),
        files, targets).collect()}
    assert counts == {"movies": jobs.movies_with_ratings(spark, folder).count(), "ratings": src.count()}


def test_stopped_fresh_load_is_not_taken_for_the_one_before(spark, split_ratings, scratch, monkeypatch):
    target, log = L.ratings_target(f"{scratch}/ratings"), f"{scratch}/log"
    L.load_ratings(spark, split_ratings, target, log, batch_rows=BATCH)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(L, "_write_wave", stop)
        with pytest.raises(KeyboardInterrupt):
            L.load_ratings(spark, split_ratings, target, log, batch_rows=BATCH)
    assert spark.read.parquet(target.path).columns == ["index", "userId", "movieId", "rating", "timestamp", "batch"]
    assert loaded(spark, target.path) == []
    L.load_ratings(spark, split_ratings, target, log, resume=True, batch_rows=BATCH)
    assert loaded(spark, target.path) == expected_rows(split_ratings)


def test_resume_after_another_input_starts_afresh(spark, scratch):
    target, log = L.ratings_target(f"{scratch}/ratings"), f"{scratch}/log"
    paths = [f"{scratch}/first input", f"{scratch}/second"]  # with a space on purpose
    for path, rows in zip(paths, (5, 9), strict=True):
        spark.range(rows).selectExpr("id AS userId", "id AS movieId", "3.5D AS rating", "id AS timestamp").write.parquet(path)
        L.load_ratings(spark, path, target, log, batch_rows=2)
    assert len(loaded(spark, target.path)) == 9
    L.load_ratings(spark, paths[0], target, log, resume=True, batch_rows=2)
    assert len(loaded(spark, target.path)) == 5


def test_missing_input_leaves_the_target(spark, scratch):
    target, log = L.ratings_target(f"{scratch}/ratings"), f"{scratch}/log"
    spark.range(3).selectExpr("id AS userId", "id AS movieId", "3.5D AS rating", "id AS timestamp").write.parquet(f"{scratch}/in")
    L.load_ratings(spark, f"{scratch}/in", target, log)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        L.load_ratings(spark, f"{scratch}/mistyped", target, log)
    assert len(loaded(spark, target.path)) == 3


def test_no_rating_is_shuffled_to_be_numbered_or_matched_with_its_batch(spark, split_ratings):
    numbered, _ = L.numbered_ratings(spark, split_ratings)
    wanted = table_of_rows(spark, [(0, 0, BATCH - 1), (2, 2 * BATCH, 3 * BATCH - 1)],
                           {"batch": pa.int64(), "first_index": pa.int64(), "last_index": pa.int64()})
    rows = L.wave_rows(numbered, wanted, BATCH)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 2
    # what is broadcast are the offsets and the batches, never the ratings
    assert plan.count("LocalTableScan") == 2 and rows.count() == 2 * BATCH


def test_resumed_database_load_leaves_each_row_once(spark, split_ratings, scratch, monkeypatch):
    """The table is a stand-in, a list of rows: no database runs here."""
    table, steps = [], []
    schema = L.LOADED_RATINGS_SCHEMA

    def delete(_, target, ranges):
        steps.append(("delete", ranges))
        table[:] = [r for r in table if not any(lo <= r[0] <= hi for lo, hi in ranges)]

    def append(rows, target):
        found = [tuple(r) for r in rows.collect()]
        steps.append(("append", min(found)[0]))
        if len(steps) == 3:  # the third batch is stopped half way
            table.extend(found[:100])
            raise KeyboardInterrupt
        table.extend(found)

    monkeypatch.setattr(L, "delete_index_ranges", delete)
    monkeypatch.setattr(L, "append_rows", append)
    monkeypatch.setattr(L, "empty_target", lambda *_: steps.append(("empty",)) or table.clear())
    monkeypatch.setattr(L, "read_target", lambda *_: spark.createDataFrame(table, schema))
    target, log = JdbcTarget("jdbc:stand-in", "ratings"), f"{scratch}/log"
    with pytest.raises(KeyboardInterrupt):
        L.load_ratings(spark, split_ratings, target, log, resume=True, batch_rows=BATCH, batches_per_wave=1)
    L.load_ratings(spark, split_ratings, target, log, resume=True, batch_rows=BATCH, batches_per_wave=1)
    want = expected_rows(split_ratings)
    assert sorted(table) == want
    assert steps[:5] == [("empty",), ("append", 0), ("append", BATCH), ("delete", [(BATCH, len(want) - 1)]), ("append", BATCH)]


@pytest.mark.parametrize("name", ["clean_wiki_movies", "movies_with_ratings", "wiki_key_values"])
def test_jobs_on_the_scrape_list_bad_records(spark, scratch, name):
    folder = data_dir("sf0.1")
    getattr(jobs, name)(spark, folder, quarantine_path=f"{scratch}/bad")
    want = sorted(tuple(r) for r in jobs.quarantined_wiki_records(spark, folder).collect())
    assert want and sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()) == want


def test_a_delivery_needs_a_finished_load(spark, scratch):
    rows = spark.createDataFrame([(5, 1, 1, 1.0, 1, 0)], "index long, userId long, movieId long, rating double, timestamp long, batch long")
    rows.write.partitionBy("batch").parquet(f"{scratch}/part")
    delivery = spark.createDataFrame([], "line_no long, userId string, movieId string, rating string, timestamp string")
    with pytest.raises(L.LoadError, match="finish its load"):
        L.merge_delivery(delivery, L.ratings_target(f"{scratch}/part"), f"{scratch}/rejects")

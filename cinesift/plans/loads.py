"""Ratings loads and the daily full refresh.

The raw ratings are numbered in source order without a global sort (see
``operators.indexing``) and written in batches of at most 1,000,000 rows. For a
Parquet target each batch is one partition folder ``batch=<n>``; a wave of
batches is one parallel Spark job that reads only the input files overlapping
the wave, and a rewritten batch replaces its folder, so retrying never doubles
rows. Committed batches are recorded in a load log (a small Parquet table),
which is both the audit of the load and what a restarted load skips.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
import time
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift import settings
from cinesift.operators import indexing as IX
from cinesift.plans import deliveries as D
from cinesift.plans import movies as M
from cinesift.session import materialize, table_of_rows
from cinesift.sinks.targets import (JdbcTarget, ParquetTarget, Target, append_rows, delete_index_ranges, empty_target,
                                    read_target, replace_partitions)
from cinesift.sources import tables
from cinesift.sources.records import write_quarantine

LOADED_RATINGS_SCHEMA = T.StructType([T.StructField("index", T.LongType()), *tables.RATINGS_SCHEMA.fields])
LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("first_index", T.LongType()),
    T.StructField("last_index", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("committed_at", T.DoubleType()),
])
AUDIT_COLUMNS = ("batch", "first_index", "last_index", "rows", "total_rows")


class LoadError(RuntimeError):
    """A load wrote a different number of rows than its input holds."""


def ratings_target(path: str) -> ParquetTarget:
    """The Parquet layout of a ratings load: one folder per batch."""
    return ParquetTarget(path, partition_by=("batch",))


def numbered_ratings(spark: SparkSession, ratings_path: str | list[str]) -> tuple[DataFrame, list[IX.FileSpan]]:
    """Raw ratings with ``index``, their 0-based position (files in name order)."""
    scan = IX.scan_with_positions(spark, ratings_path)
    spans = IX.file_spans(scan)
    data = IX.with_index(scan, spans).select("index", *tables.RATINGS_SCHEMA.fieldNames())
    return data, spans


def ratings_load_audit(numbered: DataFrame, batch_rows: int = settings.LOAD_BATCH_ROWS) -> DataFrame:
    """Per batch: first and last index, rows, and the running total.

    Indexes are gap-free from 0, so the running total through a batch is its last
    index plus one; no window over the batches is needed.
    """
    per_batch = (numbered.groupBy(IX.batch_of("index", batch_rows).alias("batch"))
                 .agg(F.min("index").alias("first_index"), F.max("index").alias("last_index"),
                      F.count("*").alias("rows")))
    return per_batch.withColumn("total_rows", F.col("last_index") + 1)


def input_fingerprint(spans: list[IX.FileSpan]) -> str:
    """Identity of an input (file paths, sizes, times and row counts) that a resumed load must match."""
    digest = hashlib.sha256()
    for s in spans:
        digest.update(f"{s.path}|{s.size}|{s.modified}|{s.rows}\n".encode())
    return digest.hexdigest()[:32]


def read_load_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The committed batches recorded in a load log (empty when the log does not exist yet)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


@dataclass
class LoadResult:
    """What a load did: its id, the input fingerprint, total rows and batches, batches written."""

    load_id: str
    fingerprint: str
    total_rows: int
    batches: int
    written_batches: list[int]


def _committed(spark: SparkSession, log_path: str, fingerprint: str) -> tuple[str | None, set[int]]:
    """The target's latest load and its committed batches, if it was of this input."""
    log = read_load_log(spark, log_path)
    last = log.agg(F.max_by(F.struct("load_id", "fingerprint"), "committed_at").alias("last")).first()["last"]
    if last is None or last["fingerprint"] != fingerprint:
        return None, set()
    done = log.where((F.col("load_id") == last["load_id"]) & (F.col("batch") >= 0)).select("batch").distinct().collect()
    return last["load_id"], {r["batch"] for r in done}


def _record(spark: SparkSession, log_path: str, load_id: str, fingerprint: str, batches: list[tuple[int, int, int]]) -> None:
    rows = [(load_id, fingerprint, b, lo, hi, hi - lo + 1, hi + 1, time.time()) for b, lo, hi in batches]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def _start_load(spark: SparkSession, target: Target, log_path: str, fingerprint: str, emptied: bool) -> str:
    """Record a new load as batch -1, then empty the target.

    In this order a load that stops in between is not mistaken for the one before it.
    """
    load_id = uuid.uuid4().hex
    _record(spark, log_path, load_id, fingerprint, [(-1, 0, -1)])
    if not emptied:
        empty_target(spark, LOADED_RATINGS_SCHEMA, target)
    return load_id


def _open_load(spark: SparkSession, target: Target, log_path: str, fingerprint: str,
               ranges: list[tuple[int, int, int]], resume: bool, emptied: bool) -> tuple[str, list[tuple[int, int, int]]]:
    """Continue or start a load; returns its id and the batches still to write.

    A database table may hold rows of a batch that was stopped before it was recorded. They are
    deleted before anything is written, so that no row is doubled. A Parquet batch replaces its folder.
    """
    load_id, committed = (_committed(spark, log_path, fingerprint) if resume else (None, set()))
    pending = [r for r in ranges if r[0] not in committed]
    if load_id is None:
        load_id = _start_load(spark, target, log_path, fingerprint, emptied)
    elif pending and isinstance(target, JdbcTarget):
        delete_index_ranges(spark, target, IX.joined_ranges(pending))
    return load_id, pending


def default_wave(spark: SparkSession) -> int:
    """Batches per wave: enough for every task slot of the cluster to write one batch."""
    return max(16, 2 * spark.sparkContext.defaultParallelism)


def input_spans(spark: SparkSession, ratings_path: str | list[str]) -> list[IX.FileSpan]:
    """Rows per input Parquet file and each file's first position (one small aggregate)."""
    return IX.file_spans(IX.scan_with_positions(spark, ratings_path))


def load_ratings(spark: SparkSession, ratings_path: str | list[str], target: Target, log_path: str,
                 resume: bool = False, emptied: bool = False, batches_per_wave: int | None = None,
                 batch_rows: int = settings.LOAD_BATCH_ROWS,
                 spans: list[IX.FileSpan] | None = None) -> LoadResult:
    """Copy the raw ratings, numbered, into ``target`` in batches.

    ``resume`` continues the latest unfinished load of the same input, skipping
    the batches its log records as committed; otherwise the target is emptied
    first (unless ``emptied`` says the caller already did) and every batch is
    written. Each wave of ``batches_per_wave`` batches (by default twice the
    cluster's task slots) is one Spark job; the written rows of each batch are
    counted before the wave is recorded.
    """
    batches_per_wave = batches_per_wave or default_wave(spark)
    if _is_csv(ratings_path):
        return _load_csv_ratings(spark, ratings_path, target, log_path, resume, emptied, batch_rows)
    spans = spans if spans is not None else input_spans(spark, ratings_path)
    total = sum(s.rows for s in spans)
    fingerprint = input_fingerprint(spans)
    ranges = IX.batch_ranges(total, batch_rows)
    load_id, pending = _open_load(spark, target, log_path, fingerprint, ranges, resume, emptied)
    written: list[int] = []
    for start in range(0, len(pending), batches_per_wave):
        wave = pending[start:start + batches_per_wave]
        _write_wave(spark, spans, wave, target, batch_rows)
        _record(spark, log_path, load_id, fingerprint, wave)
        written += [b for b, _, _ in wave]
    return LoadResult(load_id, fingerprint, total, len(ranges), written)


def _is_csv(path: str | list[str]) -> bool:
    paths = [path] if isinstance(path, str) else list(path)
    return all(p.rstrip("/").lower().endswith(".csv") for p in paths)


def read_ratings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw ratings from Parquet or, for paths ending in .csv, headered CSV."""
    if _is_csv(path):
        return tables.scan_ratings_csv(spark, [path] if isinstance(path, str) else list(path))
    return tables.read_film_ratings(spark, path)


def _load_csv_ratings(spark: SparkSession, ratings_path: str | list[str], target: Target, log_path: str,
                      resume: bool, emptied: bool, batch_rows: int) -> LoadResult:
    """Load headered ratings CSV: numbered by input split, all pending batches in one job.

    Numbering a text scan needs the count and the write to read the same splits,
    so the pending batches are written by one parallel job instead of waves.
    """
    paths = [ratings_path] if isinstance(ratings_path, str) else list(ratings_path)
    scan = IX.with_split_positions(tables.scan_ratings_csv(spark, paths))
    numbered, total = IX.number_by_splits(scan)
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime").collect()
    fingerprint = input_fingerprint([IX.FileSpan(r["path"], 0, total, r["length"], str(r["modificationTime"])) for r in sorted(files)])
    ranges = IX.batch_ranges(total, batch_rows)
    load_id, pending = _open_load(spark, target, log_path, fingerprint, ranges, resume, emptied)
    if pending:
        _write_checked(numbered, pending, target, batch_rows)
        _record(spark, log_path, load_id, fingerprint, pending)
    return LoadResult(load_id, fingerprint, total, len(ranges), [b for b, _, _ in pending])


def wave_rows(numbered: DataFrame, wanted: DataFrame, batch_rows: int) -> DataFrame:
    """The numbered ratings of the wanted batches, with their ``batch``; no rating is shuffled for it."""
    return (numbered.withColumn("batch", IX.batch_of("index", batch_rows)).join(wanted.select("batch"), "batch", "left_semi")
            .select("index", *tables.RATINGS_SCHEMA.fieldNames(), "batch"))


def _write_checked(numbered: DataFrame, wave: list[tuple[int, int, int]], target: Target, batch_rows: int) -> None:
    """Write the batches of a wave, then count what the target has of each."""
    spark = numbered.sparkSession
    wanted = table_of_rows(spark, wave, {"batch": pa.int64(), "first_index": pa.int64(), "last_index": pa.int64()})
    rows = wave_rows(numbered, wanted, batch_rows)
    if isinstance(target, JdbcTarget):
        append_rows(rows.drop("batch"), target)
    else:
        replace_partitions(rows, target)
    found = (read_target(spark, target, LOADED_RATINGS_SCHEMA)
             .where(F.col("index").between(min(w[1] for w in wave), max(w[2] for w in wave)))
             .groupBy(IX.batch_of("index", batch_rows).alias("batch")).agg(F.count("*").alias("rows")))
    wrong = wanted.join(found, "batch", "left").where("NOT (rows <=> last_index - first_index + 1)").orderBy("batch").first()
    if wrong:
        raise LoadError(f"batch {wrong['batch']}: wrote {wrong['rows'] or 0} rows, expected "
                        f"{wrong['last_index'] - wrong['first_index'] + 1}")


def _write_wave(spark: SparkSession, spans: list[IX.FileSpan], wave: list[tuple[int, int, int]],
                target: Target, batch_rows: int) -> None:
    lo = min(r[1] for r in wave)
    hi = max(r[2] for r in wave)
    files = IX.files_for_range(spans, lo, hi)
    # file metadata gives paths as they stand in a URI
    scan = IX.scan_with_positions(spark, [unquote(f.path) for f in files])
    _write_checked(IX.with_index(scan, files).where(F.col("index").between(lo, hi)), wave, target, batch_rows)


def read_loaded_ratings(spark: SparkSession, target: Target) -> DataFrame:
    """The rows of a ratings target: index and the four raw columns."""
    df = read_target(spark, target, LOADED_RATINGS_SCHEMA)
    return df.select(*LOADED_RATINGS_SCHEMA.fieldNames())


def load_audit_from_log(spark: SparkSession, log_path: str, load_id: str) -> DataFrame:
    """The recorded batches of one load, as (batch, first_index, last_index, rows, total_rows)."""
    log = read_load_log(spark, log_path).where((F.col("load_id") == load_id) & (F.col("batch") >= 0))
    return log.dropDuplicates(["batch"]).select(*AUDIT_COLUMNS)


# ---- later deliveries ---------------------------------------------------------------------

def _same_rating(left: DataFrame, right: DataFrame):
    same = F.lit(True)
    for c in tables.RATINGS_SCHEMA.fieldNames():
        same &= left[c].eqNullSafe(right[c])
    return same


def unseen_ratings(delivery: DataFrame, loaded: DataFrame) -> DataFrame:
    """The ratings of a later file that ``loaded`` lacks, each once, with the smallest of their line numbers."""
    fields = tables.RATINGS_SCHEMA.fieldNames()
    delivered = materialize(D.typed_delivery(delivery).groupBy(*fields).agg(F.min("line_no").alias("line_no")), "delivered")
    known = loaded.join(delivered, _same_rating(loaded, delivered), "left_semi").select(*fields).distinct()
    return delivered.join(known, _same_rating(delivered, known), "left_anti").select("line_no", *fields)


def merge_delivery(delivery: DataFrame, target: Target, rejects_path: str) -> DataFrame:
    """Add the ratings of a later file that the target lacks, and return them.

    A rating is known if all four of its values are. What to add follows from what the target
    holds, so a run after a stop adds exactly the rest, and the same file again adds nothing.
    The delivered ratings are looked up in the target, not the other way round: the target is
    only scanned when the delivery is small enough to broadcast.
    """
    spark, fields = delivery.sparkSession, tables.RATINGS_SCHEMA.fieldNames()
    loaded = read_loaded_ratings(spark, target)
    last, rows = loaded.agg(F.max("index"), F.count("*")).first()
    if isinstance(target, ParquetTarget) and rows != (0 if last is None else last + 1):
        raise LoadError(f"the target holds {rows} rows with indexes up to {last}: finish its load first")
    D.rejected_rating_values(delivery).write.mode("overwrite").parquet(rejects_path)
    added = IX.store_numbered(unseen_ratings(delivery, loaded), "place")
    index = F.col("place") + (0 if last is None else last + 1)
    rows = added.select(index.alias("index"), *fields)
    append_rows(rows.withColumn("batch", IX.batch_of()) if getattr(target, "partition_by", ()) else rows, target)
    return added.drop("place")


# ---- movies in a database -----------------------------------------------------------------

class MissingColumns(ValueError):
    """A table lacks columns that the rows for it have."""


def database_rows(movies: DataFrame) -> DataFrame:
    """The movies with each array as JSON array text, for databases that have no array type."""
    return movies.select(*(F.to_json(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
                           for f in movies.schema.fields))


def check_columns(spark: SparkSession, rows: DataFrame, target: Target) -> None:
    """Stop if the target's table lacks a column of ``rows``, such as that of a new star level."""
    found = {c.lower() for c in read_target(spark, target).columns}
    missing = [c for c in rows.columns if c.lower() not in found]
    if missing:
        raise MissingColumns(f"the movies table has no column {', '.join(missing)}; it was left as it is")


def load_movies_database(movies: DataFrame, target: Target | None, attempts: int = 3) -> DataFrame:
    """Replace the rows of a database table by the movies; returns what the table then holds.

    Without a target it returns the rows that a table would get. Each writing task is one
    transaction, but a task whose commit was not heard of is run again. So the rows are counted
    after the write, and a table with too many is emptied and written again.
    """
    spark = movies.sparkSession
    rows = materialize(database_rows(movies), "database_rows")
    if target is None:
        return rows
    check_columns(spark, rows, target)
    expected = rows.count()
    for _ in range(attempts):
        empty_target(spark, rows.schema, target)
        append_rows(rows, target)
        found = read_target(spark, target)
        if found.count() == expected:
            return found
    empty_target(spark, rows.schema, target)
    raise LoadError(f"the movies table never had the expected {expected} rows, and was left empty")


# ---- full refresh ------------------------------------------------------------------------

@dataclass
class RefreshTargets:
    """Where a full refresh writes: the two targets, the load log and the lists of bad input."""

    movies: Target
    ratings: Target
    log_path: str
    # Folders of the lists that every run writes; by default they lie beside the load log.
    rejects_path: str | None = None
    quarantine_path: str | None = None

    def __post_init__(self) -> None:
        self.rejects_path = self.rejects_path or f"{self.log_path}_rejected_values"
        self.quarantine_path = self.quarantine_path or f"{self.log_path}_quarantined_records"


def _rejected_ratings(spark: SparkSession, ratings_path: str | list[str]) -> DataFrame:
    """Fields of a ratings CSV that do not convert, as rows of the rejected-value list."""
    return D.rejected_rating_values(tables.scan_ratings_text(spark, ratings_path)).select(
        F.lit("film_ratings").alias("source"), F.col("line_no").cast("string").alias("row_ref"), "column", "raw_value")


def full_refresh(spark: SparkSession, wiki_path: str, catalog_path: str, ratings_path: str,
                 targets: RefreshTargets, levels=None) -> DataFrame:
    """Rebuild the movies table and reload the raw ratings.

    Inputs are Parquet or files as delivered: the scrape as a JSON array (.json) or JSON Lines
    (.jsonl), the catalog and the ratings as headered CSV (.csv). A missing file or column
    stops the run before any target is touched.

    Order: type both film sources and write the rejected-value and quarantine
    lists; validate (a catalog failure stops the run before any target is
    touched); empty both targets; write movies; then load ratings in batches.
    Returns one row per target with its row count after the run.
    """
    records = tables.read_scrape(spark, wiki_path)
    catalog = tables.read_catalog(spark, catalog_path)
    ratings = read_ratings(spark, ratings_path)
    with ThreadPoolExecutor(max_workers=2) as pool:
        spans_job = None if _is_csv(ratings_path) else pool.submit(input_spans, spark, ratings_path)
        prepared = M.prepare_inputs(records, catalog, ratings if levels is None else None)
        rejects = M.rejects_of(prepared)
        if _is_csv(ratings_path):
            rejects = rejects.unionByName(_rejected_ratings(spark, ratings_path))
        rejects.write.mode("overwrite").parquet(targets.rejects_path)
        write_quarantine(records, targets.quarantine_path)
        inputs = M.clean_from_prepared(prepared)
        movies = materialize(M.movies_from_clean(inputs, ratings, levels or prepared.levels,
                                                 None if levels else prepared.level_counts), "movies")
        if isinstance(targets.movies, JdbcTarget):
            movies = database_rows(movies)
            check_columns(spark, movies, targets.movies)
        spans = spans_job.result() if spans_job is not None else None
        movie_schema = movies.schema
        emptying = [pool.submit(empty_target, spark, movie_schema, targets.movies),
                    pool.submit(empty_target, spark, LOADED_RATINGS_SCHEMA, targets.ratings)]
        for job in emptying:
            job.result()
        append_rows(movies, targets.movies)
        load_ratings(spark, ratings_path, targets.ratings, targets.log_path, emptied=True, spans=spans)
        counting = [pool.submit(lambda: read_target(spark, targets.movies, movie_schema).count()),
                    pool.submit(lambda: read_loaded_ratings(spark, targets.ratings).count())]
        counts = [("movies", counting[0].result()), ("ratings", counting[1].result())]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


class CountMismatch(RuntimeError):
    """A target holds a different number of rows than its inputs call for."""


def refresh_count_check(spark: SparkSession, wiki_path: str, catalog_path: str, ratings_path: str,
                        targets: RefreshTargets, movie_schema: T.StructType | None = None,
                        levels=None) -> DataFrame:
    """Compare each target's row count with the count its inputs call for; fail on a mismatch."""
    records = tables.read_scrape(spark, wiki_path)
    catalog = tables.read_catalog(spark, catalog_path)
    ratings = read_ratings(spark, ratings_path)
    expected_movies = M.movies_with_ratings(records, catalog, ratings, levels).count()
    expected_ratings = ratings.count()
    loaded_movies = read_target(spark, targets.movies, movie_schema).count()
    loaded_ratings = read_loaded_ratings(spark, targets.ratings).count()
    rows = [("movies", expected_movies, loaded_movies, expected_movies == loaded_movies),
            ("ratings", expected_ratings, loaded_ratings, expected_ratings == loaded_ratings)]
    bad = [r for r in rows if not r[3]]
    if bad:
        raise CountMismatch("; ".join(f"{t}: expected {e}, loaded {got}" for t, e, got, _ in bad))
    return spark.createDataFrame(rows, "table_name string, expected_rows bigint, loaded_rows bigint, "
                                       "matches boolean")


# ---- reference SQL (DuckDB), over the raw film_ratings table ---------------------------------

# Batches of 1,000,000 consecutive indexes over gap-free 0-based numbering.
RATINGS_LOAD_AUDIT_SQL = """
WITH n AS (SELECT count(*) AS total FROM film_ratings)
SELECT b AS batch, b * 1000000 AS first_index, least((b + 1) * 1000000, total) - 1 AS last_index,
       least((b + 1) * 1000000, total) - b * 1000000 AS rows, least((b + 1) * 1000000, total) AS total_rows
FROM n, range(CAST(ceil(total / 1000000) AS BIGINT)) AS t(b)
"""

REFERENCE_SQL = {"ratings_load_audit": RATINGS_LOAD_AUDIT_SQL}

"""Structured Streaming jobs over rating events arriving as Parquet files.

Progress and aggregation state live in a checkpoint folder, so a stopped job
resumes where it left off and counts no row twice.

The counting jobs publish through ``foreachBatch`` in update mode: each micro-
batch appends the groups it changed, with their current totals and the batch id,
to a Parquet log. A batch re-run after a failure appends the same totals again,
so the published table, the newest total per group, stays exact without ever
rewriting earlier files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.plans.ratings import (MONTHLY_RATING_COUNTS_SQL, RATING_LEVEL_COUNTS_SQL, RAW_RATINGS_SQL,
                                    rating_month)
from cinesift.sources.tables import RATINGS_SCHEMA, is_folder

# A row may arrive this far behind the newest timestamp seen and still count.
LATE_ROWS_ALLOWED_DAYS = 60
# Months are grouped by their end; the newest month's end can lie up to 31 days
# after the newest timestamp, so the watermark delay adds that span.
_MONTH_END_SLACK_DAYS = 31


def ratings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating events read as a stream from a folder, or a single file in a folder."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_folder(spark, source):
        source, name = os.path.split(source)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def _run(writer, available_now: bool, timeout_s: float | None):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def start_ratings_append(stream: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True, timeout_s: float | None = None):
    """Append every event to a Parquet table exactly once (file sink with commit log)."""
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now, timeout_s)


def distinct_ratings_stream(stream: DataFrame, late_days: int = LATE_ROWS_ALLOWED_DAYS) -> DataFrame:
    """The stream without ratings sent again: equal in all four values, null equal to null.

    A rating is remembered until the newest timestamp is more than ``late_days`` past it. Rows
    later than that are left out, so none can come twice. A stream keeps these ratings in the
    executors' memory; ``start_distinct_append`` only does so with one batch at a time.
    """
    timed = stream.withColumn("rated_at", F.timestamp_seconds("timestamp"))
    # rows exactly at the watermark count as late, hence the extra second
    recent = timed.withWatermark("rated_at", f"{late_days} days 1 second")
    return recent.dropDuplicates(["userId", "movieId", "rating", "rated_at"]).drop("rated_at")


def _append_unseen(target: str, checkpoint: str, late_days: int):
    """Add a batch's ratings that the target lacks, looking only at ratings recent enough to come again.

    A batch that was stopped and runs again adds what is still missing. So that it then leaves
    out the same late rows, the newest timestamp is noted for each batch.
    """
    def newest_after(batch_id: int) -> str:
        return f"{checkpoint}/newest_rating/batch_id={batch_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = spark.read.schema("newest long").parquet(newest_after(batch_id - 1)).agg(F.max("newest")).first()[0]
        in_time = F.lit(True) if newest is None else F.col("timestamp").isNull() | (F.col("timestamp") >= newest - late_days * 86_400)
        arrived = distinct_ratings_stream(batch, late_days).where(in_time).alias("arrived")
        seen = read_appended(spark, target).where(in_time).alias("seen")
        same = [F.col(f"arrived.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in RATINGS_SCHEMA.names]
        added = f"{target}/batch_id={batch_id}"
        arrived.join(seen, same, "left_anti").write.mode("append").parquet(added)
        latest = spark.read.schema(RATINGS_SCHEMA).parquet(added).agg(F.greatest(F.max("timestamp"), F.lit(newest).cast("bigint")).alias("newest"))
        latest.write.mode("append").parquet(newest_after(batch_id))

    return write, newest_after(-1)


def start_distinct_append(stream: DataFrame, target: str, checkpoint: str, late_days: int = LATE_ROWS_ALLOWED_DAYS,
                          available_now: bool = True, timeout_s: float | None = None):
    """Append every distinct rating to a Parquet table exactly once, in a folder for each batch.

    What was passed on before is looked up in the table itself, so however much arrives at once,
    it is sorted on disk instead of being held in memory.
    """
    write, before_first = _append_unseen(target, checkpoint, late_days)
    none = stream.sparkSession.range(0)
    none.select(*(F.col("id").cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA.fields)).write.mode("ignore").parquet(f"{target}/batch_id=-1")
    none.select(F.col("id").alias("newest")).write.mode("ignore").parquet(before_first)
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, timeout_s)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """Committed rows of an append target (the sink's log hides partial files)."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(target).select(*RATINGS_SCHEMA.names)


def _log_batch(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(log_path))
    return write


def start_counts(counts: DataFrame, log_path: str, checkpoint: str,
                 available_now: bool = True, timeout_s: float | None = None):
    """Run a counting stream in update mode, appending each batch's changed totals to the log."""
    writer = (counts.writeStream.outputMode("update").foreachBatch(_log_batch(log_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, timeout_s)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def latest_counts(spark: SparkSession, log_path: str, keys: Sequence[str], schema: T.StructType,
                  value: str, snapshot_path: str | None = None) -> DataFrame:
    """The published table: per group, the total of the newest batch that changed it.

    With a snapshot from ``compact_counts``, only the log's batches after the
    snapshot are read (the log is partitioned by batch, so older folders are
    pruned) and combined with the snapshot.
    """
    entries = spark.read.schema(_with_batch(schema)).parquet(log_path)
    if snapshot_path is not None:
        snapshot = spark.read.schema(_with_batch(schema)).parquet(snapshot_path)
        covered = snapshot.agg(F.max("batch_id")).first()[0]
        if covered is not None:
            entries = snapshot.unionByName(entries.where(F.col("batch_id") > F.lit(covered)))
    return entries.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


def compact_counts(spark: SparkSession, log_path: str, keys: Sequence[str], schema: T.StructType,
                   value: str, snapshot_path: str, previous_snapshot: str | None = None) -> None:
    """Write the current totals, with the batch each came from, as a snapshot folder.

    Later reads combine the snapshot with the newer log batches only, so reading
    the published table stays proportional to the groups, not to the stream's age.
    """
    entries = spark.read.schema(_with_batch(schema)).parquet(log_path)
    if previous_snapshot is not None:
        entries = entries.unionByName(spark.read.schema(_with_batch(schema)).parquet(previous_snapshot))
    newest = F.max_by(F.struct(F.col(value).alias("v"), F.col("batch_id").alias("b")), F.col("batch_id"))
    current = entries.groupBy(*keys).agg(newest.alias("_latest"))
    (current.select(*keys, F.col("_latest.v").alias(value), F.col("_latest.b").alias("batch_id"))
     .write.parquet(snapshot_path))


LEVEL_COUNTS_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()), T.StructField("rating", T.DoubleType()),
    T.StructField("ratings", T.LongType())])
MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("rating", T.DoubleType()),
    T.StructField("ratings", T.LongType())])


def level_counts_stream(stream: DataFrame) -> DataFrame:
    """Running (movieId, rating) counts of rows with a user; state is one row per pair."""
    rows = stream.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return rows.groupBy("movieId", "rating").agg(F.count("userId").alias("ratings"))


def monthly_counts_stream(stream: DataFrame, late_days: int = LATE_ROWS_ALLOWED_DAYS) -> DataFrame:
    """Running (month, rating) counts; months far behind the watermark are finalized.

    The watermark column is the month's end instant. With a delay of the allowed
    lateness plus one month, a month's state is dropped only once the newest
    timestamp is more than ``late_days`` past that month's end, and only rows
    later than that are ignored.
    """
    rows = stream.where(F.col("rating").isNotNull()).withColumn("month", rating_month(F.col("timestamp")))
    month_end = F.timestamp_seconds(F.unix_date(F.add_months(F.col("month"), 1)).cast("bigint") * 86400)
    delay = f"{late_days + _MONTH_END_SLACK_DAYS} days"
    watermarked = rows.withColumn("month_end", month_end).withWatermark("month_end", delay)
    return (watermarked.groupBy("month_end", "month", "rating").agg(F.count("*").alias("ratings"))
            .drop("month_end"))


def start_finalized_months(stream: DataFrame, target: str, checkpoint: str, late_days: int = LATE_ROWS_ALLOWED_DAYS,
                           available_now: bool = True, timeout_s: float | None = None):
    """Write each month's final counts once, when the watermark passes the month.

    Append mode emits a (month, rating) group only after its state is evicted, so
    every row of the table is final; the file sink's commit log makes the writes
    exactly-once across restarts.
    """
    counts = monthly_counts_stream(stream, late_days)
    writer = (counts.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now, timeout_s)


def read_finalized_months(spark: SparkSession, target: str) -> DataFrame:
    """The final monthly counts written so far (committed files only)."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(target)


def finalized_months(spark: SparkSession, log_path: str, late_days: int = LATE_ROWS_ALLOWED_DAYS) -> DataFrame:
    """Published monthly counts of months that ended ``late_days`` before the newest month began."""
    counts = latest_counts(spark, log_path, ("month", "rating"), MONTHLY_SCHEMA, "ratings")
    newest = counts.agg(F.max("month")).first()[0]
    if newest is None:
        return counts
    return counts.where(F.date_add(F.add_months(F.col("month"), 1), late_days) < F.lit(newest))


DISTINCT_RATINGS_SQL = """
SELECT DISTINCT userId, movieId, rating, "timestamp" FROM film_ratings
"""

# The final tables once the whole input is consumed equal these batch statements (DuckDB).
REFERENCE_SQL = {
    "stream_rating_histogram": RATING_LEVEL_COUNTS_SQL,
    "stream_monthly_rating_counts": MONTHLY_RATING_COUNTS_SQL,
    "stream_ratings_append": RAW_RATINGS_SQL,
    "stream_ratings_once": DISTINCT_RATINGS_SQL,
}

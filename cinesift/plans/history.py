"""Every version of the movies table's rows, over all refreshes.

The history is a Parquet table with one partition per refresh. A refresh adds what it changed: the
rows it brought, and the rows it replaced or removed, now closed. Nothing written earlier is
touched, so a refresh costs what changed, and one that is stopped and run again replaces only its
own partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.reshape import level_columns
from cinesift.session import materialize
from cinesift.sinks.targets import ParquetTarget, replace_partitions

PERIOD = ("copies", "valid_from", "valid_to")


def row_versions(movies: DataFrame) -> DataFrame:
    """The distinct rows with ``copies`` and ``version``, a digest of all their values.

    Star levels without ratings are left out of the digest, so a level seen for the first time
    changes only the films rated at it.
    """
    levels = set(level_columns(movies))
    values = F.struct(*(F.nullif(F.col(c), F.lit(0)).alias(c) if c in levels else F.col(c) for c in sorted(movies.columns)))
    return (movies.withColumn("version", F.sha2(F.to_json(values), 256)).groupBy("version", *movies.columns)
            .agg(F.count("*").alias("copies")))


def read_history(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All versions with their periods; with ``before``, as they stood before that refresh. None without a history."""
    try:
        entries = spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    if before is not None:
        entries = entries.where(F.col("refresh") < before)
    closed = entries.where("valid_to IS NOT NULL")
    still_open = entries.where("valid_to IS NULL").join(closed.select("version", "copies", "valid_from"), ["version", "copies", "valid_from"], "left_anti")
    return still_open.unionByName(closed).drop("refresh").fillna(0, subset=level_columns(entries))


def record_refresh(movies: DataFrame, path: str, refresh: int) -> None:
    """Add to the history what refresh number ``refresh`` changed; the same table again adds nothing."""
    spark, same = movies.sparkSession, ["version", "copies"]
    now = materialize(row_versions(movies), "row_versions")
    brought = now.withColumns({"valid_from": F.lit(refresh).cast("bigint"), "valid_to": F.lit(None).cast("bigint")})
    history = read_history(spark, path, before=refresh)
    if history is not None:
        current = history.where("valid_to IS NULL")
        gone = current.join(now, same, "left_anti").withColumn("valid_to", F.lit(refresh).cast("bigint"))
        brought = brought.join(current, same, "left_anti").unionByName(gone, allowMissingColumns=True)
    # stored first, since Spark does not replace partitions of a table that it is reading
    changes = materialize(brought.withColumn("refresh", F.lit(refresh)), "history_changes")
    replace_partitions(changes, ParquetTarget(path, partition_by=("refresh",)))


def history_table(history: DataFrame) -> DataFrame:
    """The history as the movies' columns, copies, valid_from and valid_to."""
    films = [c for c in history.columns if c not in ("version", *PERIOD)]
    levels = sorted(level_columns(history), key=lambda c: float(c.removeprefix("rating_").replace("_", ".")))
    return history.select(*(c for c in films if c not in levels), *levels, *PERIOD)

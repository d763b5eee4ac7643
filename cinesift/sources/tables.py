"""Readers for the three raw inputs of the film refresh.

Every reader takes a location and returns a lazy DataFrame; nothing is read until
an action runs, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift import settings

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

WIKI_SCHEMA = T.StructType([
    T.StructField("src_pos", T.LongType()),
    T.StructField("record", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in settings.CATALOG_COLUMNS])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_wiki_records(spark: SparkSession, path: str) -> DataFrame:
    """Scraped pages: ``src_pos`` (source order) and ``record`` (one JSON object text)."""
    return spark.read.parquet(path).select(
        F.col("src_pos").cast("bigint"), F.col("record").cast("string"))


def read_film_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalog export with every column as delivered text."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def read_film_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Rating events: userId, movieId, rating (stars), timestamp (epoch seconds)."""
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA.fields])


def read_ratings_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a later ratings file: ``line_no`` and the four fields as delivered text."""
    return spark.read.parquet(path).select(
        F.col("line_no").cast("bigint"), *[F.col(f.name).cast("string").alias(f.name) for f in RATINGS_SCHEMA.fields])


def read_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The wiki records, catalog and ratings of a folder of Parquet tables."""
    return (read_wiki_records(spark, table_path(folder, "wiki_records")),
            read_film_catalog(spark, table_path(folder, "film_catalog")),
            read_film_ratings(spark, table_path(folder, "film_ratings")))


def scan_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog as exported to headered CSV; quoted overviews may span lines."""
    reader = spark.read.option("multiLine", True).option("escape", '"')
    return _csv_columns(reader, path, CATALOG_SCHEMA)


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings as headered CSV; one line per event, so the files split freely."""
    return _csv_columns(spark.read, path, RATINGS_SCHEMA)


def _csv_columns(reader: DataFrameReader, path: str | list[str], schema: T.StructType) -> DataFrame:
    """The columns of a schema by their names in the header; values that do not convert become null.

    Files may have their columns in any order, but all in the same one: another header, or
    one that lacks a column, stops the job.
    """
    reader = reader.option("header", True)
    names = reader.csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in the header of {path}")
    text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    found = reader.option("enforceSchema", False).schema(text).csv(path)
    return found.select(*(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields))


def scan_ratings_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Headered ratings CSV with ``line_no``, its lines numbered from 0, and every field as delivered text."""
    from cinesift.operators.indexing import number_by_splits, with_split_positions
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in RATINGS_SCHEMA.fields])
    numbered, _ = number_by_splits(with_split_positions(_csv_columns(spark.read, path, text)), "line_no")
    return numbered


def read_scrape(spark: SparkSession, path: str) -> DataFrame:
    """Scraped pages from a JSON array (.json), JSON Lines (.jsonl) or else Parquet."""
    if path.rstrip("/").endswith(".json"):
        return scan_json_array(spark, path)
    if path.rstrip("/").endswith(".jsonl"):
        return scan_json_lines(spark, path)
    return read_wiki_records(spark, path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog export from headered CSV (.csv) or else Parquet."""
    return scan_catalog_csv(spark, path) if path.rstrip("/").endswith(".csv") else read_film_catalog(spark, path)


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scraped pages stored one JSON object per line, with ``src_pos`` the dense source order."""
    from cinesift.operators.indexing import number_by_splits, with_split_positions
    raw = with_split_positions(spark.read.text(path).select(F.col("value").alias("record")))
    numbered, _ = number_by_splits(raw, "src_pos")
    return numbered.select("src_pos", "record")


def scan_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Scraped pages stored as one JSON array of objects per file.

    An array file is read whole by one task, so this suits moderate files; large
    scrapes should be delivered as JSON Lines (``scan_json_lines``).
    """
    raw = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.expr("try_cast(try_parse_json(value) as array<variant>)").alias("pages"))
    # a file that is no array must not pass for one without pages
    raw = raw.withColumn("pages", F.coalesce("pages", F.raise_error(F.concat(F.lit("not a JSON array: "), "file"))
                                             .cast("array<variant>")))
    # one row per file, so one task can add up the records of the files before
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = raw.select("file", F.greatest(F.size("pages"), F.lit(0)).alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    elements = raw.select("file", F.posexplode("pages").alias("place", "v")).join(firsts, "file")
    return elements.select((F.col("first") + F.col("place")).alias("src_pos"), F.expr("to_json(v)").alias("record"))

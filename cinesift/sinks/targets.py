"""Load targets: a Parquet folder or a database table reached through JDBC.

Emptying a target keeps its definition: a JDBC table is truncated (its columns,
types and grants stay), and a Parquet folder is rewritten by Spark with an empty
result of the same schema. Loads then add rows to the emptied target.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ParquetTarget:
    """A folder of Parquet files, optionally split into partition folders."""

    path: str
    # Optional folder-partition column (the ratings load writes one folder per batch).
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class JdbcTarget:
    """A database table written through Spark's JDBC writer in batches."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    # PostgreSQL: also empty tables whose foreign keys point at this one.
    cascade_truncate: bool = False
    batch_size: int = 10_000
    num_partitions: int | None = None


Target = ParquetTarget | JdbcTarget


def _jdbc_writer(df: DataFrame, target: JdbcTarget):
    out = df if target.num_partitions is None else df.coalesce(target.num_partitions)
    writer = out.write.option("batchsize", str(target.batch_size))
    if target.num_partitions is not None:
        writer = writer.option("numPartitions", str(target.num_partitions))
    for k, v in target.properties.items():
        writer = writer.option(k, v)
    return writer


def empty_target(spark: SparkSession, schema: T.StructType, target: Target) -> None:
    """Remove every row of the target and keep its definition."""
    if isinstance(target, ParquetTarget):
        extra = [T.StructField(c, T.LongType()) for c in target.partition_by if c not in schema.fieldNames()]
        schema = T.StructType(list(schema.fields) + extra)
    empty = spark.createDataFrame([], schema)
    if isinstance(target, JdbcTarget):
        (_jdbc_writer(empty, target).mode("overwrite").option("truncate", "true")
         .option("cascadeTruncate", str(target.cascade_truncate).lower())
         .jdbc(target.url, target.table))
    else:
        writer = empty.write.mode("overwrite")
        if target.partition_by:
            writer = writer.partitionBy(*target.partition_by)
        writer.parquet(target.path)
        if target.partition_by:
            # an empty table has no partition, so a file without rows keeps the columns readable
            place = "/".join(f"{c}=-1" for c in target.partition_by)
            empty.drop(*target.partition_by).write.mode("overwrite").parquet(f"{target.path}/{place}")


def append_rows(df: DataFrame, target: Target) -> None:
    """Add the rows of ``df`` to the target."""
    if isinstance(target, JdbcTarget):
        _jdbc_writer(df, target).mode("append").jdbc(target.url, target.table)
    else:
        writer = df.write.mode("append")
        if target.partition_by:
            writer = writer.partitionBy(*target.partition_by)
        writer.parquet(target.path)


def delete_index_ranges(spark: SparkSession, target: JdbcTarget, ranges: list[tuple[int, int]]) -> None:
    """Delete the table's rows whose ``index`` lies in one of the ranges (ends included), in one transaction.

    Spark has no delete for database tables, so this is one small connection of its own. Reading
    the table first lets Spark load the database's driver.
    """
    column, = (c for c in read_target(spark, target).columns if c.lower() == "index")
    properties = spark._jvm.java.util.Properties()
    for key, value in target.properties.items():
        properties.setProperty(key, str(value))
    connection = spark._jvm.java.sql.DriverManager.getConnection(target.url, properties)
    try:
        connection.setAutoCommit(False)
        quote = connection.getMetaData().getIdentifierQuoteString().strip()
        statement = connection.prepareStatement(f"DELETE FROM {target.table} WHERE {quote}{column}{quote} BETWEEN ? AND ?")
        for first, last in ranges:
            statement.setLong(1, first)
            statement.setLong(2, last)
            statement.executeUpdate()
        connection.commit()
    finally:
        connection.close()


def replace_partitions(df: DataFrame, target: ParquetTarget) -> None:
    """Write ``df`` so that each partition folder it holds replaces the earlier one.

    Spark stages the files and moves whole partition folders at commit, so a
    rewritten batch replaces any earlier copy instead of adding to it.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*target.partition_by).parquet(target.path))


def read_target(spark: SparkSession, target: Target, schema: T.StructType | None = None) -> DataFrame:
    """The rows currently in the target (partition columns dropped)."""
    if isinstance(target, JdbcTarget):
        reader = spark.read
        for k, v in target.properties.items():
            reader = reader.option(k, v)
        return reader.jdbc(target.url, target.table)
    reader = spark.read
    if schema is not None:
        full = T.StructType(list(schema.fields) + [T.StructField(c, T.LongType()) for c in target.partition_by
                                                   if c not in schema.fieldNames()])
        reader = reader.schema(full)
    df = reader.parquet(target.path)
    return df.drop(*target.partition_by) if target.partition_by else df

"""Data-quality reports: repeated rows and repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """Distinct full rows (NULLs equal) occurring two or more times, with their count."""
    columns = list(columns or df.columns)
    return (df.groupBy(*columns).agg(F.count("*").alias(name))
            .where(F.col(name) >= 2))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows: rows, and distinct_rows comparing every column.

    Two aggregates, both combined map-side: distinct full rows first, then per key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows"))
            .where(F.col("rows") >= 2))

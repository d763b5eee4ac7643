"""Null profiles and frequency tables: single-pass aggregates with map-side combine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, missing: Mapping[str, Column]) -> DataFrame:
    """One row per entry of ``missing``: column, null_count, row_count.

    ``missing`` maps an output name to a boolean column that is true when the value
    counts as missing. All counts come from one aggregate over ``df``.
    """
    names = list(missing)
    aggs = [F.count_if(cond).alias(f"n{i}") for i, cond in enumerate(missing.values())]
    totals = df.agg(F.count("*").alias("row_count"), *aggs)
    pairs = F.array(*[F.struct(F.lit(name).alias("column"), F.col(f"n{i}").alias("null_count"))
                      for i, name in enumerate(names)])
    return (totals.select(F.inline(pairs), "row_count")
            .select("column", F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint")))


def value_counts(df: DataFrame, value: Column, name: str, count_name: str = "count") -> DataFrame:
    """Frequency table of ``value``, NULL as its own group (unordered; sort when reading)."""
    return df.groupBy(value.alias(name)).agg(F.count("*").alias(count_name))

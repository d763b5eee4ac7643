"""Bounded-memory estimates per group: distinct counts, medians, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialize_observed


def approx_distinct(df: DataFrame, key: str, value: str, name: str, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch (Apache DataSketches) distinct count of non-null ``value`` per ``key``.

    A sketch starts as a short list and grows only with the group's cardinality
    up to 2^lg_config_k four-bit registers (8 KB at 14, relative error about
    0.8%), and sketches merge map-side. A group holding a large share of the rows
    costs one bounded sketch per task, and the many small groups stay small.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).cast("double").alias(name)))


def approx_median(df: DataFrame, key: str, value: str, name: str, accuracy: int = 1000) -> DataFrame:
    """Quantile-summary median of non-null ``value`` per ``key``; rank error <= n / accuracy."""
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.percentile_approx(value, 0.5, accuracy).alias(name)))


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "share") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    One pass over ``df``: per-key counts are a combined aggregate (one row per key),
    materialized once; the total is their sum, read from that small table.
    """
    counts, metrics = materialize_observed(df.groupBy(key).agg(F.count("*").alias("_n")), "key_counts",
                                           {"total": F.sum("_n")})
    total = metrics["total"] or 0
    if total == 0:
        return counts.where(F.lit(False)).select(F.col(key), F.lit(0.0).alias(name))
    return (counts.where(F.col("_n") >= F.lit(min_share * total))
            .select(key, (F.col("_n") / F.lit(float(total))).alias(name)))

"""Joining the two film sources and resolving their differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_suffixed(left: DataFrame, right: DataFrame, key: str, clashes: Sequence[str],
                  suffixes: tuple[str, str] = ("_wiki", "_kaggle"), null_safe: bool = True,
                  how: str = "inner") -> DataFrame:
    """Equi-join on ``key``; ``clashes`` columns get a suffix per side.

    With ``null_safe`` a NULL key matches a NULL key. Spark still plans this as an
    equi-join (hash or sort-merge, chosen at runtime by adaptive execution).
    """
    lsuf, rsuf = suffixes
    lcols = [F.col(c).alias(c + lsuf) if c in clashes else F.col(c) for c in left.columns if c != key]
    rcols = [F.col(c).alias(c + rsuf) if c in clashes else F.col(c) for c in right.columns if c != key]
    lhs = left.select(F.col(key).alias("_lkey"), *lcols)
    rhs = right.select(F.col(key).alias("_rkey"), *rcols)
    cond = lhs["_lkey"].eqNullSafe(rhs["_rkey"]) if null_safe else lhs["_lkey"] == rhs["_rkey"]
    joined = lhs.join(rhs, cond, how)
    return joined.select(F.coalesce("_lkey", "_rkey").alias(key), *[c for c in joined.columns
                                                                     if c not in ("_lkey", "_rkey")])


def join_unique_left(left: DataFrame, right: DataFrame, key: str, clashes: Sequence[str],
                     suffixes: tuple[str, str] = ("_wiki", "_kaggle")) -> DataFrame:
    """``join_suffixed`` (inner, NULL matching NULL) for a left side unique on ``key``.

    Non-null keys use a plain equi-join. A NULL key can be held by many right rows
    (one hot group), but by at most one left row, so that single row is broadcast
    to the right side's NULL rows and the hot group is never shuffled to one task.
    """
    keyed = join_suffixed(left.where(F.col(key).isNotNull()), right.where(F.col(key).isNotNull()),
                          key, clashes, suffixes, null_safe=False)
    lsuf, rsuf = suffixes
    lcols = [F.col(c).alias(c + lsuf) if c in clashes else F.col(c) for c in left.columns if c != key]
    rcols = [F.col(c).alias(c + rsuf) if c in clashes else F.col(c) for c in right.columns if c != key]
    left_null = left.where(F.col(key).isNull()).select(F.col(key).isNull().alias("_null_key"), *lcols)
    right_null = right.where(F.col(key).isNull()).select(F.col(key).isNull().alias("_null_key"), *rcols)
    unkeyed = (right_null.join(F.broadcast(left_null), "_null_key")
               .select(F.lit(None).cast(left.schema[key].dataType).alias(key),
                       *[c for c in keyed.columns if c != key]))
    return keyed.unionByName(unkeyed)


def dates_conflict(wiki_date: Column, catalog_date: Column, wiki_after: str,
                   catalog_before: str) -> Column:
    """Both strict bounds hold; a NULL date on either side never conflicts."""
    return F.coalesce((wiki_date > F.lit(wiki_after).cast("date"))
                      & (catalog_date < F.lit(catalog_before).cast("date")), F.lit(False))


def backfill_zero(primary: Column, fallback: Column) -> Column:
    """``fallback`` where ``primary`` is exactly 0; a NULL ``primary`` stays NULL."""
    return F.when(primary == 0, fallback).otherwise(primary)

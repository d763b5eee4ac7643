"""Rating counts per film and star level, long and wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialize


def level_label(level: float, prefix: str = "rating_") -> str:
    """Column name of a level: the value with at least one decimal, point as underscore."""
    text = repr(float(level))
    if "." not in text and "e" not in text and "inf" not in text and "nan" not in text:
        text += ".0"
    return prefix + text.replace(".", "_").replace("-", "m").replace("+", "")


def countable(ratings: DataFrame, key: str = "movieId", level: str = "rating") -> DataFrame:
    """Rows that count toward a level: both the film and the level are present."""
    return ratings.where(F.col(key).isNotNull() & F.col(level).isNotNull())


def discover_levels(ratings: DataFrame, level: str = "rating") -> list[float]:
    """Distinct non-null levels, ascending (one small aggregate).

    Each becomes a column of the wide table; values without fixed levels are better
    served by the long form, ``level_counts``.
    """
    return sorted(r[0] for r in ratings.where(F.col(level).isNotNull()).select(level).distinct().collect())


def level_counts(ratings: DataFrame, key: str = "movieId", level: str = "rating",
                 counted: str = "userId", name: str = "ratings") -> DataFrame:
    """Long form: one row per (key, level) that occurs, counting non-null ``counted``."""
    return (countable(ratings, key, level).groupBy(key, level)
            .agg(F.count(counted).alias(name)))


def counts_by_level(ratings: DataFrame, key: str = "movieId", level: str = "rating",
                    counted: str = "userId", name: str = "_n") -> DataFrame:
    """Long counts over every row with a level, rows without a key kept as one NULL-key group.

    The NULL-key group only serves level discovery (levels come from the whole
    table); ``spread_levels`` leaves it out.
    """
    return (ratings.where(F.col(level).isNotNull()).groupBy(key, level)
            .agg(F.count(counted).alias(name)))


def spread_levels(counts: DataFrame, levels: Sequence[float], key: str = "movieId", level: str = "rating",
                  name: str = "ratings", prefix: str = "rating_") -> DataFrame:
    """Wide form of long counts (one row per key and level): one column per level.

    A key has at most one row per level, so this aggregate reads a table the size
    of keys × levels; a cell is NULL where the key has no row at that level. Rows
    without a key are left out.
    """
    keyed = counts.where(F.col(key).isNotNull())
    if not levels:
        return keyed.select(key).distinct()
    cells = [F.max(F.when(F.col(level) == F.lit(float(lv)), F.col(name))).alias(level_label(lv, prefix))
             for lv in levels]
    return keyed.groupBy(key).agg(*cells)


def histogram(ratings: DataFrame, levels: Sequence[float] | None = None, key: str = "movieId",
              level: str = "rating", counted: str = "userId", prefix: str = "rating_") -> DataFrame:
    """Wide form: one row per key, one column per level.

    A cell is the number of rows at that level with non-null ``counted``: NULL when
    the key has no row at the level, 0 when all such rows lack ``counted``. The
    ratings are aggregated once to long counts per (key, level), combined
    map-side, so a key holding a large share of the rows becomes one partial row
    per level and task. Without explicit levels the long counts are materialized
    and the levels read from them, so the ratings are scanned only once.
    """
    counts = counts_by_level(ratings, key, level, counted)
    if levels is None:
        counts = materialize(counts, "level_counts")
        levels = discover_levels(counts, level)
    return spread_levels(counts, levels, key, level, "_n", prefix)


def level_columns(df: DataFrame, prefix: str = "rating_") -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]

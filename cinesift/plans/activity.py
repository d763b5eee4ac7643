"""Ratings in time: sessions of users, sudden bursts for films, and what was known before each rating.

One film or user may hold a third of all ratings. The ratings of such a one are first added up per
day or week, combined map-side, so that no task orders them all. Those of others are few, and are
ordered as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.session import materialize

DAY = 86_400
WEEK = 7 * DAY
# 1970-01-01 was a Thursday; weeks start on the Monday before.
FIRST_MONDAY = -3 * DAY
# Share of all ratings from which a film or user is spread over tasks.
FREQUENT = 0.01


def start_of_day(timestamp: str | Column = "timestamp") -> Column:
    """The epoch second at which the UTC day of ``timestamp`` begins."""
    seconds = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return seconds - F.pmod(seconds, F.lit(DAY))


def frequent_keys(rows: DataFrame, key: str) -> list[int]:
    """The keys that hold more than about ``FREQUENT`` of all rows, from a sketch of bounded size."""
    found = rows.agg(F.expr(f"approx_top_k({key}, {int(2 / FREQUENT)}, 4096)").alias("top"), F.count("*").alias("rows")).first()
    return [k["item"] for k in found["top"] or [] if k["count"] > FREQUENT * found["rows"]]


# ---- sessions -----------------------------------------------------------------------------

def rating_sessions(ratings: DataFrame) -> DataFrame:
    """Each user's ratings grouped into sessions, in which no pause is longer than a day.

    Ratings are moved once, to their user, and ordered there. Users with very many are left to
    ``_sessions_by_day``, which spreads them.
    """
    known = ratings.where("userId IS NOT NULL")
    busy = frequent_keys(known, "userId")
    order = Window.partitionBy("userId").orderBy("timestamp")
    pause = F.col("timestamp") - F.lag("timestamp").over(order)
    opened = (known.where(~F.col("userId").isin(busy)).select("userId", "movieId", "rating", "timestamp")
              .withColumn("opened", F.when(pause.isNull() | (pause > DAY), F.col("timestamp"))))
    per_film = (opened.withColumn("started", F.last("opened", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("userId", "started", "movieId")
                .agg(F.max("timestamp").alias("last"), F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars")))
    sessions = _add_films(per_film)
    return sessions.union(_sessions_by_day(known.where(F.col("userId").isin(busy)))) if busy else sessions


def _add_films(per_film: DataFrame) -> DataFrame:
    """Sessions from their sums per film."""
    return per_film.groupBy("userId", "started").agg(
        F.max("last").alias("ended"), F.sum("n").alias("ratings"), F.count("*").alias("films"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"))


def _sessions_by_day(ratings: DataFrame) -> DataFrame:
    """Sessions of users of whom no task should order all ratings.

    Two ratings of one UTC day are always less than a day apart, so a user's day lies in one
    session as a whole, and sessions are found between days.
    """
    films = (ratings.groupBy("userId", start_of_day().alias("day"), "movieId")
             .agg(F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"),
                  F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    days = films.groupBy("userId", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("userId").orderBy("day")
    pause = F.col("first") - F.lag("last").over(order)
    opened = days.withColumn("opened", F.when(pause.isNull() | (pause > DAY), F.col("first")))
    sessions = opened.select("userId", "day", F.last("opened", ignorenulls=True).over(order).alias("started"))
    per_film = (films.join(sessions, ["userId", "day"]).groupBy("userId", "started", "movieId")
                .agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("rated").alias("rated"), F.sum("stars").alias("stars")))
    return _add_films(per_film)


# ---- what was known before ------------------------------------------------------------------

def _with_record_before(rows: DataFrame, ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``<name>_count`` and ``<name>_mean`` over the key's rated rows with smaller timestamps.

    The rows of a key are ordered together. For keys with very many, only those of one day are, and
    the days before are added up apart. ``rows`` are the ``ratings``, with further columns.
    """
    busy = frequent_keys(ratings, key)
    days = (ratings.where(F.col(key).isin(busy)).groupBy(F.col(key).alias("_key"), start_of_day().alias("_start"))
            .agg(F.count("rating").alias("n"), F.sum("rating").alias("stars")))
    before = Window.partitionBy("_key").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # stored, so that the planner knows how few they are
    earlier = materialize(days.select("_key", "_start", F.sum("n").over(before).alias("_n"), F.sum("stars").over(before).alias("_stars")), "days_before")
    known = F.col(key).isNotNull()
    together = Window.partitionBy(key, "_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    counted = (rows.withColumn("_day", F.when(~known | F.col(key).isin(busy), start_of_day()))
               .withColumns({"_n_here": F.count("rating").over(together), "_stars_here": F.sum("rating").over(together)}))
    joined = counted.join(earlier, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_start")), "left") if busy else (
        counted.withColumns({"_n": F.lit(0), "_stars": F.lit(0.0)}))
    count = F.coalesce("_n", F.lit(0)) + F.col("_n_here")
    stars = F.coalesce("_stars", F.lit(0.0)) + F.coalesce("_stars_here", F.lit(0.0))
    return joined.select(*rows.columns, F.when(known, count).alias(f"{name}_count"),
                         F.when(known, F.try_divide(stars, count)).alias(f"{name}_mean"))


def film_standing_at_rating(ratings: DataFrame) -> DataFrame:
    """Every rating with the number and mean of earlier ratings of its film and of its user."""
    return _with_record_before(_with_record_before(ratings, ratings, "movieId", "film"), ratings, "userId", "user")


# ---- bursts -------------------------------------------------------------------------------

NORM_WEEKS = 8
LEAST_RATINGS = 5
BURSTS = T.ArrayType(T.StructType([
    T.StructField("first_week", T.LongType()), T.StructField("last_week", T.LongType()), T.StructField("ratings", T.LongType()),
    T.StructField("peak_ratings", T.LongType()), T.StructField("norm", T.DoubleType())]))


def find_bursts(weeks: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """(first week, last week, ratings, peak, norm) of each burst, from the weeks that have ratings.

    A week's norm is the mean of the eight weeks before it. A burst starts with at least five
    ratings and more than three times the norm, and lasts while counts stay above that.
    """
    order = np.argsort(weeks)
    weeks, counts = weeks[order], counts[order]
    sums = np.concatenate(([0], np.cumsum(counts)))
    before = sums[:-1] - sums[np.searchsorted(weeks, weeks - NORM_WEEKS)]
    starts = (weeks >= weeks[0] + NORM_WEEKS) & (counts >= LEAST_RATINGS) & (NORM_WEEKS * counts > 3 * before)
    found, i = [], 0
    for start in np.flatnonzero(starts):
        if start < i:
            continue
        i = start + 1
        while i < len(weeks) and weeks[i] == weeks[i - 1] + 1 and NORM_WEEKS * counts[i] > 3 * before[start]:
            i += 1
        found.append((int(weeks[start]), int(weeks[i - 1]), int(counts[start:i].sum()), int(counts[start:i].max()),
                      float(before[start] / NORM_WEEKS)))
    return found


@F.pandas_udf(BURSTS)
def _bursts(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for films in series:
        yield films.map(lambda weeks: find_bursts(np.array([w["week"] for w in weeks]), np.array([w["n"] for w in weeks])))


def film_rating_bursts(ratings: DataFrame) -> DataFrame:
    """Stretches of weeks in which a film suddenly drew far more ratings than before.

    A film's list has one entry per week with ratings, so its length is bounded by the history.
    """
    week = F.floor((F.col("timestamp") - FIRST_MONDAY - F.pmod(F.col("timestamp") - FIRST_MONDAY, F.lit(WEEK))) / WEEK)
    weekly = ratings.where("rating IS NOT NULL").groupBy("movieId", week.alias("week")).agg(F.count("*").alias("n"))
    films = weekly.groupBy("movieId").agg(F.collect_list(F.struct("week", "n")).alias("weeks"))

    def monday(place: str) -> Column:
        return F.date_from_unix_date((F.col(place) * 7 + FIRST_MONDAY // DAY).cast("int")).alias(place)
    return films.select("movieId", F.inline(_bursts("weeks"))).select(
        "movieId", monday("first_week"), monday("last_week"), "ratings", "peak_ratings", "norm")


# ---- reference SQL (DuckDB), over the raw film_ratings table ----------------------------------

RATING_SESSIONS_SQL = """
WITH steps AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY userId ORDER BY "timestamp") <= 86400 THEN 0 ELSE 1 END AS opens
  FROM film_ratings WHERE userId IS NOT NULL),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY userId ORDER BY "timestamp") AS session FROM steps)
SELECT userId, min("timestamp") AS started, max("timestamp") AS ended, count(*) AS ratings, count(DISTINCT movieId) AS films,
       avg(rating) AS mean_rating
FROM numbered GROUP BY userId, session
"""

_EARLIER = 'ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING'
FILM_STANDING_AT_RATING_SQL = f"""
SELECT userId, movieId, rating, "timestamp", count(rating) OVER film AS film_count, avg(rating) OVER film AS film_mean,
       CASE WHEN userId IS NOT NULL THEN count(rating) OVER rater END AS user_count,
       CASE WHEN userId IS NOT NULL THEN avg(rating) OVER rater END AS user_mean
FROM film_ratings
WINDOW film AS (PARTITION BY movieId {_EARLIER}), rater AS (PARTITION BY userId {_EARLIER})
"""

REFERENCE_SQL = {"rating_sessions": RATING_SESSIONS_SQL, "film_standing_at_rating": FILM_STANDING_AT_RATING_SQL}

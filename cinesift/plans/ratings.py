"""Rating events: histograms, per-film statistics and rating-side reports.

Every job here is one scan of the ratings with column pruning, and aggregates
that combine map-side before their single shuffle, so the output size follows
the number of films (or months), not the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.casts import epoch_to_timestamp_ntz
from cinesift.operators import reshape, sketches
from cinesift.operators.quality import repeated_rows

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def rating_histogram(ratings: DataFrame, levels: Sequence[float] | None = None) -> DataFrame:
    return reshape.histogram(ratings, levels)


def rating_level_counts(ratings: DataFrame) -> DataFrame:
    return reshape.level_counts(ratings)


def typed_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select("userId", "movieId", "rating",
                          epoch_to_timestamp_ntz(F.col("timestamp")).alias("rated_at"))


def rating_month(ts_seconds) -> F.Column:
    """First day of the UTC calendar month holding an epoch-seconds timestamp."""
    return F.trunc(epoch_to_timestamp_ntz(ts_seconds).cast("date"), "month")


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy(rating_month(F.col("timestamp")).alias("month"), "rating")
            .agg(F.count("*").alias("ratings")))


def monthly_film_charts(ratings: DataFrame) -> DataFrame:
    """Every month's films ranked by ratings received, with last month's rank and the total so far.

    The windows run over counts per month and film, never over single ratings.
    """
    counts = (ratings.where(F.col("rating").isNotNull())
              .groupBy(rating_month(F.col("timestamp")).alias("month"), "movieId").agg(F.count("*").alias("ratings")))
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("ratings"))).cast("bigint"))
    so_far = Window.partitionBy("movieId").orderBy("month")
    just_before = F.lag("month").over(so_far) == F.add_months("month", -1)
    return ranked.select("month", "movieId", "ratings", "rank",
                         F.when(just_before, F.lag("rank").over(so_far)).alias("previous_rank"),
                         F.sum("ratings").over(so_far).alias("total_ratings"))


def film_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film over its non-null ratings: count, distinct raters, mean, first and last time."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movieId")
            .agg(F.count("*").alias("ratings"), F.count_distinct("userId").alias("raters"),
                 F.avg("rating").alias("mean_rating"), F.min("timestamp").alias("first_rated"),
                 F.max("timestamp").alias("last_rated")))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user over their non-null ratings: count, distinct films, mean, first and last time.

    The distinct count aggregates on (userId, movieId) first, so the heaviest
    rater is spread over many tasks instead of landing in one.
    """
    return (ratings.where(F.col("userId").isNotNull() & F.col("rating").isNotNull()).groupBy("userId")
            .agg(F.count("*").alias("ratings"), F.count_distinct("movieId").alias("films"),
                 F.avg("rating").alias("mean_rating"), F.min("timestamp").alias("first_rated"),
                 F.max("timestamp").alias("last_rated")))


def most_rated_films(ratings: DataFrame, top: int = 20) -> DataFrame:
    """Top films by non-null rating count, ties by id; ``top`` is the report's length."""
    counts = (ratings.where(F.col("rating").isNotNull()).groupBy("movieId")
              .agg(F.count("*").alias("ratings")))
    leaders = counts.orderBy(F.col("ratings").desc(), F.col("movieId").asc()).limit(top)
    order = Window.orderBy(F.col("ratings").desc(), F.col("movieId").asc())
    return leaders.select(F.row_number().over(order).cast("bigint").alias("rank"), "movieId", "ratings")


def orphan_ratings(ratings: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Rated film ids that no catalog row carries, with their row counts.

    Ratings are counted per film first (combined map-side), and the catalog ids
    are matched against that per-film table: a left join keeping unmatched rows,
    which, unlike an anti-join, is not moved below the aggregation.
    """
    per_film = ratings.groupBy("movieId").agg(F.count("*").alias("ratings"))
    ids = catalog_ids.select(F.col("id").alias("_catalog_id"))
    return (per_film.join(ids, per_film["movieId"] == ids["_catalog_id"], "left")
            .where(F.col("_catalog_id").isNull()).select("movieId", "ratings"))


def repeated_rating_rows(ratings: DataFrame) -> DataFrame:
    return repeated_rows(ratings.select(*RATING_COLUMNS))


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    return sketches.approx_distinct(ratings, "movieId", "userId", "raters_estimate", lg_config_k)


def approx_median_rating(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    return sketches.approx_median(ratings, "movieId", "rating", "median_rating", accuracy)


def approx_heavy_hitter_films(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitters(ratings, "movieId", min_share, "share_estimate")


# ---- reference SQL (DuckDB), over the raw film_ratings table ----------------------------------

RATING_LEVEL_COUNTS_SQL = """
SELECT movieId, rating, count(userId) AS ratings
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
"""

# Wide counts for the star levels 0.5 to 5.0 in half steps.
RATING_HISTOGRAM_SQL = """
SELECT movieId,
""" + ",\n".join(
    f"  CASE WHEN count_if(rating = {x / 2}) > 0 THEN count(userId) FILTER (WHERE rating = {x / 2}) END "
    f"AS rating_{x // 2}_{5 * (x % 2)}" for x in range(1, 11)) + """
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
"""

TYPED_RATINGS_SQL = """
SELECT userId, movieId, rating, make_timestamp("timestamp" * 1000000) AS rated_at
FROM film_ratings
"""

FILM_RATING_STATS_SQL = """
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS raters, avg(rating) AS mean_rating,
       min("timestamp") AS first_rated, max("timestamp") AS last_rated
FROM film_ratings
WHERE rating IS NOT NULL
GROUP BY movieId
"""

USER_RATING_STATS_SQL = """
SELECT userId, count(*) AS ratings, count(DISTINCT movieId) AS films, avg(rating) AS mean_rating,
       min("timestamp") AS first_rated, max("timestamp") AS last_rated
FROM film_ratings
WHERE userId IS NOT NULL AND rating IS NOT NULL
GROUP BY userId
"""

MOST_RATED_FILMS_SQL = """
SELECT row_number() OVER (ORDER BY ratings DESC, movieId) AS rank, movieId, ratings
FROM (SELECT movieId, count(*) AS ratings FROM film_ratings WHERE rating IS NOT NULL GROUP BY movieId)
ORDER BY ratings DESC, movieId
LIMIT 20
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month, rating,
       count(*) AS ratings
FROM film_ratings
WHERE rating IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_FILM_CHARTS_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month, movieId,
         count(*) AS ratings
  FROM film_ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY ratings DESC) AS rank FROM counts)
SELECT r.month, r.movieId, r.ratings, r.rank, p.rank AS previous_rank,
       CAST(sum(r.ratings) OVER (PARTITION BY r.movieId ORDER BY r.month) AS BIGINT) AS total_ratings
FROM ranked r LEFT JOIN ranked p ON p.movieId = r.movieId AND p.month = r.month - INTERVAL 1 MONTH
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS ratings
FROM film_ratings
WHERE movieId NOT IN (
  SELECT TRY_CAST(trim(id) AS BIGINT) FROM film_catalog
  WHERE regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(id) AS BIGINT) IS NOT NULL)
GROUP BY movieId
"""

REPEATED_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, "timestamp", count(*) AS copies
FROM film_ratings
GROUP BY ALL
HAVING count(*) >= 2
"""

HEAVY_HITTER_FILMS_SQL = """
SELECT movieId, count(*) / (SELECT count(*) FROM film_ratings) AS share_estimate
FROM film_ratings
GROUP BY movieId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM film_ratings)
"""

RAW_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM film_ratings
"""

REFERENCE_SQL = {
    "rating_level_counts": RATING_LEVEL_COUNTS_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "typed_ratings": TYPED_RATINGS_SQL,
    "film_rating_stats": FILM_RATING_STATS_SQL,
    "most_rated_films": MOST_RATED_FILMS_SQL,
    "user_rating_stats": USER_RATING_STATS_SQL,
    "monthly_film_charts": MONTHLY_FILM_CHARTS_SQL,
    "monthly_rating_counts": MONTHLY_RATING_COUNTS_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "repeated_rating_rows": REPEATED_RATING_ROWS_SQL,
    "approx_heavy_hitter_films": HEAVY_HITTER_FILMS_SQL,
}

"""Later ratings files: checking their text fields, and what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions import casts as X

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Field -> (its type, the text it may have, whether it may be missing).
FIELDS = {
    "userId": ("BIGINT", WHOLE_NUMBER, True),
    "movieId": ("BIGINT", WHOLE_NUMBER, False),
    "rating": ("DOUBLE", DECIMAL_NUMBER, True),
    "timestamp": ("BIGINT", WHOLE_NUMBER, False),
}
# Half stars exist since 2003-02-18 00:00:00 UTC.
HALF_STARS_SINCE = 1_045_526_400


def _checked(delivery: DataFrame) -> DataFrame:
    """The lines with ``_text_<field>`` (trimmed, missing-value tokens as NULL), ``_value_<field>`` and ``_bad_<field>``."""
    texts = delivery.selectExpr(
        "line_no", *(f"`{c}`" for c in FIELDS), *(f"{X.null_tokens_sql(f'trim(`{c}`)')} AS _text_{c}" for c in FIELDS))
    values = texts.selectExpr("*", *(
        f"CASE WHEN _text_{c} RLIKE r'{pattern}' THEN try_cast(_text_{c} AS {kind}) END AS _value_{c}"
        for c, (kind, pattern, _) in FIELDS.items()))
    return values.selectExpr("*", *(
        f"(_value_{c} IS NULL{f' AND _text_{c} IS NOT NULL' if optional else ''}) AS _bad_{c}"
        for c, (_, _, optional) in FIELDS.items()))


def rejected_rating_values(delivery: DataFrame) -> DataFrame:
    """One row per line and field that does not convert: line_no, column, raw_value (the field unchanged)."""
    fields = ", ".join(f"named_struct('column', '{c}', 'raw_value', `{c}`, 'bad', _bad_{c})" for c in FIELDS)
    return (_checked(delivery).selectExpr("line_no", f"inline(array({fields}))").where("bad")
            .select("line_no", "column", "raw_value"))


def typed_delivery(delivery: DataFrame) -> DataFrame:
    """The lines whose fields all convert, as numbers."""
    good = " AND ".join(f"NOT _bad_{c}" for c in FIELDS)
    return _checked(delivery).where(good).selectExpr("line_no", *(f"_value_{c} AS `{c}`" for c in FIELDS))


def half_star_anomalies(ratings: DataFrame, delivery: DataFrame) -> DataFrame:
    """Ratings with half stars from before half stars existed, of both inputs."""
    loaded = ratings.select(F.lit("loaded").alias("source"), F.lit(None).cast("bigint").alias("line_no"), *FIELDS)
    delivered = typed_delivery(delivery).select(F.lit("delivery").alias("source"), "line_no", *FIELDS)
    return loaded.unionByName(delivered).where((F.abs(F.col("rating") % 1) == 0.5)
                                               & (F.col("timestamp") < HALF_STARS_SINCE))


# ---- reference SQL (DuckDB), over the raw ratings_delivery and film_ratings tables -------------

_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', '#N/A')"
_WHOLE = "'[+-]?[0-9]+'"
_DECIMAL = "'[+-]?[0-9]+([.][0-9]+)?'"

_TEXTS_CTE = "texts AS (SELECT line_no, " + ", ".join(
    f"\"{c}\" AS raw_{c}, CASE WHEN trim(\"{c}\", ' ') NOT IN {_NULL_TOKENS} THEN trim(\"{c}\", ' ') END AS {c}_text"
    for c in ("userId", "movieId", "rating", "timestamp")) + " FROM ratings_delivery)"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}_text, {_WHOLE}) THEN TRY_CAST({c}_text AS BIGINT) END"


_FIELDS_CTE = f"""
fields AS (
  SELECT line_no, 'userId' AS "column", raw_userId AS raw_value,
         userId_text IS NOT NULL AND ({_whole('userId')}) IS NULL AS bad FROM texts
  UNION ALL SELECT line_no, 'movieId', raw_movieId, ({_whole('movieId')}) IS NULL FROM texts
  UNION ALL SELECT line_no, 'rating', raw_rating,
         rating_text IS NOT NULL AND NOT regexp_full_match(rating_text, {_DECIMAL}) FROM texts
  UNION ALL SELECT line_no, 'timestamp', raw_timestamp, ({_whole('timestamp')}) IS NULL FROM texts)"""

REJECTED_RATING_VALUES_SQL = f"""
WITH {_TEXTS_CTE}, {_FIELDS_CTE}
SELECT line_no, "column", raw_value FROM fields WHERE bad
"""

_ACCEPTED_CTE = f"""
accepted AS (
  SELECT line_no, {_whole('userId')} AS userId, {_whole('movieId')} AS movieId,
         CAST(rating_text AS DOUBLE) AS rating, {_whole('timestamp')} AS "timestamp"
  FROM texts WHERE line_no NOT IN (SELECT line_no FROM fields WHERE bad))"""

HALF_STAR_ANOMALIES_SQL = f"""
WITH {_TEXTS_CTE}, {_FIELDS_CTE}, {_ACCEPTED_CTE},
both_inputs AS (
  SELECT 'loaded' AS source, NULL AS line_no, userId, movieId, rating, "timestamp" FROM film_ratings
  UNION ALL SELECT 'delivery', * FROM accepted)
SELECT * FROM both_inputs
WHERE rating - floor(rating) = 0.5 AND make_timestamp("timestamp" * 1000000) < TIMESTAMP '2003-02-18 00:00:00'
"""

MERGE_RATINGS_DELIVERY_SQL = f"""
WITH {_TEXTS_CTE}, {_FIELDS_CTE}, {_ACCEPTED_CTE},
added AS (
  SELECT userId, movieId, rating, "timestamp" FROM accepted
  EXCEPT SELECT userId, movieId, rating, "timestamp" FROM film_ratings)
SELECT min(a.line_no) AS line_no, a.userId, a.movieId, a.rating, a."timestamp"
FROM accepted a JOIN added n ON a.userId IS NOT DISTINCT FROM n.userId AND a.movieId = n.movieId
  AND a.rating IS NOT DISTINCT FROM n.rating AND a."timestamp" = n."timestamp"
GROUP BY ALL
"""

REFERENCE_SQL = {
    "rejected_rating_values": REJECTED_RATING_VALUES_SQL,
    "rating_half_star_anomalies": HALF_STAR_ANOMALIES_SQL,
    "merge_ratings_delivery": MERGE_RATINGS_DELIVERY_SQL,
}

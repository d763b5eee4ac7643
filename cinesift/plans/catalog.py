"""The catalog export: typing, validation and catalog-side reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions import casts as X
from cinesift.operators.profile import null_profile
from cinesift.operators.quality import repeated_keys
from cinesift.session import materialize_observed, scratch_path

CLEAN_CATALOG_COLUMNS = (
    "id", "imdb_id", "title", "original_title", "original_language", "tagline",
    "belongs_to_collection", "genres", "overview", "homepage", "poster_path",
    "production_companies", "production_countries", "spoken_languages", "status", "budget",
    "popularity", "release_date", "revenue", "runtime", "video", "vote_average", "vote_count",
)
# Rejected rows quoted in a validation error; the full list is in catalog_rejects.
SHOWN_IN_ERROR = 20  # rows in an error's text; the table that it names has all of them


class CatalogValidationError(ValueError):
    """Kept catalog rows hold values that the strict conversions reject.

    ``path`` is a Parquet table of all of them, with the columns of ``rejects_of``.
    """

    def __init__(self, total: int, path: str, rows: list):
        self.total = total
        self.path = path
        listed = "; ".join(f"id={r['row_ref']!r} {r['column']}={r['raw_value']!r}" for r in rows)
        super().__init__(f"{total} catalog values fail strict conversion, all in {path}, such as {listed}")


def _nulled_sql(c: str) -> str:
    return X.null_tokens_sql(f"`{c}`")


def with_null_tokens(catalog: DataFrame) -> DataFrame:
    """Every column with the missing-value tokens turned into NULL."""
    return catalog.selectExpr(*[f"{_nulled_sql(c)} AS `{c}`" for c in catalog.columns])


def kept_rows(catalog: DataFrame) -> DataFrame:
    """Rows whose adult flag is exactly 'False' (after null tokens)."""
    return with_null_tokens(catalog).where("adult = 'False'")


# Strict rules: column -> SQL condition (over null-token-cleaned text) that rejects the value.
STRICT_REJECTS = {
    "budget": f"budget IS NULL OR {X.to_long_strict_sql('budget')} IS NULL",
    "id": f"{X.to_long_strict_sql('id')} IS NULL",
    "popularity": f"popularity IS NOT NULL AND {X.to_double_lenient_sql('popularity')} IS NULL",
    "release_date": f"release_date IS NOT NULL AND {X.to_iso_date_sql('release_date')} IS NULL",
}
TYPED = {
    "id": X.to_long_strict_sql("id"),
    "budget": X.to_long_strict_sql("budget"),
    "popularity": X.to_double_lenient_sql("popularity"),
    "release_date": X.to_iso_date_sql("release_date"),
    "revenue": X.to_double_lenient_sql("revenue"),
    "runtime": X.to_double_lenient_sql("runtime"),
    "vote_average": X.to_double_lenient_sql("vote_average"),
    "vote_count": X.to_whole_long_sql("vote_count"),
    "video": "video <=> 'True'",
}


def checked_catalog(catalog: DataFrame) -> DataFrame:
    """Kept rows with typed columns, the raw id and one ``_bad_<column>`` flag per strict rule."""
    raw = catalog.selectExpr("*", *[f"`{c}` AS `_raw_{c}`" for c in STRICT_REJECTS])
    kept = raw.selectExpr(*[f"{_nulled_sql(c)} AS `{c}`" for c in catalog.columns],
                          *[f"`_raw_{c}`" for c in STRICT_REJECTS]).where("adult = 'False'")
    return kept.selectExpr(
        *[f"{TYPED[c]} AS `{c}`" if c in TYPED else f"`{c}`" for c in CLEAN_CATALOG_COLUMNS],
        *[f"`_raw_{c}`" for c in STRICT_REJECTS],
        *[f"coalesce({cond}, true) AS `_bad_{c}`" for c, cond in STRICT_REJECTS.items()])


def rejects_of(checked: DataFrame) -> DataFrame:
    """(source, row_ref, column, raw_value) for every flagged value of ``checked_catalog``."""
    checks = "array(" + ", ".join(
        f"named_struct('column', '{c}', 'raw_value', `_raw_{c}`, 'bad', `_bad_{c}`)" for c in STRICT_REJECTS) + ")"
    return (checked.selectExpr("`_raw_id` AS row_ref", f"inline({checks})").where("bad")
            .selectExpr("'film_catalog' AS source", "row_ref", "column", "raw_value"))


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Strict-conversion failures among kept rows: (source, row_ref, column, raw_value)."""
    return rejects_of(checked_catalog(catalog))


def bad_value_metric():
    """Aggregate counting the strict-rule failures of ``checked_catalog`` rows."""
    return sum((F.count_if(F.col(f"_bad_{c}")) for c in STRICT_REJECTS), F.lit(0))


def validate_checked(checked: DataFrame, bad_values: int | None = None) -> None:
    """Raise ``CatalogValidationError`` when a kept row fails a strict conversion.

    ``bad_values``, when already measured, skips the check for a clean catalog.
    """
    if bad_values == 0:
        return
    path = scratch_path(checked.sparkSession, "rejected-catalog-values")
    rejects_of(checked).write.parquet(path)
    rejects = checked.sparkSession.read.parquet(path)
    total = rejects.count()
    if total:
        raise CatalogValidationError(total, path, rejects.limit(SHOWN_IN_ERROR).collect())


def validate_catalog(catalog: DataFrame) -> None:
    validate_checked(checked_catalog(catalog))


def typed_catalog(catalog: DataFrame) -> DataFrame:
    """Kept rows converted to their types; values failing strict rules become NULL."""
    return checked_catalog(catalog).select(*CLEAN_CATALOG_COLUMNS)


def clean_catalog(catalog: DataFrame, strict: bool = True) -> DataFrame:
    """Typed non-adult catalog rows; with ``strict`` the bad rows stop the job first.

    The typed rows and their rule flags are computed and stored once; validation and the result both read that table.
    """
    if not strict:
        return typed_catalog(catalog)
    checked, metrics = materialize_observed(checked_catalog(catalog), "catalog", {"bad": bad_value_metric()})
    validate_checked(checked, metrics["bad"])
    return checked.select(*CLEAN_CATALOG_COLUMNS)


def catalog_null_profile(catalog: DataFrame) -> DataFrame:
    return null_profile(catalog, {c: F.expr(f"{_nulled_sql(c)} IS NULL") for c in catalog.columns})


def catalog_repeated_ids(catalog: DataFrame) -> DataFrame:
    return repeated_keys(catalog, "id")


def excluded_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Rows left out for their adult flag, with the reason."""
    flag = _nulled_sql("adult")
    return (catalog.where(f"NOT ({flag} <=> 'False')")
            .selectExpr("id", "adult", f"CASE WHEN {flag} = 'True' THEN 'adult' WHEN {flag} IS NULL THEN 'missing'"
                                       " ELSE 'malformed' END AS reason"))


# Column that a value belongs to -> the column it slid into when the row's overview broke.
SHIFTED_COLUMNS = {
    "overview_rest": "adult",
    "popularity": "belongs_to_collection",
    "poster_path": "budget",
    "production_companies": "genres",
    "production_countries": "homepage",
    "release_date": "id",
    "revenue": "imdb_id",
    "runtime": "original_language",
    "spoken_languages": "original_title",
    "status": "overview",
    "tagline": "popularity",
    "title": "poster_path",
    "video": "production_companies",
    "vote_average": "production_countries",
    "vote_count": "release_date",
}


def catalog_shifted_rows(catalog: DataFrame) -> DataFrame:
    """Rows shifted by a broken overview (a date as id, a path as budget), values back under their names.

    ``overview_rest`` is what followed the break; the values before it, the film id among them, are lost.
    """
    budget = _nulled_sql("budget")
    shifted = catalog.where(f"{X.to_iso_date_sql('id')} IS NOT NULL AND ({budget} IS NULL OR startswith(budget, '/'))")
    return shifted.selectExpr(*(f"`{found}` AS `{name}`" for name, found in SHIFTED_COLUMNS.items()))


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Distinct catalog ids read as integers (text that is not an integer is skipped)."""
    return catalog.selectExpr(f"{X.to_long_strict_sql('id')} AS id").where("id IS NOT NULL").distinct()


# ---- reference SQL (DuckDB), over the raw film_catalog table ---------------------------------

_NULL_TOKENS_SQL = ", ".join("'" + t + "'" for t in ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "#N/A"))


def _nulled(c: str) -> str:
    return f"CASE WHEN \"{c}\" IN ({_NULL_TOKENS_SQL}) THEN NULL ELSE \"{c}\" END"


_CATALOG_COLUMN_NAMES = (
    "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)

CATALOG_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE ({_nulled(c)}) IS NULL) AS null_count, "
    f"count(*) AS row_count FROM film_catalog" for c in _CATALOG_COLUMN_NAMES)

CATALOG_REPEATED_IDS_SQL = """
SELECT id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM film_catalog GROUP BY ALL)
GROUP BY id
HAVING sum(n) >= 2
"""

EXCLUDED_CATALOG_ROWS_SQL = f"""
SELECT id, adult,
       CASE WHEN ({_nulled('adult')}) = 'True' THEN 'adult'
            WHEN ({_nulled('adult')}) IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM film_catalog
WHERE ({_nulled('adult')}) IS DISTINCT FROM 'False'
"""

CATALOG_SHIFTED_ROWS_SQL = f"""
SELECT adult AS overview_rest, belongs_to_collection AS popularity, budget AS poster_path,
       genres AS production_companies, homepage AS production_countries, id AS release_date,
       imdb_id AS revenue, original_language AS runtime, original_title AS spoken_languages,
       overview AS status, popularity AS tagline, poster_path AS title, production_companies AS video,
       production_countries AS vote_average, release_date AS vote_count
FROM film_catalog
WHERE regexp_full_match(id, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(id AS DATE) IS NOT NULL
  AND (({_nulled('budget')}) IS NULL OR budget LIKE '/%')
"""

_NUMERIC = "'\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\\s*'"

CLEAN_CATALOG_SQL = f"""
WITH kept AS (
  SELECT {", ".join(_nulled(c) + ' AS "' + c + '"' for c in _CATALOG_COLUMN_NAMES)}
  FROM film_catalog)
SELECT TRY_CAST(trim(id) AS BIGINT) AS id, imdb_id, title, original_title, original_language, tagline,
       belongs_to_collection, genres, overview, homepage, poster_path, production_companies,
       production_countries, spoken_languages, status, TRY_CAST(trim(budget) AS BIGINT) AS budget,
       CASE WHEN regexp_full_match(popularity, {_NUMERIC}) THEN CAST(trim(popularity) AS DOUBLE) END AS popularity,
       CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date,
       CASE WHEN regexp_full_match(revenue, {_NUMERIC}) THEN CAST(trim(revenue) AS DOUBLE) END AS revenue,
       CASE WHEN regexp_full_match(runtime, {_NUMERIC}) THEN CAST(trim(runtime) AS DOUBLE) END AS runtime,
       video IS NOT DISTINCT FROM 'True' AS video,
       CASE WHEN regexp_full_match(vote_average, {_NUMERIC}) THEN CAST(trim(vote_average) AS DOUBLE) END
         AS vote_average,
       CASE WHEN regexp_full_match(vote_count, '\\s*[+-]?[0-9]+(\\.0)?\\s*')
            THEN CAST(regexp_replace(trim(vote_count), '\\.0$', '') AS BIGINT) END AS vote_count
FROM kept
WHERE adult = 'False'
"""

# Rating histogram for the star levels 0.5 to 5.0, attached to every kept catalog row.
RATED_NON_ADULT_FILMS_SQL = f"""
WITH kept AS (
  SELECT TRY_CAST(trim(id) AS BIGINT) AS kaggle_id FROM film_catalog WHERE ({_nulled('adult')}) = 'False'),
hist AS (
  SELECT movieId, """ + ", ".join(
    f"count(userId) FILTER (WHERE rating = {x / 2}) AS rating_{x // 2}_{5 * (x % 2)}" for x in range(1, 11)) + """
  FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId)
SELECT kaggle_id, """ + ", ".join(
    f"coalesce(rating_{x // 2}_{5 * (x % 2)}, 0) AS rating_{x // 2}_{5 * (x % 2)}" for x in range(1, 11)) + """
FROM kept LEFT JOIN hist ON kept.kaggle_id = hist.movieId
"""

REFERENCE_SQL = {
    "catalog_null_profile": CATALOG_NULL_PROFILE_SQL,
    "catalog_repeated_ids": CATALOG_REPEATED_IDS_SQL,
    "catalog_shifted_rows": CATALOG_SHIFTED_ROWS_SQL,
    "excluded_catalog_rows": EXCLUDED_CATALOG_ROWS_SQL,
    "clean_catalog": CLEAN_CATALOG_SQL,
    "rated_non_adult_films": RATED_NON_ADULT_FILMS_SQL,
}

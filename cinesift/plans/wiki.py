"""Scraped film pages: from raw JSON record texts to one typed row per film.

Plan shape: the first copy of each film is found on its id and position alone, and only those
records are parsed in full; then one profiling aggregate for sparse
columns over the materialized result, then a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift import settings
from cinesift.functions import dates, durations, ids, money
from cinesift.functions import variants as V
from cinesift.operators import records as R
from cinesift.operators.profile import null_profile
from cinesift.session import materialize_observed
from cinesift.sources.records import object_records, parse_records, quarantined_records

MONEY_FIELDS = ("Box office", "Budget")

# Clean output column -> normalized source key, in output order.
TEXT_COLUMNS = (("url", "url"), ("imdb_link", "imdb_link"), ("title", "title"))
MONEY_COLUMNS = (("box_office", "Box office"), ("budget", "Budget"))
ARRAY_COLUMNS = (
    ("country", "Country"), ("distributor", "Distributor"), ("producers", "Producer(s)"),
    ("director", "Director"), ("starring", "Starring"), ("cinematography", "Cinematography"),
    ("editors", "Editor(s)"), ("writers", "Writer(s)"), ("composers", "Composer(s)"),
    ("based_on", "Based on"), ("language", "Language"),
    ("production_companies", "Production company(s)"),
)
CLEAN_COLUMNS = ("src_pos", "imdb_id", "url", "imdb_link", "title", "box_office", "budget",
                 "release_date", "running_time", *[c for c, _ in ARRAY_COLUMNS], "alt_titles")
NEVER_PRUNED = ("src_pos", "imdb_id")
SPARSE_SHARE = (9, 10)  # a column at least 9/10 missing is returned all NULL


def record_imdb_id_sql(rec: str = "rec") -> str:
    return ids.imdb_id_sql(V.string_only_sql(R.lookup_sql(settings.LINK_KEY, rec)))


def film_objects(records: DataFrame) -> DataFrame:
    """Valid records that describe a film (presence test on the raw keys)."""
    return R.filter_film_records(object_records(records))


def _first_copies(records: DataFrame) -> DataFrame:
    """First copy (smallest src_pos) of each film id: src_pos, imdb_id, rec, alt_titles."""
    first = dedup_wiki_keep_first(records).select("src_pos")
    return object_records(records.join(first, "src_pos", "left_semi")).selectExpr(
        "src_pos", f"{record_imdb_id_sql()} AS imdb_id", "rec", f"{R.alt_titles_sql()} AS alt_titles")


def wiki_typed(records: DataFrame) -> DataFrame:
    """First copy of each film with every clean column, before sparse pruning.

    Besides the clean columns it carries, per source key, ``_missing_<col>``
    flags (absent or JSON null), the raw money/date texts and tokens, and the
    Language value as JSON text. The projection is staged (normalized values,
    texts, tokens, then typed values) so that every lookup and regular
    expression runs once per value and each expression stays small.
    """
    first = _first_copies(records)
    sources = [*TEXT_COLUMNS, *MONEY_COLUMNS, ("release_date", "Release date"),
               ("running_time", "Running time"), *ARRAY_COLUMNS]
    values = first.selectExpr("src_pos", "imdb_id", "alt_titles",
                              *[f"{R.normalized_value_sql(k)} AS _v_{c}" for c, k in sources])
    texts = values.selectExpr(
        "src_pos", "imdb_id", "alt_titles",
        *[f"{V.scalar_text_sql(f'_v_{c}')} AS {c}" for c, _ in TEXT_COLUMNS],
        *[f"{V.text_array_sql(f'_v_{c}')} AS {c}" for c, _ in ARRAY_COLUMNS],
        *[f"{V.is_missing_sql(f'_v_{c}')} AS _missing_{c}" for c, _ in sources],
        "alt_titles IS NULL AS _missing_alt_titles",
        f"{V.flatten_sql('_v_box_office')} AS _box_office_text",
        f"{V.flatten_sql('_v_budget')} AS _budget_text",
        f"{V.flatten_sql('_v_release_date')} AS _release_text",
        f"{V.flatten_sql('_v_running_time')} AS _running_text",
        f"CASE WHEN NOT {V.is_missing_sql('_v_language')} THEN {V.json_text_sql('_v_language')} END"
        " AS _language_json")
    tokens = texts.selectExpr(
        "*",
        f"{money.money_token_sql('_box_office_text')} AS _box_office_token",
        f"{money.money_token_sql('_budget_text')} AS _budget_token",
        f"{dates.date_token_sql('_release_text')} AS _release_token",
        f"{durations.duration_parts_sql('_running_text')} AS _running_parts")
    typed = tokens.selectExpr(
        "*",
        f"{money.token_amount_sql('_box_office_token')} AS box_office",
        f"{money.token_amount_sql('_budget_token')} AS budget",
        f"{dates.token_date_sql('_release_token')} AS release_date",
        f"{durations.parts_minutes_sql('_running_parts')} AS running_time")
    front = list(CLEAN_COLUMNS)
    return typed.select(*front, *[c for c in typed.columns if c not in front and c != "_running_parts"])


PRUNABLE = tuple(c for c in CLEAN_COLUMNS if c not in NEVER_PRUNED)


def missing_metrics() -> dict:
    """Aggregates that count, per prunable column, the rows missing its source key."""
    return {"rows": F.count(F.lit(1)), **{f"missing_{c}": F.count_if(F.col(f"_missing_{c}")) for c in PRUNABLE}}


def sparse_from_metrics(metrics: dict) -> list[str]:
    num, den = SPARSE_SHARE
    return [c for c in PRUNABLE if den * metrics[f"missing_{c}"] >= num * metrics["rows"]]


def sparse_columns(typed: DataFrame) -> list[str]:
    """Clean columns whose source is missing in at least 90% of the rows."""
    prunable = list(PRUNABLE)
    profile = null_profile(typed, {c: F.col(f"_missing_{c}") for c in prunable}).collect()
    num, den = SPARSE_SHARE
    return [r["column"] for r in profile if den * r["null_count"] >= num * r["row_count"]]


def typed_films(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """The typed first copies, materialized once, and their sparse columns.

    The sparse-column profile is observed while the typed table is written.
    """
    typed, metrics = materialize_observed(wiki_typed(records), "wiki_films", missing_metrics())
    return typed, sparse_from_metrics(metrics)


def prune(typed: DataFrame, pruned: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """The clean columns, with the sparse ones returned all NULL, and any ``extra`` columns as they are."""
    schema = {f.name: f.dataType for f in typed.schema.fields}
    return typed.select(*[F.lit(None).cast(schema[c]).alias(c) if c in pruned else F.col(c)
                          for c in (*CLEAN_COLUMNS, *extra)])


def clean_wiki_movies(records: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """One typed row per film id; sparse columns are returned all NULL."""
    if typed is None:
        typed, pruned = typed_films(records)
    else:
        pruned = sparse_columns(typed)
    return prune(typed, pruned)


def wiki_rejects(typed: DataFrame) -> DataFrame:
    """Values of the clean films that did not convert: (source, row_ref, column, raw_value)."""
    checks = ("array("
              "named_struct('column', 'Release date', 'raw_value', _release_text,"
              " 'bad', _release_token IS NOT NULL AND release_date IS NULL),"
              "named_struct('column', 'Box office', 'raw_value', _box_office_text,"
              " 'bad', _box_office_token IS NOT NULL AND box_office IS NULL),"
              "named_struct('column', 'Budget', 'raw_value', _budget_text,"
              " 'bad', _budget_token IS NOT NULL AND budget IS NULL))")
    return (typed.selectExpr("src_pos", f"inline({checks})").where("bad")
            .selectExpr("'wiki_records' AS source", "CAST(src_pos AS STRING) AS row_ref", "column", "raw_value"))


# ---- per-record views of the scrape -------------------------------------------------

def wiki_key_values(records: DataFrame) -> DataFrame:
    return R.key_values(object_records(records))


def filter_film_records(records: DataFrame) -> DataFrame:
    return film_objects(records).select("src_pos")


def excluded_wiki_records(records: DataFrame) -> DataFrame:
    parsed = parse_records(records)
    return (parsed.select("src_pos", R.exclusion_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def collect_alt_titles(records: DataFrame) -> DataFrame:
    return (object_records(records).select("src_pos", R.alt_titles().alias("alt_titles"))
            .where(F.col("alt_titles").isNotNull()))


def normalize_records(records: DataFrame) -> DataFrame:
    return R.key_values(R.normalize_records(object_records(records)))


def synonym_collisions(records: DataFrame) -> DataFrame:
    return R.synonym_collisions(object_records(records))


def extract_imdb_id(records: DataFrame) -> DataFrame:
    return object_records(records).selectExpr("src_pos", f"{record_imdb_id_sql()} AS imdb_id")


def dedup_wiki_keep_first(records: DataFrame) -> DataFrame:
    films = film_objects(records).selectExpr("src_pos", f"{record_imdb_id_sql()} AS imdb_id")
    return films.groupBy("imdb_id").agg(F.min("src_pos").alias("src_pos"), F.count("*").alias("copies"))


def wiki_null_profile(records: DataFrame) -> DataFrame:
    """Per normalized key of the first copies: records missing it, and the record count.

    One pass: each record explodes to its keys (plus ``alt_titles`` when present)
    and an aggregate counts the keys with a value; ``row_count`` is one count.
    """
    first, metrics = materialize_observed(
        _first_copies(records).selectExpr(f"{R.normalize_sql()} AS rec", "alt_titles"),
        "wiki_first_copies", {"rows": F.count(F.lit(1))})
    rows = metrics["rows"]
    keyed = first.selectExpr(
        "map_concat(transform_values(map_filter(rec, (k, v) -> k <> 'alt_titles'), (k, v) -> NOT (v IS NULL OR is_variant_null(v))),"
        " CASE WHEN alt_titles IS NOT NULL THEN map('alt_titles', true)"
        " ELSE CAST(map() AS MAP<STRING, BOOLEAN>) END) AS m")
    present = (keyed.select(F.explode("m").alias("key", "has_value")).groupBy("key")
               .agg(F.count_if("has_value").alias("_with_value")))
    return present.select("key", (F.lit(rows) - F.col("_with_value")).cast("bigint").alias("null_count"),
                          F.lit(rows).cast("bigint").alias("row_count"))


def prune_sparse_keys(profile: DataFrame) -> DataFrame:
    num, den = SPARSE_SHARE
    return profile.where(F.col("null_count") * den < F.col("row_count") * num).select("key")


def flatten_list_values(records: DataFrame) -> DataFrame:
    return R.flattened_values(object_records(records))


def _money_texts(records: DataFrame) -> DataFrame:
    fields = "array(" + ", ".join(
        f"named_struct('field', {R.sql_literal(f)}, 'raw_text', {V.flatten_sql(R.lookup_sql(f))})"
        for f in MONEY_FIELDS) + ")"
    return object_records(records).selectExpr("src_pos", f"inline({fields})").where("raw_text IS NOT NULL")


def money_range_upper_bound(records: DataFrame) -> DataFrame:
    return _money_texts(records).selectExpr("src_pos", "field", "raw_text",
                                            f"{money.collapse_range_sql('raw_text')} AS collapsed")


def strip_citations(records: DataFrame) -> DataFrame:
    return _money_texts(records).selectExpr("src_pos", "field", "raw_text",
                                            f"{money.strip_citations_sql('raw_text')} AS stripped")


def extract_money_token(records: DataFrame) -> DataFrame:
    return _money_texts(records).selectExpr("src_pos", "field", f"{money.money_token_sql('raw_text')} AS token")


def parse_money_token(records: DataFrame) -> DataFrame:
    tokens = extract_money_token(records).where("token IS NOT NULL")
    return tokens.selectExpr("src_pos", "field", "token", f"{money.token_amount_sql('token')} AS amount")


def _field_amount(records: DataFrame, field: str, name: str) -> DataFrame:
    texts = object_records(records).selectExpr("src_pos", f"{V.flatten_sql(R.lookup_sql(field))} AS text")
    tokens = texts.selectExpr("src_pos", f"{money.money_token_sql('text')} AS token")
    return tokens.selectExpr("src_pos", f"{money.token_amount_sql('token')} AS {name}")


def wiki_box_office(records: DataFrame) -> DataFrame:
    return _field_amount(records, "Box office", "box_office")


def wiki_budget(records: DataFrame) -> DataFrame:
    return _field_amount(records, "Budget", "budget")


def _normalized_text(records: DataFrame, key: str) -> DataFrame:
    return object_records(records).selectExpr("src_pos", f"{V.flatten_sql(R.normalized_value_sql(key))} AS text")


def wiki_release_date(records: DataFrame) -> DataFrame:
    tokens = _normalized_text(records, "Release date").selectExpr(
        "src_pos", f"{dates.date_token_sql('text')} AS token")
    return tokens.selectExpr("src_pos", f"{dates.token_date_sql('token')} AS release_date")


def extract_duration_parts(records: DataFrame) -> DataFrame:
    texts = _normalized_text(records, "Running time").where("text IS NOT NULL")
    return texts.selectExpr("src_pos", f"{durations.duration_parts_sql('text')} AS p").select(
        "src_pos", "p.hours", "p.minutes", "p.bare_minutes")


def wiki_running_time(records: DataFrame) -> DataFrame:
    parts = _normalized_text(records, "Running time").selectExpr(
        "src_pos", f"{durations.duration_parts_sql('text')} AS p")
    return parts.selectExpr("src_pos", f"{durations.parts_minutes_sql('p')} AS running_time")


def wiki_key_frequency(records: DataFrame) -> DataFrame:
    return R.key_frequency(object_records(records))


def quarantined_wiki_records(records: DataFrame) -> DataFrame:
    return quarantined_records(records)


# ---- reference SQL (DuckDB), over the raw wiki_records table ---------------------------------

# Records whose text is exactly one JSON object, as ``obj`` (NULL otherwise).
_OBJECTS_CTE = """
objs AS (
  SELECT src_pos, record,
         CASE WHEN json_valid(record) THEN CASE WHEN json_type(record) = 'OBJECT' THEN record END END AS obj
  FROM wiki_records)"""


def _has(key: str) -> str:
    return f"list_contains(json_keys(obj), '{key}')"


_IS_FILM = f"({_has('Director')} OR {_has('Directed by')}) AND {_has('imdb_link')} AND NOT {_has('No. of episodes')}"
_IMDB_ID = ("CASE WHEN json_type(obj, '$.imdb_link') = 'VARCHAR' "
            "THEN nullif(regexp_extract(json_extract_string(obj, '$.imdb_link'), 'tt[0-9]{7}'), '') END")

QUARANTINED_WIKI_RECORDS_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT src_pos, record FROM objs WHERE obj IS NULL
"""

FILTER_FILM_RECORDS_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT src_pos FROM objs WHERE obj IS NOT NULL AND {_IS_FILM}
"""

EXCLUDED_WIKI_RECORDS_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT src_pos, reason FROM (
  SELECT src_pos,
         CASE WHEN obj IS NULL THEN 'not_object'
              WHEN {_has('No. of episodes')} THEN 'series'
              WHEN NOT ({_has('Director')} OR {_has('Directed by')}) THEN 'no_director'
              WHEN NOT {_has('imdb_link')} THEN 'no_link' END AS reason
  FROM objs)
WHERE reason IS NOT NULL
"""

EXTRACT_IMDB_ID_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT src_pos, {_IMDB_ID} AS imdb_id FROM objs WHERE obj IS NOT NULL
"""

DEDUP_WIKI_KEEP_FIRST_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT {_IMDB_ID} AS imdb_id, min(src_pos) AS src_pos, count(*) AS copies
FROM objs WHERE obj IS NOT NULL AND {_IS_FILM}
GROUP BY 1
"""

WIKI_KEY_FREQUENCY_SQL = f"""
WITH {_OBJECTS_CTE},
keyed AS (SELECT obj, unnest(json_keys(obj)) AS key FROM objs WHERE obj IS NOT NULL)
SELECT key, count(*) AS records,
       count(*) FILTER (WHERE json_type(obj, '$."' || key || '"') = 'NULL') AS null_records,
       count(*) FILTER (WHERE json_type(obj, '$."' || key || '"') = 'ARRAY') AS list_records
FROM keyed GROUP BY key
"""

REFERENCE_SQL = {
    "quarantined_wiki_records": QUARANTINED_WIKI_RECORDS_SQL,
    "filter_film_records": FILTER_FILM_RECORDS_SQL,
    "excluded_wiki_records": EXCLUDED_WIKI_RECORDS_SQL,
    "extract_imdb_id": EXTRACT_IMDB_ID_SQL,
    "dedup_wiki_keep_first": DEDUP_WIKI_KEEP_FIRST_SQL,
    "wiki_key_frequency": WIKI_KEY_FREQUENCY_SQL,
}

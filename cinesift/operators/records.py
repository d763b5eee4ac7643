"""Per-record operators over scraped key maps (``src_pos``, ``rec MAP<STRING,VARIANT>``).

All of them are narrow projections or filters: no shuffle, one pass per record.
Expressions are built as SQL text over the map column ``rec`` (see
``functions.variants``), so each output column is one call into the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift import settings
from cinesift.functions import variants as V


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup_sql(key: str, rec: str = "rec") -> str:
    return f"{rec}[{sql_literal(key)}]"


def has_key_sql(key: str, rec: str = "rec") -> str:
    """The key is present, even when it holds JSON null."""
    return f"map_contains_key({rec}, {sql_literal(key)})"


def film_filter_sql(rec: str = "rec",
                    any_of: Sequence[str] = settings.DIRECTOR_KEYS,
                    all_of: Sequence[str] = (settings.LINK_KEY,),
                    none_of: Sequence[str] = (settings.SERIES_KEY,)) -> str:
    """Presence test: some key of ``any_of``, every key of ``all_of``, no key of ``none_of``."""
    parts = ["(" + " OR ".join(has_key_sql(k, rec) for k in any_of) + ")"]
    parts += [has_key_sql(k, rec) for k in all_of]
    parts += [f"NOT {has_key_sql(k, rec)}" for k in none_of]
    return " AND ".join(parts)


def filter_film_records(objects: DataFrame) -> DataFrame:
    """Keep records with a director key and a catalog link, and no episode count."""
    return objects.where(F.expr(film_filter_sql()))


def exclusion_reason(rec: str = "rec") -> Column:
    """First reason a record is left out, or NULL when it is kept."""
    director = " OR ".join(has_key_sql(k, rec) for k in settings.DIRECTOR_KEYS)
    return F.expr(f"CASE WHEN {rec} IS NULL THEN 'not_object'"
                  f" WHEN {has_key_sql(settings.SERIES_KEY, rec)} THEN 'series'"
                  f" WHEN NOT ({director}) THEN 'no_director'"
                  f" WHEN NOT {has_key_sql(settings.LINK_KEY, rec)} THEN 'no_link' END")


def alt_titles_sql(rec: str = "rec", keys: Iterable[str] = settings.ALT_TITLE_KEYS) -> str:
    """Map of the alternate-title keys present to their values as text arrays; NULL if none."""
    wanted = ", ".join(sql_literal(k) for k in keys)
    picked = f"map_filter({rec}, (k, v) -> k IN ({wanted}))"
    return (f"CASE WHEN cardinality({picked}) > 0 THEN "
            f"transform_values({picked}, (k, v) -> {V.text_array_sql('v')}) END")


def alt_titles(rec: str = "rec") -> Column:
    return F.expr(alt_titles_sql(rec))


def normalized_value_sql(key: str, rec: str = "rec",
                         rules: Mapping[str, Sequence[str]] = settings.SYNONYM_RULES,
                         drop_keys: Iterable[str] = settings.ALT_TITLE_KEYS) -> str:
    """The value ``key`` has after ``normalize``, looked up without building the map."""
    if key in rules:
        return "coalesce(" + ", ".join(lookup_sql(k, rec) for k in (*rules[key], key)) + ")"
    folded = {k for sources in rules.values() for k in sources}
    if key in folded or key in set(drop_keys):
        return "CAST(NULL AS VARIANT)"
    return lookup_sql(key, rec)


def normalize_sql(rec: str = "rec",
                  rules: Mapping[str, Sequence[str]] = settings.SYNONYM_RULES,
                  drop_keys: Iterable[str] = settings.ALT_TITLE_KEYS) -> str:
    """Fold synonym keys into canonical keys and drop the alternate-title keys.

    Each canonical key takes the value of its first present source key, its own
    value last; a present JSON null wins like any other value. Source keys are
    removed and all other keys are kept.
    """
    removed = set(drop_keys)
    for target, sources in rules.items():
        removed.add(target)
        removed.update(sources)
    removed_list = ", ".join(sql_literal(k) for k in sorted(removed))
    base = f"map_filter({rec}, (k, v) -> NOT k IN ({removed_list}))"
    folded = ", ".join(f"{sql_literal(t)}, {normalized_value_sql(t, rec, rules, drop_keys)}" for t in rules)
    canonical = f"map_filter(map({folded}), (k, v) -> v IS NOT NULL)"
    return f"map_concat({base}, {canonical})"


def normalize_records(objects: DataFrame) -> DataFrame:
    """``src_pos`` and the normalized ``rec`` of each record."""
    return objects.select("src_pos", F.expr(normalize_sql()).alias("rec"))


def key_values(objects: DataFrame) -> DataFrame:
    """One row per record and key: src_pos, key, is_list, value (text array)."""
    exploded = objects.select("src_pos", F.explode(F.col("rec")).alias("key", "v"))
    return exploded.select("src_pos", "key", V.is_list("v").alias("is_list"), V.to_text_array("v").alias("value"))


def flattened_values(objects: DataFrame) -> DataFrame:
    """One row per record and key with a non-null value: src_pos, key, text."""
    exploded = objects.select("src_pos", F.explode(F.col("rec")).alias("key", "v"))
    return (exploded.where(~V.is_missing("v"))
            .select("src_pos", "key", V.flatten_text("v").alias("text")))


def synonym_collisions(objects: DataFrame,
                       rules: Mapping[str, Sequence[str]] = settings.SYNONYM_RULES) -> DataFrame:
    """Records where two or more keys compete for one canonical key."""
    entries = []
    for target, sources in rules.items():
        present = "array_compact(array(" + ", ".join(
            f"CASE WHEN {has_key_sql(k)} THEN {sql_literal(k)} END" for k in (*sources, target)) + "))"
        entries.append(f"named_struct('target', {sql_literal(target)}, 'present_keys', {present})")
    per_target = objects.select("src_pos", F.expr("explode(array(" + ", ".join(entries) + "))").alias("c"))
    return (per_target.where(F.size("c.present_keys") >= 2)
            .select("src_pos", F.col("c.target").alias("target"),
                    F.col("c.present_keys").alias("present_keys"),
                    F.element_at("c.present_keys", 1).alias("kept_key")))


def key_frequency(objects: DataFrame) -> DataFrame:
    """Per exact key: records holding it, those holding JSON null, those holding a list."""
    exploded = objects.select(F.explode(F.col("rec")).alias("key", "v"))
    return exploded.groupBy("key").agg(
        F.count("*").alias("records"),
        F.count_if(F.expr("is_variant_null(v)")).alias("null_records"),
        F.count_if(V.is_list("v")).alias("list_records"))

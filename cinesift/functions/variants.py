"""Column functions over scraped JSON values held as VARIANT.

A scraped value is a string, a list of strings, JSON null, or occasionally some
other JSON value. Each helper comes in two forms: ``*_sql`` builds Spark SQL
expression text from the SQL text of its input (usually a column name or a map
lookup such as ``rec['Budget']``), and the plain name returns that expression as
a Column. Wide projections are built from the text forms, so a projection of
many columns costs one call into the JVM per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing_sql(v: str) -> str:
    """The key is absent (SQL NULL) or holds JSON null."""
    return f"({v} IS NULL OR is_variant_null({v}))"


def is_list_sql(v: str) -> str:
    return f"(try_cast({v} AS ARRAY<VARIANT>) IS NOT NULL)"


def is_string_sql(v: str) -> str:
    return f"(schema_of_variant({v}) = 'STRING')"


def json_text_sql(v: str) -> str:
    return f"to_json({v})"


def text_array_sql(v: str) -> str:
    """Encode a value as ``ARRAY<STRING>``.

    A string gives a one-element array, a list of strings its elements, JSON null or
    an absent key NULL, and any other value one element holding its JSON text.
    """
    items = f"try_cast({v} AS ARRAY<STRING>)"
    shape = f"schema_of_variant({v})"
    only_strings = (f"(({shape} = 'ARRAY<STRING>' OR ({shape} = 'ARRAY<VOID>' AND size({items}) = 0))"
                    f" AND size(array_compact({items})) = size({items}))")
    return (f"CASE WHEN {is_missing_sql(v)} THEN CAST(NULL AS ARRAY<STRING>)"
            f" WHEN {is_string_sql(v)} THEN array(CAST({v} AS STRING))"
            f" WHEN {only_strings} THEN {items}"
            f" ELSE array(to_json({v})) END")


def flatten_sql(v: str) -> str:
    """One text per value: a string as it is, a list joined by single spaces.

    Other values give their JSON text; JSON null and absent keys give NULL.
    """
    return (f"CASE WHEN {is_missing_sql(v)} THEN CAST(NULL AS STRING)"
            f" ELSE coalesce(array_join(try_cast({v} AS ARRAY<STRING>), ' '), CAST({v} AS STRING)) END")


def scalar_text_sql(v: str) -> str:
    """A non-list value as text; lists, JSON null and absent keys give NULL."""
    return f"CASE WHEN {is_missing_sql(v)} OR {is_list_sql(v)} THEN CAST(NULL AS STRING) ELSE CAST({v} AS STRING) END"


def string_only_sql(v: str) -> str:
    """The value when it is a JSON string, else NULL."""
    return f"CASE WHEN NOT {is_missing_sql(v)} AND {is_string_sql(v)} THEN CAST({v} AS STRING) END"


def is_missing(v: str) -> Column:
    return F.expr(is_missing_sql(v))


def is_list(v: str) -> Column:
    return F.expr(is_list_sql(v))


def json_text(v: str) -> Column:
    return F.expr(json_text_sql(v))


def to_text_array(v: str) -> Column:
    return F.expr(text_array_sql(v))


def flatten_text(v: str) -> Column:
    return F.expr(flatten_sql(v))


def scalar_text(v: str) -> Column:
    return F.expr(scalar_text_sql(v))


def string_only(v: str) -> Column:
    return F.expr(string_only_sql(v))

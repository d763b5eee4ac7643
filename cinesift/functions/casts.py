"""Text-to-type conversions for the catalog export, strict and lenient.

The ``*_sql`` forms build Spark SQL text from the SQL text of their input (a
column name); the plain names return the same expression as a Column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinesift import settings

INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
NUMERIC_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"
WHOLE_NUMBER_TEXT = r"^\s*[+-]?\d+(\.0)?\s*$"
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def null_tokens(c: str, tokens: Iterable[str] = settings.CATALOG_NULL_TOKENS) -> Column:
    """NULL when the text is one of the missing-value tokens."""
    return F.expr(null_tokens_sql(c, tokens))


def to_long_strict(c: str) -> Column:
    """BIGINT for integer text, else NULL (a NULL for non-NULL text marks a rejected value)."""
    return F.expr(to_long_strict_sql(c))


def to_double_lenient(c: str) -> Column:
    """DOUBLE for numeric text; any other text becomes NULL."""
    return F.expr(to_double_lenient_sql(c))


def to_whole_long(c: str) -> Column:
    """BIGINT for a whole number written with or without ".0"; else NULL."""
    return F.expr(to_whole_long_sql(c))


def to_iso_date(c: str) -> Column:
    """DATE for valid yyyy-MM-dd text, else NULL."""
    return F.expr(to_iso_date_sql(c))


def flag_true(c: str) -> Column:
    """True only for exactly 'True'; NULL gives False."""
    return F.expr(f"{c} <=> 'True'")


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """UTC wall-clock time ``seconds`` after the epoch, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


# ---- SQL text forms (the Column functions above wrap these) ----------------------------------

def _sql_list(values: Iterable[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def null_tokens_sql(c: str, tokens: Iterable[str] = settings.CATALOG_NULL_TOKENS) -> str:
    return f"CASE WHEN {c} IN ({_sql_list(tokens)}) THEN NULL ELSE {c} END"


def to_long_strict_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE r'{INTEGER_TEXT}' THEN try_cast(trim({c}) AS BIGINT) END"


def to_double_lenient_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE r'{NUMERIC_TEXT}' THEN try_cast(trim({c}) AS DOUBLE) END"


def to_whole_long_sql(c: str) -> str:
    return (f"CASE WHEN {c} RLIKE r'{WHOLE_NUMBER_TEXT}' "
            f"THEN try_cast(regexp_replace(trim({c}), r'\\.0$', '') AS BIGINT) END")


def to_iso_date_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE r'{ISO_DATE_TEXT}' THEN try_to_date({c}, 'yyyy-MM-dd') END"

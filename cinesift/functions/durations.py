"""Free-text running times to minutes (``*_sql`` text forms and Column forms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinesift import settings


def _part_sql(text: str, group: int) -> str:
    digits = f"regexp_extract({text}, r'{settings.DURATION_PATTERN}', {group})"
    return f"coalesce(try_cast({digits} AS BIGINT), 0L)"


def duration_parts_sql(text: str) -> str:
    """Struct of hours, minutes (after hours) and bare minutes; unmatched parts are 0."""
    return (f"CASE WHEN {text} IS NOT NULL THEN named_struct('hours', {_part_sql(text, 1)}, "
            f"'minutes', {_part_sql(text, 2)}, 'bare_minutes', {_part_sql(text, 3)}) END")


def parts_minutes_sql(parts: str) -> str:
    """Bare minutes when non-zero, else hours * 60 + minutes, as DOUBLE."""
    return (f"CAST(CASE WHEN {parts}.bare_minutes != 0 THEN {parts}.bare_minutes"
            f" ELSE {parts}.hours * 60 + {parts}.minutes END AS DOUBLE)")


def duration_parts(text: str) -> Column:
    return F.expr(duration_parts_sql(text))


def parts_to_minutes(parts: str) -> Column:
    return F.expr(parts_minutes_sql(parts))


def running_minutes(text: str) -> Column:
    """Minutes from running-time text; text without a match gives 0, NULL stays NULL."""
    return F.expr(parts_minutes_sql(duration_parts_sql(text)))

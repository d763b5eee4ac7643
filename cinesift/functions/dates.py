"""Free-text release dates to DATE values (``*_sql`` text forms and Column forms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinesift import settings

_MONTH = "(?:" + "|".join(settings.MONTH_NAMES) + ")"
# The four accepted forms, tried in this order at each position.
DATE_FORMS = (
    _MONTH + r"\s[123]\d,\s\d{4}",   # July 11, 1990
    r"\d{4}.[01]\d.[123]\d",         # 1990-07-11, any separator
    _MONTH + r"\s\d{4}",             # March 1994
    r"\d{4}",                        # 1999
)
DATE_TOKEN_PATTERN = "(?dU)(" + "|".join(DATE_FORMS) + ")"


def date_token_sql(text: str) -> str:
    """The leftmost date-like substring, or NULL."""
    return f"nullif(regexp_extract({text}, r'{DATE_TOKEN_PATTERN}', 1), '')"


def token_date_sql(token: str) -> str:
    """Read a token from ``date_token``; NULL when it is no calendar date."""
    spaced = f"regexp_replace({token}, r'(?U)\\s', ' ')"
    forms = [f"regexp_like({token}, r'(?dU)^{form}$')" for form in DATE_FORMS]
    ymd = f"concat_ws('-', substring({token}, 1, 4), substring({token}, 6, 2), substring({token}, 9, 2))"
    return (f"CASE WHEN {token} IS NULL THEN CAST(NULL AS DATE)"
            f" WHEN {forms[0]} THEN try_to_date({spaced}, 'MMMM d, yyyy')"
            f" WHEN {forms[1]} THEN try_to_date({ymd}, 'yyyy-MM-dd')"
            f" WHEN {forms[2]} THEN try_to_date({spaced}, 'MMMM yyyy')"
            f" WHEN {forms[3]} THEN try_to_date(concat({token}, '-01-01'), 'yyyy-MM-dd') END")


def extract_date_token(text: str) -> Column:
    return F.expr(date_token_sql(text))


def parse_date_token(token: str) -> Column:
    return F.expr(token_date_sql(token))


def parse_release_date(text: str) -> Column:
    """DATE from scraped release-date text (already flattened to one string)."""
    return F.expr(token_date_sql(date_token_sql(text)))

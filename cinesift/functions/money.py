"""Free-text dollar amounts to numbers, as native column expressions.

The steps run in this order: collapse a range to its upper bound, strip citation
marks, find the first amount token, convert the token to dollars. ``*_sql``
forms build SQL expression text from the SQL text of their input; the plain
names return Columns (see ``functions.variants``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinesift import settings


def collapse_range_sql(text: str) -> str:
    """Replace, per line, the span from the first "$" to the last dash by one "$"."""
    return f"regexp_replace({text}, r'{settings.MONEY_RANGE_PATTERN}', r'\\$')"


def strip_citations_sql(text: str) -> str:
    """Remove citation marks such as "[12]" with the whitespace after them."""
    return f"regexp_replace({text}, r'{settings.CITATION_PATTERN}', '')"


def extract_token_sql(text: str) -> str:
    """The leftmost dollar amount in word form or digit-group form, or NULL."""
    return f"nullif(regexp_extract({text}, r'{settings.MONEY_TOKEN_PATTERN}', 1), '')"


def token_amount_sql(token: str) -> str:
    """Dollars for a token from ``extract_token``; NULL when it is not a number.

    Word form: drop "$", whitespace and letters, scale by a million or a billion.
    Digit-group form: drop "$" and commas only, so a dot stays a decimal point.
    """
    word = f"regexp_like({token}, r'(?i)[mb]illi?on$')"
    billion = f"regexp_like({token}, r'(?i)billi?on$')"
    word_number = f"try_cast(regexp_replace({token}, r'(?U)[$\\sa-zA-Z]', '') AS DOUBLE)"
    group_number = f"try_cast(regexp_replace({token}, r'(?U)[$,\\s]', '') AS DOUBLE)"
    return (f"CASE WHEN {token} IS NULL THEN CAST(NULL AS DOUBLE)"
            f" WHEN {word} THEN {word_number} * CASE WHEN {billion} THEN 1e9D ELSE 1e6D END"
            f" ELSE {group_number} END")


def money_token_sql(text: str) -> str:
    """The amount token of scraped money text (after range collapse and citation removal)."""
    return extract_token_sql(strip_citations_sql(collapse_range_sql(text)))


def collapse_range(text: str) -> Column:
    return F.expr(collapse_range_sql(text))


def strip_citations(text: str) -> Column:
    return F.expr(strip_citations_sql(text))


def extract_token(text: str) -> Column:
    return F.expr(extract_token_sql(text))


def token_amount(token: str) -> Column:
    return F.expr(token_amount_sql(token))


def parse_money(text: str) -> Column:
    """Dollars from scraped money text (already flattened to one string)."""
    return F.expr(token_amount_sql(money_token_sql(text)))


def parse_amount(text: str) -> Column:
    """Dollars from text that must start with an amount token; NULL otherwise."""
    token = f"nullif(regexp_extract({text}, r'^{settings.MONEY_TOKEN_PATTERN}', 1), '')"
    return F.expr(token_amount_sql(token))

"""Identifier extraction from scraped links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinesift import settings


def imdb_id_sql(link_text: str) -> str:
    """First "tt" plus seven digits in the text; an eight-digit id keeps seven. NULL if none."""
    return f"nullif(regexp_extract({link_text}, r'{settings.IMDB_ID_PATTERN}', 1), '')"


def extract_imdb_id(link_text: str) -> Column:
    return F.expr(imdb_id_sql(link_text))

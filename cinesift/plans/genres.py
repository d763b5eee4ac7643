"""Genres compared by audience and by return on budget."""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.operators.reshape import level_columns


def names_in_literal(text: str | None) -> list[str]:
    """The strings under 'name' in the text of a Python list of dicts; none for any other text."""
    try:
        items = ast.literal_eval(text or "None")
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return []
    if not isinstance(items, list) or not all(isinstance(x, dict) for x in items):
        return []
    return [x["name"] for x in items if isinstance(x.get("name"), str)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def literal_names(texts: pd.Series) -> pd.Series:
    return texts.map(names_in_literal)


def genre_performance(movies: DataFrame) -> DataFrame:
    """Per genre: films, their ratings and mean stars, funded films and their median revenue per budget dollar.

    A film counts once in each of its genres; films without any are the row with a null genre.
    """
    levels = {c: float(c.removeprefix("rating_").replace("_", ".")) for c in level_columns(movies)}
    counts = [F.max(F.col(c)).alias(c) for c in levels]
    texts = movies.select("kaggle_id", "genres").distinct().select("kaggle_id", literal_names("genres").alias("names"))
    genres = texts.select("kaggle_id", F.explode("names").alias("genre")).distinct()
    films = movies.groupBy("kaggle_id").agg(F.max("budget").alias("budget"), F.max("revenue").alias("revenue"), *counts)
    ratings = sum((F.col(c) for c in levels), F.lit(0))
    stars = sum((F.col(c) * level for c, level in levels.items()), F.lit(0.0))
    funded = (F.col("budget") > 0) & (F.col("revenue") > 0)
    per_film = films.select("kaggle_id", ratings.alias("n"), stars.alias("stars"),
                            F.when(funded, F.col("revenue") / F.col("budget")).alias("return"))
    return per_film.join(genres, "kaggle_id", "left").groupBy("genre").agg(
        F.count("*").alias("films"), F.sum("n").cast("bigint").alias("ratings"),
        F.try_divide(F.sum("stars"), F.sum("n")).alias("mean_stars"),
        F.count("return").alias("funded_films"), F.median("return").alias("median_return"))

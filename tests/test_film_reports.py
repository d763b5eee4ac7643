"""Genres, monthly charts, unlinked films, shifted rows and recommendations on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from cinesift import settings
from cinesift.plans import catalog as C
from cinesift.plans import genres as G
from cinesift.plans import ratings as RT
from cinesift.sources import tables


def test_names_in_literals():
    assert G.names_in_literal("[{'id': 1, 'name': \"Children's\"}, {'id': 2}, {'name': 3}]") == ["Children's"]
    for other in (None, "", "nan", "{'name': 'A'}", "[1]", "[{'name': 'A'}", "[[" * 5000):
        assert G.names_in_literal(other) == []


def test_genre_performance(spark):
    drama, both = "[{'name': 'Drama'}]", "[{'name': 'Drama'}, {'name': 'War'}, {'name': 'War'}]"
    movies = spark.createDataFrame([
        (1, drama, 10.0, None, 2, 1), (1, drama, None, 30.0, 2, 1), (2, both, 10.0, 10.0, 0, 0), (3, None, 0.0, 5.0, 0, 4)],
        "kaggle_id long, genres string, budget double, revenue double, rating_0_5 long, rating_4_0 long")
    got = {r["genre"]: tuple(r)[1:] for r in G.genre_performance(movies).collect()}
    assert got == {"Drama": (2, 3, 5 / 3, 2, 2.0), "War": (1, 0, None, 1, 1.0), None: (1, 4, 4.0, 0, None)}


def test_monthly_charts(spark):
    day = 86_400
    rows = [(1, 7, 4.0, 0), (None, 7, 4.0, 5), (1, 8, 1.0, 5), (1, 9, 1.0, 6), (1, 9, None, 7),
            (1, 8, 1.0, 40 * day), (1, 7, 2.0, 70 * day)]
    got = sorted(tuple(r) for r in RT.monthly_film_charts(spark.createDataFrame(rows, tables.RATINGS_SCHEMA)).collect())
    january, february, march = (dt.date(1970, m, 1) for m in (1, 2, 3))
    assert got == [(january, 7, 2, 1, None, 2), (january, 8, 1, 2, None, 1), (january, 9, 1, 2, None, 1),
                   (february, 8, 1, 1, 2, 2), (march, 7, 1, 1, None, 3)]


def test_shifted_catalog_rows(spark):
    def row(**fields):
        return tuple({c: f"<{c}>" for c in settings.CATALOG_COLUMNS}[c] if c not in fields else fields[c]
                     for c in settings.CATALOG_COLUMNS)
    catalog = spark.createDataFrame([
        row(id="1997-08-20", budget="/a.jpg"), row(id="1997-08-20", budget="NaN"), row(id="1997-02-30", budget="/a.jpg"),
        row(id="1997-08-20", budget="5"), row(id="7", budget="/a.jpg")], tables.CATALOG_SCHEMA)
    got = C.catalog_shifted_rows(catalog).collect()
    assert sorted(r["poster_path"] for r in got) == ["/a.jpg", "NaN"]
    assert got[0]["release_date"] == "1997-08-20" and got[0]["title"] == "<poster_path>"

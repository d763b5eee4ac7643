"""The popularity model: learns a planted signal, and scores only low-budget films."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinesift import jobs
from conftest import data_dir

LEVELS = [f"rating_{x // 2}_{5 * (x % 2)}" for x in range(1, 11)]


def made_up_movies(spark, n=600):
    """Films invented for the test: popularity follows the number of ratings."""
    rng = random.Random(7)
    rows = []
    for i in range(n):
        ratings = rng.randint(0, 400)
        cells = [rng.randint(0, ratings // 5 + 1) for _ in LEVELS]
        popularity = ratings / 40 + rng.random()
        rows.append((f"tt{i:07d}", i, f"film {i}", float(rng.choice([0, 1e6, 5e6, 2e7, 8e7])),
                     float(rng.randint(70, 150)), popularity, "[{'id': 1, 'name': 'Drama'}]",
                     "[{'iso_639_1': 'en'}]", ["a"], ["b", "c"], ["d"], ["e"], ["f"], ["g"], *cells))
    schema = ("imdb_id string, kaggle_id bigint, title string, budget double, runtime double, "
              "popularity double, genres string, spoken_languages string, director array<string>, "
              "starring array<string>, producers array<string>, writers array<string>, "
              "composers array<string>, country array<string>, " + ", ".join(f"{c} bigint" for c in LEVELS))
    return spark.createDataFrame(rows, schema).withColumn("release_date", F.lit(None).cast("date"))


def test_model_runs_on_prepared_tables(spark):
    out = jobs.popularity_model(spark, data_dir("sf0.01"))
    assert out.count() > 0

"""How central people are in the network of those who made films together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.indexing import store_numbered
from cinesift.operators.solvers import kept_by, solve_symmetric
from cinesift.session import materialize

CREDITS = ("director", "producers", "writers", "starring", "composers", "cinematography", "editors")
FOLLOWED = 0.85   # share of the walk's steps that follow a link
ACCURACY = 1e-4   # largest relative error of a score


def film_credits(films: DataFrame) -> DataFrame:
    """The distinct (src_pos, person) of clean scraped films, names without outer white space."""
    names = F.explode(F.concat(*(F.coalesce(c, F.array().cast("array<string>")) for c in CREDITS)))
    person = F.regexp_replace("name", r"(?U)^\s+|\s+$", "")
    return films.select("src_pos", names.alias("name")).select("src_pos", person.alias("person")).where("person <> ''").distinct()


def film_people_ranking(films: DataFrame) -> DataFrame:
    """Per person: the films naming them, and their share in an endless random walk over shared films.

    People are never paired. A step from a person to someone they share films with, in proportion
    to the shared films, is a step to one of their films, in proportion to its other people, and
    on to one of these. So each step costs two sums over the credits.

    The equations are those of the walk, with one unknown per linked person: the score divided by
    the person's links. All their right sides are 1, which makes the largest remaining error a
    bound for every score's relative error.
    """
    credits = materialize(film_credits(films), "film_credits")
    crews = credits.groupBy("src_pos").agg(F.count("*").alias("crew"))
    people = store_numbered(credits.join(crews, "src_pos").groupBy("person")
                            .agg(F.count("*").alias("films"), F.sum(F.col("crew") - 1).alias("links")), "id")
    # the steps pass numbers instead of names
    numbered = materialize(credits.join(people, "person").where("links > 0").select("src_pos", "id"), "numbered_credits")
    by_person, by_film = kept_by(numbered, "id"), kept_by(numbered, "src_pos")
    counts = people.select("id", "films", "links")
    linked = people.where("links > 0").select("id", F.lit(1.0).alias("b"), F.col("links").cast("double").alias("diagonal"))

    def multiply(values: DataFrame) -> DataFrame:
        crew_sums = by_person.join(values, "id").groupBy("src_pos").agg(F.sum("value").alias("crew_sum"))
        met = by_film.join(crew_sums, "src_pos").groupBy("id").agg(F.sum("crew_sum").alias("met"))
        # a film's sum holds the person's own value too, once per film
        return values.join(counts, "id").join(met, "id").select(
            "id", (F.col("links") * F.col("value") - FOLLOWED * (F.col("met") - F.col("films") * F.col("value"))).alias("value"))

    try:
        solved = solve_symmetric(linked, multiply, tolerance=ACCURACY)
    finally:
        by_person.unpersist()
        by_film.unpersist()
    # people without links are only reached by chance, the part that is 1 for everybody
    visits = materialize(people.join(solved, "id", "left").select(
        "person", "films", F.coalesce(F.col("x") * F.col("links"), F.lit(1.0)).alias("visits")), "visits")
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("person", "films", (F.col("visits") / F.lit(total)).alias("score"))

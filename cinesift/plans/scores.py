"""Film scores that allow for strict or generous users and for few ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.solvers import kept_by, solve_symmetric
from cinesift.session import materialize

# Weight of the squared effects against the squared errors: a film or user counts as if it had
# this many more ratings without any effect.
SHRINKAGE = 10.0
# Largest error of a film's effect, in stars.
ACCURACY = 1e-4
RATERS_TOGETHER = 1_000_000  # raters of one film that one task keeps


def fair_film_scores(ratings: DataFrame) -> DataFrame:
    """Per film: its ratings, and the overall mean plus the film's effect.

    Every film and user has one effect. Together they make the sum of (rating - mean - film effect
    - user effect) squared, plus SHRINKAGE times the sum of all squared effects, as small as it
    can be. Each user's effect follows from the films', which leaves one equation per film.

    In these equations each film's own entry exceeds the sum of its others by its ``scale``. So an
    effect is off by at most the largest remaining error over its film's scale.
    """
    counted = ratings.where("userId IS NOT NULL AND rating IS NOT NULL")
    pairs = materialize(counted.groupBy("userId", "movieId").agg(F.count("*").alias("n"), F.sum("rating").alias("stars")), "rated_pairs")
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0]
    above = (F.col("stars") - F.col("n") * F.lit(mean)).alias("above")  # stars above the mean
    by_user = kept_by(pairs.select("userId", "movieId", "n", above), "userId")
    users = by_user.groupBy("userId").agg((F.sum("n") + SHRINKAGE).alias("weight"), F.sum("above").alias("user_above"))
    films = materialize(by_user.join(users, "userId").groupBy(F.col("movieId").alias("id")).agg(
        F.sum("n").alias("ratings"), F.count("*").alias("raters"),
        (F.sum("above") - F.sum(F.col("n") * F.col("user_above") / F.col("weight"))).alias("b"),
        (F.sum("n") + SHRINKAGE - F.sum(F.col("n") * F.col("n") / F.col("weight"))).alias("diagonal"),
        (SHRINKAGE + F.sum(F.col("n") * SHRINKAGE / F.col("weight"))).alias("scale")), "film_equations")
    # films with very many raters are kept in several parts
    parts = F.ceil(F.col("raters") / RATERS_TOGETHER).cast("int")
    large = materialize(films.where(F.col("raters") > RATERS_TOGETHER).select(F.col("id").alias("movieId"), parts.alias("parts")), "large_films")
    part = F.coalesce(F.pmod(F.hash("userId"), "parts"), F.lit(0)).alias("part")
    by_film = kept_by(pairs.join(large, "movieId", "left").select("movieId", part, "userId", "n"), "movieId", "part")

    def multiply(effects: DataFrame) -> DataFrame:
        """Each film's share in the equations, less what its users' effects take up of it."""
        known = effects.join(films.select("id", "ratings", "raters"), "id")
        sent = known.select(F.col("id").alias("movieId"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "value")
        taken = by_film.join(sent, ["movieId", "part"]).groupBy("userId").agg(F.sum(F.col("n") * F.col("value")).alias("taken"))
        shares = users.join(taken, "userId").select("userId", (F.col("taken") / F.col("weight")).alias("taken"))
        back = by_user.join(shares, "userId").groupBy(F.col("movieId").alias("id")).agg(F.sum(F.col("n") * F.col("taken")).alias("back"))
        return known.join(back, "id").select("id", ((F.col("ratings") + SHRINKAGE) * F.col("value") - F.col("back")).alias("value"))

    try:
        effects = solve_symmetric(films, multiply, tolerance=ACCURACY)
    finally:
        by_user.unpersist()
        by_film.unpersist()
    return films.join(effects, "id").select(F.col("id").alias("movieId"), "ratings", (F.lit(mean) + F.col("x")).alias("score"))

"""Large linear equations whose unknowns are the rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialize_observed


class NotConverged(RuntimeError):
    """The equations were not solved to the wanted accuracy within the allowed steps."""


def kept_by(links: DataFrame, *ends: str) -> DataFrame:
    """Links kept in memory or on local disk, dealt out by ``ends``.

    Joins and sums over these columns then leave the links where they are, in every step. A lost
    block is made again from the links' source.
    """
    conf = links.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan does not tell how its rows are dealt out
    try:
        return links.repartition(int(conf.get("spark.sql.shuffle.partitions")), *ends).persist()
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


def solve_symmetric(system: DataFrame, multiply: Callable[[DataFrame], DataFrame], tolerance: float,
                    max_steps: int = 1000) -> DataFrame:
    """Solve A x = b for a symmetric positive definite A, by conjugate gradients.

    ``system`` has one row per unknown: ``id``, ``b``, ``diagonal``, A's diagonal entry, and
    perhaps ``scale``. ``multiply`` takes a table (id, value) and returns A times that vector, in
    the same form. Returns (id, x), once no entry of b - A x, over its scale, is above ``tolerance``.

    Each step is one job that multiplies, and a small one that looks for the largest error. Its
    result is written as a table, so lost executors cost one step at most; only a few sums reach
    the driver.
    """
    over_diagonal = {"rr": "r * r / diagonal", "rq": "r * q / diagonal", "qq": "q * q / diagonal", "pq": "p * q"}
    scale = "scale" if "scale" in system.columns else "1D AS scale"
    state = system.selectExpr("id", "diagonal", scale, "CAST(0 AS DOUBLE) AS x", "CAST(b AS DOUBLE) AS r", "b / diagonal AS p")
    for _ in range(max_steps):
        worst = state.agg(F.max(F.abs("r") / F.col("scale"))).first()[0]
        if not worst or worst <= tolerance:
            return state.select("id", "x")
        image = multiply(state.select("id", F.col("p").alias("value"))).select("id", F.col("value").alias("q"))
        stored, sums = materialize_observed(state.join(image, "id"), "equations",
                                            {name: F.sum(F.expr(product)) for name, product in over_diagonal.items()})
        length = sums["rr"] / sums["pq"]
        # the next residuals' sum of squares follows from this step's sums
        after = max(sums["rr"] - 2 * length * sums["rq"] + length * length * sums["qq"], 0.0)
        r = F.col("r") - length * F.col("q")
        state = stored.select("id", "diagonal", "scale", (F.col("x") + length * F.col("p")).alias("x"), r.alias("r"),
                              (r / F.col("diagonal") + (after / sums["rr"]) * F.col("p")).alias("p"))
    raise NotConverged(f"an entry is still {worst} off after {max_steps} steps")

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialize


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest node among them and ``a``.

    With ``larger_only`` these are the neighbours above ``a`` (``a`` stays where it is);
    otherwise all listed neighbours and ``a`` itself move.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(smallest.select("a", F.col("root").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node in a link.

    ``links`` has two columns ``a`` and ``b`` of the same ordered type without nulls. Each
    pass brings the links of a component nearer to a star around its smallest node and
    takes two aggregations and joins; nothing but a count and a checksum reaches Spark's
    driver. The number of passes grows with the logarithm of the longest path. An empty
    table gives an empty result.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_smallest(both, larger_only=True)
        smaller = _toward_smallest(larger.where("b < a"), larger_only=False)
        links = materialize(smaller.where("b < a").distinct(), "links")
        found = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state:
            break
        state = found
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))

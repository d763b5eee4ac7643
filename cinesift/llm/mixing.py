"""Mixing sources to target weights by repeating and dropping whole documents.

The tokens of each source are summed up, the target sizes follow from the weights, and
target over size is a source's repetition rate. Every document is taken as many times as
the whole part of that rate says, and once more with the chance of the rest, decided by a
seeded hash of the document. So a rerun takes the same documents, and no document waits for
another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_RATE = 3.0
SEED = 20240229


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle`` in turn, over the sources by code point with null last.

    The input has one row per source, so a single task can number them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (place - 1) % cycle + 1)


def source_targets(weighted: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``, one row per source.

    The targets share the size of all sources by weight. None exceeds ``max_rate`` times its
    source; what is cut off goes to the others by weight, until all hold. With the sources in
    the order in which they reach that limit, sums over the ones before and after say
    which do.
    """
    room = F.col("source_size") * F.lit(float(max_rate))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    rows = weighted.withColumn("room", room)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("full", F.col("room") <= F.col("weight") * F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("room")).otherwise(F.least(F.col("room"), F.col("weight") * level))
    return rows.select("source", "source_size", "weight", target.alias("target"))


def targets_of(docs: DataFrame, size: Column, max_rate: float = MAX_RATE) -> DataFrame:
    """The targets for all sources of ``docs``, by cyclic weights."""
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    return materialize(source_targets(cyclic_weights(materialize(sizes, "source-sizes")), max_rate), "targets")


def copies(size: Column, target: Column, *identity: Column, seed: int = SEED) -> Column:
    """How many times a document is taken: the rate's whole part, and one more by chance.

    ``identity`` is what the draw hashes. The rate of an empty source is zero.
    """
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(docs: DataFrame, max_rate: float = MAX_RATE, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every row of ``docs``.

    Documents without a source form a source of their own, and rows without words have size
    zero. Rows with the same id and text are drawn alike. An empty table gives no rows.
    """
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size"),
                                    F.xxhash64("text").alias("text_hash")), "sized")
    targets = targets_of(sized, F.col("size"), max_rate).withColumnRenamed("source", "of_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("doc_id", "size", "source_size", "target", copies(
        F.col("source_size"), F.col("target"), F.col("doc_id"), F.col("text_hash"), seed=seed).alias("copies"))


def mix_sources(docs: DataFrame, max_rate: float = MAX_RATE, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the columns of ``docs``."""
    targets = targets_of(docs, word_count("text"), max_rate).select(
        F.col("source").alias("of_source"), "source_size", "target")
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    joined = whole.join(targets, F.col("doc.source").eqNullSafe(F.col("of_source")))
    times = copies(F.col("source_size"), F.col("target"), F.col("doc.doc_id"), F.xxhash64("doc.text"), seed=seed)
    return joined.select("doc", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select("doc.*")

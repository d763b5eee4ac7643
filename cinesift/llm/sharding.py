"""Balanced shards from a k-d tree over document metadata.

The tree starts with all documents and splits each part along the metadata dimension in which
it is widest, at the weighted median of document sizes, until every part is one shard. So
shards have nearly equal bytes and hold alike documents. Documents with equal metadata are
told apart by a hash of their text, so a split can go through the largest group.

A median takes two sums over all documents: by coordinate, and by hash inside the coordinate
that the median falls into. Only these sums meet in one task, never documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.session import materialize

ROW_BYTES = 8       # what a document takes besides its text
SCALE = 1 << 20     # coordinates are 0 to SCALE - 1 in every dimension
SLOT_GROUPS = 1024  # groups in which the documents of a shard are numbered

# Names have no order that matters, so a hash spreads them over the dimension.
DIMENSIONS = {
    "lang": "shiftrightunsigned(xxhash64(lang), 44)",
    "source": "shiftrightunsigned(xxhash64(source), 44)",
    "length": f"least({SCALE - 1}, CAST(log2(size) / 32 * {SCALE} AS BIGINT))",
}


def measure_documents(docs: DataFrame) -> DataFrame:
    """Size, checksum, tie-breaking hash and coordinates of every row; a null text counts as empty."""
    sized = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "lang", "source", (F.octet_length("text") + ROW_BYTES).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 44).alias("tie"))
    return sized.select("doc_id", "size", "text_crc32", "tie", *(F.expr(e).alias(k) for k, e in DIMENSIONS.items()))


def _nearest_cut(sums: DataFrame, place: str) -> DataFrame:
    """For each part the last ``place`` on the left, and what lies before the median's own place.

    ``sums`` has ``part``, ``place``, ``bytes``, ``before`` (bytes left of all of them) and ``aim``.
    """
    upto = Window.partitionBy("part").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    running = sums.withColumn("upto", F.col("before") + F.sum("bytes").over(upto))
    return running.groupBy("part").agg(
        F.min(F.when(F.col("upto") >= F.col("aim"), F.struct(F.col(place), (F.col("upto") - F.col("bytes")).alias("before")))).alias("median"),
        F.min_by(place, F.abs(F.col("upto") - F.col("aim"))).alias("cut"),
        F.min(F.abs(F.col("upto") - F.col("aim"))).alias("off"), F.min(place).alias("first"),
        F.first(F.abs(F.col("before") - F.col("aim"))).alias("off_without"))


def _split(rows: DataFrame) -> DataFrame:
    """Split every part that stands for several shards in two.

    ``part`` is the first shard of a part and ``shards`` their number.
    """
    spread = [F.struct((F.max(k) - F.min(k)).alias("width"), F.lit(k).alias("name")) for k in DIMENSIONS]
    parts = materialize(rows.where("shards > 1").groupBy("part", "shards").agg(
        F.sum("size").alias("total"), F.greatest(*spread)["name"].alias("along")).select(
        "part", "along", (F.col("total") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("aim")), "parts")
    coordinate = F.coalesce(*(F.when(F.col("along") == k, F.col(k)) for k in DIMENSIONS)).alias("place")
    placed = rows.join(parts, "part").select("part", "aim", "size", "tie", coordinate)
    coarse = placed.groupBy("part", "aim", "place").agg(F.sum("size").alias("bytes")).withColumn("before", F.lit(0))
    median = materialize(_nearest_cut(coarse, "place").select("part", "median.*"), "medians")
    fine = placed.join(median, ["part", "place"]).groupBy("part", "aim", "place", "before", "tie").agg(F.sum("size").alias("bytes"))
    at = materialize(_nearest_cut(fine, "tie").select("part", F.when(
        F.col("off_without") <= F.col("off"), F.col("first") - 1).otherwise(F.col("cut")).alias("cut")), "cuts")
    cuts = materialize(parts.select("part", "along").join(median.select("part", "place"), "part").join(at, "part")
                       .withColumnRenamed("part", "of").withColumnRenamed("place", "cut_place"), "splits")

    here = F.coalesce(*(F.when(F.col("along") == k, F.col(k)) for k in DIMENSIONS))
    right = F.coalesce((here > F.col("cut_place")) | ((here == F.col("cut_place")) & (F.col("tie") > F.col("cut"))), F.lit(False))
    left_shards = F.floor(F.col("shards") / 2).cast("int")
    moved = rows.join(cuts, F.col("part") == F.col("of"), "left")
    split = F.col("of").isNotNull()
    return moved.select(
        *(c for c in rows.columns if c not in ("part", "shards")),
        (F.col("part") + F.when(split & right, left_shards).otherwise(0)).cast("int").alias("part"),
        F.when(~split, F.col("shards")).when(right, F.col("shards") - left_shards).otherwise(left_shards).cast("int").alias("shards"))


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``shard`` of every row of ``docs``.

    Give the number of shards, or the bytes that one should hold. Sizes are UTF-8 bytes and
    ``ROW_BYTES``. Null names are a name of their own, repeated rows each get a place, and an
    empty table gives no rows.
    """
    rows = materialize(measure_documents(docs), "document-sizes")
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    rows = rows.withColumn("part", F.lit(0)).withColumn("shards", F.lit(shards))
    for _ in range(math.ceil(math.log2(shards))):
        rows = materialize(_split(rows), "parts")
    return rows.select("doc_id", "size", "text_crc32", F.col("part").alias("shard"))


def number_in_shards(assigned: DataFrame) -> DataFrame:
    """Add ``slot``, a number from 0 without gaps in each shard.

    Documents are numbered inside groups chosen by a hash, and the sizes of the groups before
    are added, so that no task needs a whole shard.
    """
    grouped = assigned.withColumn("slot_group", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_GROUPS)))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("shard", "slot_group").agg(F.count("*").alias("docs")).select(
        "shard", "slot_group", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "slot_group").orderBy("doc_id", "text_crc32"))
    return grouped.withColumn("place", place).join(offsets, ["shard", "slot_group"]).select(
        *assigned.columns, (F.col("offset") + F.col("place") - 1).alias("slot"))

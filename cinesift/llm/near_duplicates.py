"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits in four segments of 16. If two fingerprints differ in at most three
bits, then one segment is equal and some other one differs in at most one bit. So each
fingerprint gets, for every ordered pair of segments, keys made of the first segment as it is
and of the Golay codewords near the second. Two such fingerprints share a key, which a join
finds; the bits that really differ are then counted.

Equal fingerprints are joined as one, so copies never multiply. Fingerprints that differ only
inside one block of three bits are linked first, at most eight at a time. That brings dense
clusters together with few links, and the join then only reports links between clusters.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinesift.llm.components import connected_components
from cinesift.llm.golay import segment_keys
from cinesift.session import materialize

SEED = 42
SEGMENT_BITS, SEGMENTS = 16, 4
MAX_DISTANCE = 3
_SLICE = 1 << 17  # shingles hashed at a time, so that a very long text needs little memory


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text, as a signed 64-bit number; zero if it has no word.

    Words are what ASCII white space separates, with A-Z in lower case. Each shingle is
    hashed with XXH64; a bit is set if more than half of the hashes have it.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, _SLICE):
        part = words[start:min(start + _SLICE, last) + shingle_words - 1]
        shingles = [b" ".join(part)] if len(part) < shingle_words else map(
            b" ".join, zip(*(part[ahead:] for ahead in range(shingle_words)), strict=False))
        hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), dtype=np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``text_hash`` of every row; a null text counts as empty."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"), F.xxhash64("text").alias("text_hash"))


def _keys(prints: pd.Series, near: bool) -> pd.Series:
    """The keys of each fingerprint: its own ones, or those that close fingerprints have."""
    own, nearby = segment_keys(SEGMENT_BITS)
    bits = prints.to_numpy().view(np.uint64)
    segments = [(bits >> np.uint64(SEGMENT_BITS * i) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)
                for i in range(SEGMENTS)]
    columns = []
    for i in range(SEGMENTS):
        for j in range(SEGMENTS):
            if i != j:
                head = ((i * SEGMENTS + j) << 28 | segments[i] << 12)[:, None]
                codewords = nearby[segments[j]] if near else own[segments[j]][:, None]
                columns.append(np.where(codewords < 0, -1, head | codewords))
    table = np.concatenate(columns, axis=1) if len(bits) else np.zeros((0, 1), dtype=np.int64)
    return pd.Series([row[row >= 0] for row in table], dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def _own_keys(prints: pd.Series) -> pd.Series:
    return _keys(prints, near=False)


@F.pandas_udf(ArrayType(LongType()))
def _near_keys(prints: pd.Series) -> pd.Series:
    return _keys(prints, near=True)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a < b`` of different fingerprints with at most ``max_distance`` differing bits.

    ``prints`` has a column ``fingerprint`` without repeats. A pair may come several times,
    once for each key that it shares. Distances above three need longer keys and are refused.
    """
    return _close_pairs(prints.select("fingerprint", F.col("fingerprint").alias("cluster")), max_distance).select("a", "b")


def _close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Close fingerprints ``a < b`` of different clusters, with their clusters ``in_a`` and ``in_b``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}, not {max_distance}")
    own = prints.select(F.col("fingerprint").alias("a"), F.col("cluster").alias("in_a"), F.explode(_own_keys("fingerprint")).alias("key"))
    near = prints.select(F.col("fingerprint").alias("b"), F.col("cluster").alias("in_b"), F.explode(_near_keys("fingerprint")).alias("key"))
    # members of a key's largest cluster only meet those of other clusters, so that a dense cluster never meets itself
    largest = own.groupBy("key", "in_a").count().groupBy("key").agg(F.max_by("in_a", "count").alias("largest"), F.count("*").alias("clusters"))
    sought = F.when(F.col("in_b") == F.col("largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    near = near.join(largest, "key").where("clusters > 1 OR in_b <> largest").select("b", "in_b", "key", F.explode(sought).alias("in_largest"))
    own = own.join(largest, "key").select("a", "in_a", "key", (F.col("in_a") == F.col("largest")).alias("in_largest"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return own.join(near, ["key", "in_largest"]).where((F.col("a") < F.col("b")) & (F.col("in_a") != F.col("in_b")) & close)


def block_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a < b`` that connect all fingerprints which differ only inside one block of bits.

    A block has ``max_distance`` bits, so all that agree outside it are close to one another,
    and there are at most eight of them: each is linked to the smallest.
    """
    blocks = [sum(1 << bit for bit in range(start, min(start + max_distance, 64))) for start in range(0, 64, max_distance or 64)]
    outside = [F.col("fingerprint").bitwiseAND(F.lit(~block if block < 1 << 63 else ~(block - (1 << 64)))) for block in blocks]
    alike = prints.select("fingerprint", F.posexplode(F.array(*outside)).alias("block", "rest")).groupBy("block", "rest").agg(
        F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return alike.select("a", F.explode("all").alias("b")).where("a < b")


def fingerprint_components(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``node`` and ``root``, the smallest fingerprint that links reach, for every fingerprint.

    ``prints`` has a column ``fingerprint`` without repeats or nulls.
    """
    near = connected_components(block_links(prints, max_distance))
    clusters = materialize(prints.join(near, prints["fingerprint"] == near["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("cluster")), "fingerprint-clusters")
    joined = connected_components(_close_pairs(clusters, max_distance).select(
        F.least("in_a", "in_b").alias("a"), F.greatest("in_a", "in_b").alias("b")))
    return clusters.join(joined, clusters["cluster"] == joined["node"], "left").select(
        F.col("fingerprint").alias("node"), F.coalesce("root", "cluster").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint``, ``text_hash``, ``group`` and ``component_id``.

    ``group`` is a fingerprint that stands for all that links reach; ``component_id`` is the
    smallest ``doc_id`` among its documents, null if none has an id. Rows without words share
    the fingerprint zero. Repeated rows each come back; an empty table gives no rows.
    """
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = fingerprint_components(prints.select("fingerprint"), max_distance).select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))
    linked = materialize(prints.join(nodes, "fingerprint"), "linked-fingerprints")
    firsts = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(firsts, "group").select("fingerprint", "group", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "text_hash", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` with one of each group left: that with the smallest ``doc_id``.

    Rows without an id are only kept where no row of their group has one. Of rows that share
    id and text one stays. The columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    same = groups.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    first = same.groupBy("group").agg(F.min_by(F.struct("doc_id", "text_hash", "rows"), order).alias("first"))
    first = materialize(first.select("first.*"), "kept-documents")

    def kept(repeated: bool) -> DataFrame:
        ids = first.where(F.col("rows") > 1 if repeated else F.col("rows") == 1)
        found = docs["doc_id"].eqNullSafe(ids["doc_id"]) & (F.xxhash64(docs["text"]) == ids["text_hash"])
        return docs.join(ids, found, "left_semi")

    return kept(repeated=False).unionByName(kept(repeated=True).dropDuplicates(["doc_id", "text"]))

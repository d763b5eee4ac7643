"""Documents that hold passages of an evaluation set.

Passages are found in windows as long as an evaluation item. Each window gets a SimHash
fingerprint, and fingerprints within ``RADIUS`` bits of an item's are found through
``RADIUS + 1`` blocks of bits: two such fingerprints agree in at least one whole block. The
exact weighted similarity of the shingles then decides.

A window can only be similar to an item if they share a shingle, and moving its start to the
first shared shingle loses none of them. So only windows that start at some item's shingle get
a fingerprint.

Everything here is column expressions. Shingles have five words of letters and digits in
lower case. A text with fewer words is one shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Fingerprints of texts with this similarity differ in about 10 of 64 bits, at times in 20 or more.
RADIUS = 24
# Up to so many item shingles (about 100 MB in memory) are sent to every executor; more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000

_BLOCKS = [(64 * i // (RADIUS + 1), 64 * (i + 1) // (RADIUS + 1)) for i in range(RADIUS + 1)]

_WORDS = r"filter(split(regexp_replace(lower(text), '[^\\p{L}\\p{N}]+', ' '), ' '), w -> w <> '')"


def _shingles(n: int) -> str:
    return (f"CASE WHEN size(words) >= {n} THEN transform(sequence(1, size(words) - {n - 1}), i -> xxhash64(slice(words, i, {n})))"
            " WHEN size(words) > 0 THEN array(xxhash64(words)) ELSE array() END")


def _fingerprint(shingles: str) -> str:
    """A bit is set if more than half of the shingles have it."""
    return (f"aggregate(sequence(0, 63), 0L, (f, bit) -> f | shiftleft(CAST(2 * aggregate({shingles}, 0, "
            f"(n, h) -> n + getbit(h, bit)) > size({shingles}) AS BIGINT), bit))")


def _numbered(shingles: str) -> str:
    """Repeats made distinct by their number, so that sets of them weigh every repeat.

    In order, a shingle's number is its distance from the first one like it. Without repeats all are 0.
    """
    in_order = f"aggregate(array(array_sort({shingles})), CAST(NULL AS ARRAY<BIGINT>), (x, s) -> transform(s, (h, i) -> xxhash64(h, i + 1 - array_position(s, h))))"
    return (f"IF(size(array_distinct({shingles})) = size({shingles}), transform({shingles}, h -> xxhash64(h, 0L)), {in_order})")


def _block(column: str, first: int, end: int) -> str:
    return f"shiftrightunsigned({column}, {first}) & {(1 << (end - first)) - 1}L"


def _blocks(column: str) -> str:
    return "array(" + ", ".join(f"struct({i} AS block, {_block(column, *b)} AS bits)" for i, b in enumerate(_BLOCKS)) + ")"


def _with_shingles(texts: DataFrame, n: int, *keep: str) -> DataFrame:
    return texts.selectExpr(*keep, f"{_WORDS} AS words").selectExpr(
        *(k.split(" AS ")[-1] for k in keep), f"{_shingles(n)} AS shingles")


def _marks(anchors: DataFrame, count: int) -> tuple[Column, int]:
    """A constant array of 64-bit words with a bit for every item shingle, and its bits less one.

    It grows with the items up to 4 MB. It only spares the join from shingles that no item
    has, so a bit that stands for several shingles does no harm.
    """
    words = min(1 << 19, max(1 << 10, 1 << count.bit_length()))
    place = F.shiftrightunsigned(F.col("anchor").bitwiseAND(F.lit(64 * words - 1)), 6).alias("place")
    table = [0] * words
    for row in anchors.groupBy(place).agg(F.expr("bit_or(shiftleft(1L, CAST(anchor & 63L AS INT)))").alias("bits")).toLocalIterator():
        table[row.place] = row.bits
    # Spark folds this into one constant; a list of numbers would take it long to analyse
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>"), 64 * words - 1


def find_passages(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Every document and item that share a passage, with the best window of each pair.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. The result
    has ``doc_id``, ``text_hash`` (of the document's text), ``item_id``, ``similarity`` and
    ``start`` (the window's first word, from 0). Null and empty texts match nothing, repeated
    rows give one row, and an empty table on either side gives an empty result.
    """
    known = materialize(_with_shingles(items, shingle_words, "item_id").selectExpr(
        "item_id", f"{_numbered('shingles')} AS item_shingles", "shingles", f"{_fingerprint('shingles')} AS item_print"), "items")
    known = known.where("size(shingles) > 0")
    anchors = materialize(known.selectExpr("explode(shingles) AS anchor", "size(shingles) AS length").distinct(), "item-shingles")
    count, longest = anchors.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(1))).first()
    marks, mask = _marks(anchors, count)
    if count <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)

    # explode_outer, because Spark would evaluate the whole array once more to skip empty ones
    hashed = _with_shingles(docs, shingle_words, "doc_id", "xxhash64(text) AS text_hash")
    marked = hashed.select("doc_id", "text_hash", "shingles", F.filter(
        F.when(F.size("shingles") > 0, F.sequence(F.lit(1), F.size("shingles"))),
        lambda i: F.getbit(marks[F.shiftrightunsigned(F.col("shingles")[i - 1].bitwiseAND(F.lit(mask)), 6).cast("int")],
                           F.col("shingles")[i - 1].bitwiseAND(F.lit(63)).cast("int")) == 1).alias("starts"))
    # each window is cut out after the rows are split, so that long texts never stand in one row many times
    places = marked.selectExpr("doc_id", "text_hash", "shingles", "starts", "posexplode_outer(starts) AS (place, i)").selectExpr(
        "doc_id", "text_hash", "i - 1 AS start", "shingles[i - 1] AS shingle", f"slice(shingles, i, {longest}) AS ahead",
        f"slice(starts, place + 1, {longest}) AS known")
    # a similar window shares so many shingles with the item, and each of them is some item's
    least = f"CAST(ceil({min_similarity}D / (1 + {min_similarity}D) * (least(length, size(ahead)) + length) - 1e-6) AS INT)"
    windows = places.join(anchors, F.col("shingle") == F.col("anchor")).where(
        f"size(known) >= {least} AND get(known, {least} - 1) <= start + length").selectExpr(
        "doc_id", "text_hash", "start", "anchor", "slice(ahead, 1, length) AS window")
    windows = materialize(windows.selectExpr("*", f"{_fingerprint('window')} AS print", "monotonically_increasing_id() AS window_id"), "windows")

    differ = "(print ^ item_print)"
    first_equal = " ".join(f"WHEN {_block(differ, *b)} = 0 THEN {i}" for i, b in enumerate(_BLOCKS))
    left = windows.selectExpr("window_id", "anchor", "print", f"inline({_blocks('print')}) AS (block, bits)")
    # windows start at a shingle of their item, so only items with that shingle are compared
    right = known.selectExpr("item_id", "item_print", "explode(array_distinct(shingles)) AS item_anchor").selectExpr(
        "item_id", "item_print", "item_anchor", f"inline({_blocks('item_print')}) AS (item_block, item_bits)")
    # a pair that agrees in several blocks is taken at the first one only
    close = F.expr(f"anchor = item_anchor AND block = item_block AND bits = item_bits AND bit_count{differ} <= {RADIUS} AND block = CASE {first_equal} END")
    candidates = left.join(right, close).select("window_id", "item_id").join(windows, "window_id")

    shared = "size(array_intersect(numbered, item_shingles))"
    scored = candidates.join(known.select("item_id", "item_shingles"), "item_id").selectExpr(
        "doc_id", "text_hash", "item_id", "start", f"{_numbered('window')} AS numbered", "item_shingles").selectExpr(
        "doc_id", "text_hash", "item_id", "start", f"{shared} / (size(numbered) + size(item_shingles) - {shared}) AS similarity")
    return (scored.groupBy("doc_id", "text_hash", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .where(F.col("best.similarity") >= min_similarity)
            .select("doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.back")).alias("start")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``, with the columns of ``docs``."""
    found = materialize(find_passages(docs, items).select("doc_id", "text_hash").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")

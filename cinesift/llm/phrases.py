"""Phrases whose words come together far more often than apart.

Texts are cut into chunks where their own words say so: after every three words whose hash ends
in zeros. The next chunk starts with these three words again. So equal passages give equal chunks
wherever they stand, a chunk is never the start of another cut elsewhere, and each phrase of up
to four words lies whole in some chunk. The distinct chunks and how often each occurs are then all
that is counted. A phrase belongs to the chunk in which its last word lies behind the overlap,
and so is counted once.

Phrases are counted by growing length. One can only be frequent if both phrases of one word less
in it are, which a table of bits tells. Its size is bounded: a bit that stands for several phrases
lets a rare phrase pass, which the exact count at the end sorts out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.session import materialize

MAX_WORDS = 4
OVERLAP = MAX_WORDS - 1
CHUNK_WORDS = 16        # mean distance of cuts within a piece of text
MIN_COUNT = 30
COVERED_PERCENT = 80    # a phrase is dropped if a longer one has this share of its occurrences
SLICE_BYTES = 1 << 22   # text that a Python worker looks at together
MAX_BITS = 1 << 28      # 32 MB

# Pieces end at these characters. All become a full stop, tabs a space, and A-Z lower case.
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_SEPARATORS + b"\t" + bytes(range(65, 91)), b"." * len(_SEPARATORS) + b" " + bytes(range(97, 123)))
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _joined(head: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all words but the last, and of the last word."""
    mixed = (head * _FACTOR + last) * _MIX
    return mixed ^ (mixed >> np.uint64(31))


class Tokens(NamedTuple):
    """Words in a row, a full stop between the pieces they belong to."""

    words: list[bytes]
    codes: np.ndarray   # equal for equal words
    hashes: np.ndarray
    stop: np.ndarray


def _tokens(lang: str, text: bytes) -> Tokens:
    words = text.replace(b".", b" . ").split()
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = np.append(coded.dictionary.to_numpy(zero_copy_only=False), lang.encode())
    hashes = pd.util.hash_array(distinct, categorize=False)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Tokens(words, codes, _joined(hashes[-1:], hashes[:-1])[codes], (distinct[:-1] == b".")[codes])


def _by_lang(rows: Iterator[tuple[str, bytes, object]]) -> Iterator[tuple[str, list[bytes], list]]:
    """Texts of one language with their values, about SLICE_BYTES at a time."""
    waiting: dict[str, tuple[list, list]] = {}
    sizes: dict[str, int] = {}
    for lang, text, value in rows:
        texts, values = waiting.setdefault(lang, ([], []))
        texts.append(text)
        values.append(value)
        sizes[lang] = sizes.get(lang, 0) + len(text)
        if sizes[lang] >= SLICE_BYTES:
            del waiting[lang], sizes[lang]
            yield lang, texts, values
    for lang, (texts, values) in waiting.items():
        yield lang, texts, values


def cut_chunks(lang: str, texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The chunks of texts, and whether each starts a piece; ``_PLAIN`` has been applied to the texts."""
    found = _tokens(lang, b".".join([b"", *texts, b""]))
    stop, h = found.stop, found.hashes
    trigger = np.zeros(len(stop), dtype=bool)
    if len(stop) > OVERLAP:
        window = _joined(_joined(h[:-2], h[1:-1]), h[2:])
        whole = ~(stop[:-2] | stop[1:-1] | stop[2:])
        trigger[2:] = whole & (window % np.uint64(CHUNK_WORDS) == 0)
    after = np.append(stop[1:], True)
    cuts = np.flatnonzero(trigger & ~after)
    first = np.flatnonzero(~stop & np.insert(stop[:-1], 0, True))
    last = np.flatnonzero(~stop & after)
    # a piece's first chunk comes before one that starts at the same word
    starts = np.sort(np.concatenate([first * 2, (cuts - OVERLAP + 1) * 2 + 1]))
    ends = np.sort(np.concatenate([cuts, last])) + 1
    words = found.words
    return [b" ".join(words[a:b]) for a, b in zip((starts >> 1).tolist(), ends.tolist(), strict=True)], starts % 2 == 0


def chunk_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``chunk``, ``opens`` (it starts a piece) and ``times`` of every distinct chunk."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang, text.as_buffer().to_pybytes().translate(_PLAIN), None) for batch in batches
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        for lang, texts, _ in _by_lang(rows):
            chunks, opens = cut_chunks(lang, texts)
            yield pa.record_batch({"lang": pa.repeat(lang, len(chunks)), "chunk": pa.array(chunks, pa.binary()), "opens": pa.array(opens)})

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(parse, "lang string, chunk binary, opens boolean")
            .groupBy("lang", "chunk", "opens").agg(F.count("*").alias("times")))


class Frequent:
    """A table of bits that has one for every frequent phrase of a length."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has the frequent phrases' hashes in ``hash``. What reaches the driver is bounded by MAX_BITS."""
        size = min(MAX_BITS, max(1 << 16, 16 << hashes.count().bit_length()))
        place = F.col("hash").bitwiseAND(F.lit(size - 1))
        words = hashes.groupBy(F.shiftrightunsigned(place, 6).alias("place")).agg(
            F.expr("bit_or(shiftleft(1L, CAST(hash & 63L AS INT)))").alias("bits")).toArrow()
        table = np.zeros(size // 64, dtype=np.uint64)
        table[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
        self._table = hashes.sparkSession.sparkContext.broadcast(table)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        table = self._table.value
        words = table[(hashes >> np.uint64(6)) & np.uint64(len(table) - 1)]
        return (words >> (hashes & np.uint64(63))) & np.uint64(1) == 1


class Windows:
    """Phrases of growing length over the chunks of one language."""

    def __init__(self, lang: str, chunks: list[bytes], marks: list[tuple[bool, int]]):
        self.tokens = _tokens(lang, b".".join([*chunks, b""]))
        stops = np.flatnonzero(self.tokens.stop)
        lengths = np.diff(stops, prepend=-1)
        place = np.arange(len(self.tokens.codes)) - np.repeat(stops - lengths + 1, lengths)
        opens, times = (np.repeat(np.array(x), lengths) for x in zip(*marks, strict=True))
        self.place, self.times = np.where(self.tokens.stop, -1, place), times
        self.counted = opens | (place >= OVERLAP)
        self.hashes, self.words = self.tokens.hashes, 1
        self.ids = self.tokens.codes                # equal for equal phrases, exactly
        self.here = self.place >= 0                 # a phrase that may be frequent ends here

    def lengthen(self, frequent: Frequent) -> None:
        """Go on to phrases of one word more, of which both shorter ones are in ``frequent``."""
        known = self.here & frequent.has(self.hashes)
        longer = np.zeros_like(known)
        longer[1:] = known[1:] & known[:-1] & (self.place[1:] >= self.words)
        ends = np.flatnonzero(longer)
        hashes, ids = np.zeros_like(self.hashes), np.full(len(known), -1)
        hashes[ends] = _joined(self.hashes[ends - 1], self.tokens.hashes[ends])
        pairs = self.ids[ends - 1] * (self.tokens.codes.max(initial=0) + 1) + self.tokens.codes[ends]
        ids[ends] = np.unique(pairs, return_inverse=True)[1]
        self.hashes, self.ids, self.here, self.words = hashes, ids, longer, self.words + 1

    def keep(self, frequent: Frequent) -> None:
        """Go on with only those phrases that are in ``frequent``."""
        self.here = self.here & frequent.has(self.hashes)

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct phrase ends for the first time, and its occurrences."""
        ends = np.flatnonzero(self.here & self.counted)
        _, first, group = np.unique(self.ids[ends], return_index=True, return_inverse=True)
        return ends[first], np.bincount(group, weights=self.times[ends], minlength=len(first)).astype(np.int64)

    def phrases(self, ends: np.ndarray) -> list[bytes]:
        words, n = self.tokens.words, self.words
        return [b" ".join(words[e - n + 1:e + 1]) for e in ends.tolist()]


def _count(chunks: DataFrame, shorter: list[Frequent], lengths: range, named: bool) -> DataFrame:
    """Occurrences of phrases with as many words as ``lengths`` has: by name, or else by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang, chunk, mark) for batch in batches for lang, chunk, *mark in zip(
            *(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns), strict=True))
        for lang, texts, marks in _by_lang(rows):
            windows = Windows(lang, texts, marks)
            for n in range(1, lengths.stop):
                if n > 1:
                    windows.lengthen(shorter[min(n - 2, len(shorter) - 1)])
                if n in lengths:
                    if n <= len(shorter):  # what is frequent among these is known already
                        windows.keep(shorter[n - 1])
                    ends, sums = windows.totals()
                    key = ({"lang": pa.repeat(lang, len(ends)), "phrase": pa.array(windows.phrases(ends), pa.binary())} if named
                           else {"hash": pa.array(windows.hashes[ends].view(np.int64))})
                    yield pa.record_batch({**key, "n": pa.array(sums)})

    keys = ["lang", "phrase"] if named else ["hash"]
    schema = "lang string, phrase binary, n long" if named else "hash long, n long"
    return chunks.select("lang", "chunk", "opens", "times").mapInArrow(count, schema).groupBy(*keys).agg(F.sum("n").alias("n"))


def _word_hashes(words: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, names = (pd.util.hash_array(np.array([x.encode() if isinstance(x, str) else x for x in c.to_pylist()], dtype=object), categorize=False)
                            for c in batch.columns)
            yield pa.record_batch({"hash": pa.array(_joined(langs, names).view(np.int64))})
    return words.select("lang", "phrase").mapInArrow(hashed, "hash long")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with at least ``min_count`` occurrences, and all words of each language.

    The first table has ``lang``, ``phrase`` and ``n``; the second ``lang`` and ``total``.
    """
    chunks = materialize(chunk_counts(docs), "chunks")
    words = materialize(_count(chunks, [], range(1, 2), named=True), "words")
    often = f"n >= {min_count}"
    frequent = [Frequent(_word_hashes(words.where(often)))]
    for n in range(2, MAX_WORDS):
        frequent.append(Frequent(materialize(_count(chunks, frequent, range(n, n + 1), named=False).where(often).select("hash"), "frequent")))
    longer = _count(chunks, frequent, range(2, MAX_WORDS + 1), named=True)
    found = materialize(words.where(often).unionByName(longer.where(often)).withColumn("phrase", F.col("phrase").cast("string")), "phrases")
    return found, words.groupBy("lang").agg(F.sum("n").alias("total"))


def find_phrases(docs: DataFrame, per_lang: int, min_count: int = MIN_COUNT) -> DataFrame:
    """Each language's ``per_lang`` phrases of two to four words that hold together best.

    ``docs`` has ``text`` and ``lang``, null for unknown ('und'). A phrase lies between
    punctuation marks and line ends, A-Z in lower case. Where it is cut in two, its score is
    2,000,000 times its count ``a`` by those of both parts, ``l`` and ``r``; the cut with the lowest score
    counts. A phrase is left out if most of its occurrences lie in one longer phrase. ``n`` is
    the number of all words of the language. Null and empty texts have no phrases, repeated rows
    count each time, and an empty table gives no rows.
    """
    counts, totals = phrase_counts(docs, min_count)
    phrases = counts.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1").withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .selectExpr("*", "substring_index(phrase, ' ', k) AS head", "substring_index(phrase, ' ', k - size) AS tail")
            .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
            .withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div CAST(l + r AS DECIMAL(20, 0))")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # every shorter phrase of two words or more within a phrase, once for each place
    inner = phrases.where("size > 2").selectExpr("lang", "a", "split(phrase, ' ') AS words", "explode(sequence(2, size - 1)) AS length").selectExpr(
        "lang", "a", "words", "length", "explode(sequence(1, size(words) - length + 1)) AS start").selectExpr(
        "lang", "a", "array_join(slice(words, start, length), ' ') AS phrase")
    covering = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {COVERED_PERCENT} * CAST(a AS DECIMAL(20, 0))")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= per_lang)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")

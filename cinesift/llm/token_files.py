"""Token ids of documents in compact binary files.

``write_token_files`` encodes every whole text and writes the ids in ascending document
order. A file is a row of chunks; each chunk ends with a newline byte and holds

    the header        8 unsigned 64-bit numbers: format mark, partition, ids before the
                      chunk in its partition, documents, ids, blocks, words, escapes
    document table    ids as signed 64-bit numbers, one byte each that is 1 where the
                      document id is null, and token counts as unsigned 64-bit numbers
    block offsets     the first word of every block, unsigned 32-bit
    words, escapes    Simple-8b words and escaped values, unsigned 64-bit

all little-endian. The files are written and read through Spark's own file sources, so any
store that Spark can reach will do, and a lost executor's files are written again.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm import simple8b
from cinesift.session import materialize

MARK = int.from_bytes(b"S8BIDS01", "little")
CHUNK_IDS = 1 << 20          # a chunk is closed once it has this many ids
CHUNKS_PER_FILE = 32         # bounds a file to about 80 MB, since readers take files whole
REMEMBERED_WORDS = 1 << 19   # encoded words that a Python worker keeps twice at most


class _Gap(Exception):
    """A text has white space beside a space, where words can't be told apart simply."""


# Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes
# as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {byte: chr(256 + place) for place, byte in enumerate(x for x in range(256) if x not in _VISIBLE)}


def _across_cuts(special: str) -> bool:
    """Whether a special token could lie across the places where words are cut."""
    return special.isalpha() or not special.strip(punctuation) or len(special.split()) != 1


class _EncodedWords(dict):
    """Ids of each word with the space before it, encoded when first asked for.

    Once full, it starts afresh and takes words that are asked for again from what it had.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._model, self._before = tokenizer, tokenizer.model, {}
        self._marks = lru_cache(1 << 12)(self.whole)
        self._newline = self.whole("\n")

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Gap
        if len(self) >= REMEMBERED_WORDS:
            self._before = dict(self)
            self.clear()
        ids = self[word] = self._before.get(word) or self._cut(word)
        return ids

    def whole(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer's own rules."""
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _cut(self, word: str) -> bytes:
        """Ids of a word that may have line breaks in it, where the tokenizer cuts."""
        first, *lines = word.split("\n")
        if not lines:
            return self._encode(word, " ")
        if any(not x or x[0].isspace() or x[-1].isspace() for x in (first, *lines)):
            return self.whole(" " + word)
        return self._newline.join([self[first], *(self._encode(x, "") for x in lines)])

    def _encode(self, word: str, space: str) -> bytes:
        """Ids of a word without white space in it, after a space or at the start of a line."""
        letters = word.rstrip(punctuation)
        if not letters.isalpha():
            return self.whole(space + word)
        if letters != word:  # the tokenizer cuts between letters and marks
            return (self[letters] if space else self._encode(letters, "")) + self._marks(word[len(letters):])
        # the tokenizer would not cut letters, so its model can take them directly
        named = space + word
        named = named.replace(" ", _BYTE_NAMES[32]) if word.isascii() else named.encode().decode("latin-1").translate(_BYTE_NAMES)
        return array("I", [x.id for x in self._model.tokenize(named)]).tobytes()


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` file; ids come back as uint32 bytes.

    Byte-level tokenizers always cut a text before a space that stands between two words,
    and encode what lies between the cuts independently. So each distinct word is encoded
    once and remembered. Texts with wider gaps, and other tokenizers, go through whole.
    The string of a special token in a text becomes that token, as the library has it.
    Tokenizers with special tokens that are only letters, only marks or hold white space
    also take texts whole, since such tokens could lie across the cuts.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        parts = json.loads(tokenizer.to_str())
        splitter = parts["pre_tokenizer"] or {}
        self._by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                         and not splitter.get("add_prefix_space") and not parts["normalizer"]
                         and not any(_across_cuts(x["content"]) for x in parts["added_tokens"]))
        self._words = _EncodedWords(tokenizer)

    def __call__(self, text: str) -> bytes:
        whole = self._words.whole
        if not self._by_word:
            return whole(text)
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return whole(text)
        try:
            return whole(first) + b"".join(map(self._words.__getitem__, words))
        except _Gap:
            return whole(text)


_encoders: dict[str, TextEncoder] = {}


def _encoder(tokenizer_path: str) -> TextEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = TextEncoder(tokenizer_path)
    return _encoders[tokenizer_path]


def pack_chunk(partition: int, before: int, doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One chunk of a file."""
    coded = simple8b.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
    header = [MARK, partition, before, len(doc_ids), coded.size, len(coded.block_starts), len(coded.words), len(coded.escapes)]
    return b"".join([
        np.array(header, dtype="<u8").tobytes(),
        np.array([x or 0 for x in doc_ids], dtype="<i8").tobytes(),
        bytes(x is None for x in doc_ids),
        np.array([len(x) // 4 for x in ids], dtype="<u8").tobytes(),
        coded.block_starts.astype("<u4").tobytes(), coded.words.astype("<u8").tobytes(), coded.escapes.astype("<u8").tobytes(),
    ])


def unpack_chunks(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Partition, ids before it, document ids, null marks, token counts and ids of each chunk."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, dtype=kind, count=count, offset=at)
        at += found.nbytes
        return found

    while at < len(content):
        mark, partition, before, docs, size, blocks, words, escapes = map(int, take("<u8", 8))
        if mark != MARK:
            raise ValueError(f"no token chunk at byte {at - 64}")
        doc_ids, missing, counts = take("<i8", docs), take("u1", docs), take("<u8", docs)
        starts = take("<u4", blocks)
        coded = simple8b.Coded(size, take("<u8", words), starts, take("<u8", escapes))
        yield partition, before, doc_ids, missing, counts, simple8b.decode(coded)
        at += 1  # the newline


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode ``text`` of every row and write the ids, each document closed by ``end_id``.

    Rows are ordered by ``doc_id``, null first; rows with the same id by their text. A null
    text counts as empty. ``path`` must be a new folder.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition = _encoder(tokenizer_path), TaskContext.get().partitionId()
        doc_ids, ids, size, before = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                ids.append(encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= CHUNK_IDS:
                    yield pa.record_batch({"chunk": pa.array([pack_chunk(partition, before, doc_ids, ids)], pa.binary())})
                    doc_ids, ids, size, before = [], [], 0, before + size
        if doc_ids:
            yield pa.record_batch({"chunk": pa.array([pack_chunk(partition, before, doc_ids, ids)], pa.binary())})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # the text writer puts out the bytes as they are and a newline after each row
    (ordered.mapInArrow(chunks, "chunk binary").select(F.col("chunk").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", CHUNKS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``partition``, ``start_in_partition``, ``n_tokens``, ``ids``.

    ``ids`` are unsigned 32-bit little-endian numbers in a binary value. Partitions follow
    each other in the order of the documents.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for partition, before, doc_ids, missing, counts, ids in unpack_chunks(memoryview(content.as_buffer())):
                    ends = np.cumsum(counts.astype(np.int64))
                    starts = ends - counts.astype(np.int64)
                    data = ids.astype("<u4").tobytes()
                    yield pa.record_batch({
                        "doc_id": pa.array(doc_ids, pa.int64(), mask=missing.astype(bool)),
                        "partition": pa.array(np.full(len(doc_ids), partition), pa.int64()),
                        "start_in_partition": pa.array(starts + before, pa.int64()),
                        "n_tokens": pa.array(counts.astype(np.int64), pa.int64()),
                        "ids": pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    })

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(documents, "doc_id long, partition long, start_in_partition long, n_tokens long, ids binary")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole row of ids, with a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as unsigned 32-bit little-endian numbers).
    """
    docs = materialize(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-index")
    # one row per written partition, so one task can add them up
    sizes = docs.groupBy("partition").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("partition", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return docs.join(offsets, "partition").select(
        "doc_id", (F.col("offset") + F.col("start_in_partition")).alias("start"), "n_tokens", "ids_crc32")

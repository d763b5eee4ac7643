"""Fingerprints that tell how much of one document another holds, however unequal their lengths.

Every shingle of a text has a hash below 2^48. The fingerprint keeps those below a fixed share of
that range. So the same shingles are kept in every text, fingerprints of parts merge into that of
the whole, and the shingles that two fingerprints share estimate those that the texts share. The smallest
hash is always kept, so that a short text has a fingerprint too.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

SHINGLE_WORDS = 5
KEPT_SHARE = 8          # one hash in eight is kept
HASH_BITS = 48          # eight characters of base64 each
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The shingle hashes of a text, with repeats. Words are what ASCII white space separates, A-Z in lower case.

    Fewer words than a shingle has are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    length = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for place in range(length):
        shingles = (shingles + hashes[place:place + len(shingles)]) * _FACTOR
    shingles = (shingles ^ (shingles >> np.uint64(32))) * _MIX
    return shingles >> np.uint64(64 - HASH_BITS)


def _kept(hashes: np.ndarray) -> np.ndarray:
    """Of some hashes those that a fingerprint keeps, ascending and each once."""
    small = hashes[hashes < (1 << HASH_BITS) // KEPT_SHARE]
    return np.unique(small) if len(small) or not len(hashes) else hashes.min(keepdims=True)


def _written(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def _read(fingerprint: str | None) -> np.ndarray:
    found = np.frombuffer(base64.b64decode(fingerprint or ""), dtype=np.uint8).reshape(-1, 6)
    return np.pad(found, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


@lru_cache(maxsize=8)
def fingerprint(text: str | None) -> str:
    """A text's fingerprint; empty without words. The last few are remembered, as neighbours often share texts."""
    return _written(_kept(shingle_hashes(text)))


def merged(one: str | None, other: str | None) -> str:
    """The fingerprint of two texts' shingles together."""
    return _written(_kept(np.union1d(_read(one), _read(other))))


def containment(one: str | None, other: str | None) -> float:
    """Estimated share of the smaller text's shingles that the other has; 1 for equal fingerprints."""
    if (one or "") == (other or ""):
        return 1.0
    a, b = _read(one), _read(other)
    smaller = min(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / smaller if smaller else 0.0


@F.pandas_udf(ArrayType(StringType()))
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(lambda row: [fingerprint(x) for x in row])


@F.pandas_udf(DoubleType())
def containment_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """``containment`` of two fingerprint columns."""
    return pd.Series([containment(a, b) for a, b in zip(one, other, strict=True)], dtype="float64")


def with_fingerprints(docs: DataFrame, columns: dict[str, str | Column]) -> DataFrame:
    """``docs`` with a fingerprint for each text column, as {new column: text}.

    Null and empty texts have an empty fingerprint, equal texts equal ones. Repeated rows each
    come back, and an empty table gives no rows.
    """
    texts = F.array(*(F.col(t) if isinstance(t, str) else t for t in columns.values()))
    found = docs.select("*", _fingerprints(texts).alias("_found"))
    return found.select(*docs.columns, *(F.col("_found")[i].alias(name) for i, name in enumerate(columns)))

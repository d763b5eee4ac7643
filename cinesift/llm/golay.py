"""The binary Golay code of length 23, used to find keys that close bit strings share.

Every 23-bit word lies within 3 bits of exactly one of the 4,096 codewords. Two words that
differ in one bit decode either to the same codeword, or to codewords that are found again
when that bit is flipped. Shorter segments count as words whose upper bits are zero.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LENGTH, CHECK_BITS, RADIUS = 23, 11, 3


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, as a polynomial over two elements, by the generator."""
    rest = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


@cache
def _errors() -> np.ndarray:
    """The error pattern of at most three bits that each syndrome stands for."""
    patterns = np.array([sum(1 << bit for bit in bits)
                         for weight in range(RADIUS + 1) for bits in combinations(range(LENGTH), weight)])
    table = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    table[_syndromes(patterns)] = patterns
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each word."""
    words = np.asarray(words, dtype=np.int64)
    return (words ^ _errors()[_syndromes(words)]) >> CHECK_BITS


@cache
def segment_keys(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices for every segment of ``bits`` bits.

    The first array has the index of the segment's own codeword. Each row of the second has
    the indices of the segment and of all segments one bit away, each index once, filled up
    with -1. For segments a and b that differ in at most one bit, the index of a is in the
    row of b.
    """
    segments = np.arange(1 << bits)
    own = codeword_index(segments)
    near = np.sort(np.stack([own, *(own[segments ^ (1 << bit)] for bit in range(bits))], axis=1), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = -np.sort(-near, axis=1)
    return own, near[:, :int((near >= 0).sum(axis=1).max())]

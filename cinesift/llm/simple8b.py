"""Simple-8b coding of integer arrays, vectorised over blocks.

A 64-bit word holds a 4-bit selector and 60 bits of values; the selector says how many
values share the word and how wide each is. Blocks of ``BLOCK`` values are coded on their
own, and the word offset of every block is kept, so that any block can be decoded without
the ones before it. A value wider than 60 bits is an escape: its word holds the value's
position in a separate list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
ESCAPE = 0
# values per word by selector; each value has 60 // count bits. Selector 0 is the escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_LONGEST = int(COUNTS.max())


class Coded(NamedTuple):
    """Coded values: the words, the first word of every block, and the escaped values."""

    size: int
    words: np.ndarray
    block_starts: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> Coded:
    """Pack non-negative integers; as many as fit go into each word."""
    values = np.asarray(values, dtype=np.uint64)
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        empty = np.zeros(0, dtype=np.uint64)
        return Coded(0, empty, np.zeros(0, dtype=np.uint32), empty)
    # every block is followed by zeros, so that its last word may be partly filled
    padded = np.zeros((blocks, BLOCK + _LONGEST), dtype=np.uint64)
    full = len(values) // BLOCK
    padded[:full, :BLOCK] = values[:full * BLOCK].reshape(full, BLOCK)
    if full < blocks:
        padded[full, :len(values) - full * BLOCK] = values[full * BLOCK:]
    flat = padded.ravel()
    selectors = _selectors(flat)

    lengths = np.full(blocks, BLOCK)
    lengths[-1] = len(values) - (blocks - 1) * BLOCK
    base = np.arange(blocks) * padded.shape[1]
    at, steps = np.zeros(blocks, dtype=np.int64), []
    active = np.arange(blocks)
    while len(active):
        here = base[active] + at[active]
        steps.append((active, here))
        at[active] += COUNTS[selectors[here]]
        active = active[at[active] < lengths[active]]
    owner = np.concatenate([s[0] for s in steps])
    order = np.argsort(owner, kind="stable")
    starts = np.concatenate([s[1] for s in steps])[order]
    block_starts = np.searchsorted(owner[order], np.arange(blocks)).astype(np.uint32)

    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    escaped = chosen == ESCAPE
    escapes = flat[starts[escaped]]
    words[escaped] |= np.arange(len(escapes), dtype=np.uint64)
    for selector in np.unique(chosen[~escaped]):
        rows = np.flatnonzero(chosen == selector)
        firsts, packed = starts[rows], words[rows]
        for place in range(COUNTS[selector]):
            packed |= flat[firsts + place] << np.uint64(place * (60 // COUNTS[selector]))
        words[rows] = packed
    return Coded(len(values), words, block_starts, escapes)


def _selectors(flat: np.ndarray) -> np.ndarray:
    """The selector that packs most values from each position of the blocks on."""
    selectors = np.zeros(len(flat), dtype=np.uint8)
    for selector in range(1, len(COUNTS)):
        fits = flat < np.uint64(1 << (60 // int(COUNTS[selector])))
        last = len(flat) - int(COUNTS[selector]) + 1
        together = fits[:last].copy()
        for ahead in range(1, COUNTS[selector]):
            together &= fits[ahead:last + ahead]
        if not together.any():
            break
        # what fits a selector also fits the ones before it
        np.maximum(selectors[:last], together * np.uint8(selector), out=selectors[:last])
    return selectors


def decode(coded: Coded) -> np.ndarray:
    """The values again, as unsigned 64-bit integers."""
    values = np.zeros(coded.size, dtype=np.uint64)
    if not coded.size:
        return values
    selectors = (coded.words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    firsts = coded.block_starts.astype(np.int64)
    words_per_block = np.diff(np.append(firsts, len(coded.words)))
    block = np.repeat(np.arange(len(firsts)), words_per_block)
    target = starts - starts[firsts][block] + block * BLOCK
    limit = np.minimum((block + 1) * BLOCK, coded.size)
    payload = coded.words & np.uint64((1 << 60) - 1)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        packed, firsts, ends = payload[rows], target[rows], limit[rows]
        if selector == ESCAPE:
            values[firsts] = coded.escapes[packed.astype(np.int64)]
            continue
        bits = 60 // int(COUNTS[selector])
        partly = np.flatnonzero(firsts + COUNTS[selector] > ends)  # last words of blocks
        for place in range(COUNTS[selector]):
            if place and len(partly):
                kept = np.ones(len(packed), dtype=bool)
                kept[partly[firsts[partly] + place >= ends[partly]]] = False
                packed, firsts, ends = packed[kept], firsts[kept], ends[kept]
                partly = np.flatnonzero(firsts + COUNTS[selector] > ends)
            values[firsts + place] = (packed >> np.uint64(place * bits)) & np.uint64((1 << bits) - 1)
    return values

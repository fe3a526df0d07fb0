"""Word shingles of whole Arrow text columns as 64-bit hashes, computed in NumPy.

Words are maximal runs of bytes other than space and the control characters tab to
carriage return, after lower-casing A-Z. A document's set holds the hashes of its
distinct ``size``-word shingles; a document with fewer words has one shingle, the whole
word sequence; one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 20


_PARTS = np.zeros(256, bool)
_PARTS[[32, 9, 10, 11, 12, 13]] = True
_LOWER = bytes(range(256)).lower()
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit number.
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in bytes that end with eight separators.

    A word's hash sums its 8-byte pieces, each mixed with its place first: no pattern of repeats cancels out.
    """
    values = np.frombuffer(data.translate(_LOWER), np.uint8)
    inside = np.zeros(len(values) + 2, bool)
    np.logical_not(_PARTS[values], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    pieces = (ends - starts + 7) // 8
    first = np.cumsum(pieces) - pieces
    place = np.arange(pieces.sum()) - np.repeat(first, pieces)
    at = np.repeat(starts, pieces) + 8 * place
    held = np.ndarray(len(values) - 7, "<u8", values, strides=(1,))[at] & _FIRST_BYTES[np.minimum(np.repeat(ends, pieces) - at, 8)]
    sums = np.add.reduceat(mix(mix(held) + place.astype(np.uint64) * _STEP), first)
    return starts, mix(sums + (ends - starts).astype(np.uint64))


def _roll(words: np.ndarray, size: int) -> np.ndarray:
    rolled = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    return mix(rolled)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    keep = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
    return hashes[keep]


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, in order; null and empty texts give an empty array.

    Works through the column in blocks of about a MB; only a single longer text makes a longer block.
    """
    block: list[bytes] = []
    held, last = 0, len(texts) - 1
    for i, text in enumerate(texts.cast(pa.large_binary())):
        block.append(text.as_py() or b"")
        held += len(block[-1]) + 1
        if held < _BLOCK_BYTES and i < last:
            continue
        starts, words = _word_hashes(b" ".join(block) + b" " * 8)
        first = np.searchsorted(starts, np.cumsum([0, *(len(b) + 1 for b in block)]))
        rolled = _roll(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield _distinct(rolled[a : b - size + 1]) if b - a >= size else _roll(words[a:b], b - a) if b > a else rolled[:0]
        block, held = [], 0

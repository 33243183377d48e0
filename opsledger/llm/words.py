"""Words of UTF-8 texts as 64-bit hashes, computed over whole arrays of bytes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

PIECE = 1 << 18      # bytes hashed at a time; longer only for a single longer word

_FACTOR = 0x9E3779B97F4A7C17      # odd, so it has an inverse modulo 2^64
_random = np.random.default_rng(7)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]   # A-Z count as a-z


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2^64."""
    out = []
    for base in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers))
    return out[0], out[1]


def _hash_piece(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word: a polynomial in its bytes, read off running sums over the piece."""
    edges = np.flatnonzero(np.diff(in_word[data], prepend=False, append=False))
    begin, stop = edges[::2], edges[1::2]
    powers, inverse = _powers(max(PIECE, 1 << (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return begin, mix((sums[stop] - sums[begin]) * inverse[begin] + (stop - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and hashes of the words of ``data``, piece by piece.

    ``in_word`` tells for each byte value whether it belongs to words; A-Z hash
    like a-z.  Pieces are cut between words, so memory does not grow with the text.
    """
    start = 0
    while start < len(data):
        size = PIECE
        while (stop := start + size) < len(data):
            gaps = np.flatnonzero(~in_word[data[start:stop]])
            if len(gaps):
                stop = start + int(gaps[-1]) + 1
                break
            size *= 2
        begin, words = _hash_piece(data[start:stop], in_word)
        yield begin + start, words
        start = stop

"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of characters other than the ASCII white space characters;
A-Z count as a-z. A text's shingles are its runs of ``width`` consecutive
words; a text with fewer words has its whole sequence as the only shingle, and
one without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20_250_601)
_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
_VALUE[0x41:0x5B] = _VALUE[0x61:0x7B]
_VALUE[SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, U), np.ones(1, U)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, U)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=U)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits are usable."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, for each text, where its words begin; one more entry holds the end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts if isinstance(texts, pa.Array) else texts.combine_chunks()
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if at[-1] == at[0]:
        return np.zeros(0, U), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    blank = SPACE[data]
    first = np.empty(len(data), bool)
    first[0], first[1:] = True, blank[:-1]
    first[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~blank)
    if not len(starts):
        return np.zeros(0, U), np.zeros(len(texts) + 1, np.int64)
    powers, inverse = _powers(len(data))
    sums = np.add.reduceat(_VALUE[data] * powers[:len(data)], starts)
    return mix(sums * inverse[starts]), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, at = word_hashes(texts)
    odd = np.random.default_rng(width).integers(0, 2**63, width, dtype=U) * U(2) + U(1)
    runs = np.zeros(max(0, len(words) - width + 1), U)
    for k in range(width):
        runs += words[k:k + len(runs)] * odd[k]
    runs = mix(runs)
    sets = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(runs[start:end - width + 1]))
        elif end > start:
            sets.append(mix((words[start:end] * odd[:end - start]).sum(keepdims=True) + U(end - start)))
        else:
            sets.append(np.zeros(0, U))
    return sets

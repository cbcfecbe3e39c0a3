"""Hashes of words and word sequences, computed over whole blocks of text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed together up to about this many bytes, which keeps arrays in cache.
BLOCK_BYTES = 1 << 18

_rng = np.random.default_rng(2024)
LETTERS = _rng.integers(0, 1 << 64, 256, np.uint64)
LETTERS[65:91] = LETTERS[97:123]  # A to Z count as a to z
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    result = np.full(count, base, np.uint64)
    result[:1] = 1
    return np.multiply.accumulate(result)


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """One array per text: the hashes of its words, split at ASCII white space, A to Z in lower case."""
    block, size = [], 0
    for text in texts:
        encoded = (text or "").encode("utf-8", "replace")
        if block and size + len(encoded) >= BLOCK_BYTES:
            yield from _block(block)
            block, size = [], 0
        block.append(encoded)
        size += len(encoded) + 1
    if block:
        yield from _block(block)


def _block(texts: list[bytes]) -> Iterator[np.ndarray]:
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(LETTERS[raw] * powers(BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(raw))[starts])
    limits = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]) + 1)
    before = 0
    for limit in limits.tolist():
        yield hashes[before:limit]
        before = limit


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct hashes, ascending, of all runs of ``length`` words; of the whole text if it is shorter."""
    count = len(words)
    if not count:
        return words
    length = min(length, count)
    total = np.full(count - length + 1, length, np.uint64)
    for offset in range(length):
        total = total * BASE + words[offset:offset + len(total)]
    return np.unique(mix(total))

"""Hashes of words and word n-grams over whole Arrow batches, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MOD = 1 << 64
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(0, _MOD, 256, dtype=np.uint64)
_PLAIN = _BYTES.copy()
_BYTES[65:91] = _BYTES[97:123]  # A-Z as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        n = max(n, 1 << 20)
        for k, base in enumerate((_BASE, pow(_BASE, -1, _MOD))):
            _powers[k] = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base, np.uint64))), dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums ``s`` and factors ``f`` such that ``(s[b] - s[a]) * f[a]`` is the same for equal bytes ``data[a:b]`` anywhere."""
    power, inverse = _power_tables(len(data) + 1)
    return np.append(np.uint64(0), np.cumsum(_PLAIN[data] * power[:len(data)], dtype=np.uint64)), inverse


def slices(texts: pa.Array, most: int = 1 << 20) -> Iterator[pa.Array]:
    """The array in pieces of about ``most`` bytes; a longer text is a piece of its own."""
    sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.large_binary())])
    start = 0
    while start < len(texts):
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + most, "right")))
        yield texts[start:end]
        start = end


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text where its words start (one more offset than texts).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z. Null: no words.
    """
    joined = b"\n".join([t.as_py() or b"" for t in texts.cast(pa.large_binary())]) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    space = _SPACE[data]
    change = np.flatnonzero(np.diff(space, prepend=True))
    start, end = change[::2], change[1::2]
    power, inverse = _power_tables(len(data) + 1)
    total = np.cumsum(_BYTES[data] * power[:len(data)], dtype=np.uint64)
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    lengths = [len(t.as_buffer()) + 1 if t.is_valid else 1 for t in texts.cast(pa.large_binary())]
    offsets = np.searchsorted(start, np.cumsum([0, *lengths]))
    return mix((total[end - 1] - before) * inverse[start]), offsets


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words of one text."""
    out = hashes[:max(0, len(hashes) - n + 1)]
    for k in range(1, n):
        out = mix(out * _STEP + hashes[k:len(out) + k])
    return out


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-grams of one text; a text of fewer words has one, all of them."""
    return np.unique(ngrams(hashes, max(1, min(n, len(hashes)))))

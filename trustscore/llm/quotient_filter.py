"""Counting quotient filters: compact, lossless counters of packed word-id n-grams.

An n-gram of up to three word ids (from 1; 0 stands for no word) is packed into one number and
permuted by a keyed network that can be run backwards, so that n-grams spread evenly and none is
ever confused with another. The permuted number is cut into a quotient and a remainder. A filter is sorted:
it stores how many n-grams each quotient has, the full remainders and the counts. The quotient itself is implied
by position. Filters of different shards of a corpus merge into one by adding up the counts of equal entries.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from trustscore.llm.hashing import mix

_ROUNDS = [np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)) for k in range(1, 5)]
_HEAD = "<BBII"


@dataclass(frozen=True)
class Layout:
    """How n-grams of ids of ``id_bits`` bits (31 at most) are packed, and cut into ``1 << shard_bits`` shards."""

    id_bits: int
    shard_bits: int

    @property
    def half(self) -> int:
        """Bits of each half of a packed n-gram."""
        return max(-(-3 * self.id_bits // 2), self.shard_bits)

    def permute(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The halves of the permuted n-grams ``a b c``."""
        bits, half, mask = np.uint64(self.id_bits), np.uint64(self.half), np.uint64((1 << self.half) - 1)
        low = (b << bits) | c
        shift = 2 * self.id_bits - self.half
        high = a << np.uint64(shift) if shift >= 0 else a >> np.uint64(-shift)
        left, right = (high | (low >> half)) & mask, low & mask
        if shift < 0:
            right |= (a << np.uint64(2 * self.id_bits)) & mask
        for key in _ROUNDS:
            left, right = right, left ^ (mix(right + key) & mask)
        return left, right

    def restore(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams whose permuted halves these are."""
        bits, mask = self.id_bits, np.uint64((1 << self.half) - 1)
        for key in reversed(_ROUNDS):
            left, right = right ^ (mix(left + key) & mask), left
        word = np.uint64((1 << bits) - 1)

        def cut(start: int) -> np.ndarray:
            """The id whose lowest bit is number ``start`` of the packed n-gram."""
            if start >= self.half:
                return (left >> np.uint64(start - self.half)) & word
            return ((right >> np.uint64(start)) | (left << np.uint64(self.half - start))) & word

        return cut(2 * bits), cut(bits), cut(0)

    def shard(self, left: np.ndarray) -> np.ndarray:
        return left >> np.uint64(self.half - self.shard_bits)


def counted(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-grams and the sums of their counts (one each without ``counts``)."""
    if not len(left):
        return left, right, np.zeros(0, np.int64)
    if 2 * half <= 64:  # both halves in one number: sorted several times faster
        key = (left << np.uint64(half % 64)) | right
        if counts is None:
            key.sort()
        else:
            order = np.argsort(key, kind="stable")
            key, counts = key[order], counts[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        left, right = key[first] >> np.uint64(half), key[first] & np.uint64((1 << half) - 1)
    else:
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
        left, right, counts = left[first], right[first], None if counts is None else counts[order]
    sums = np.diff(np.append(first, len(key) if 2 * half <= 64 else len(order))) if counts is None else np.add.reduceat(counts, first)
    return left, right, sums


def _narrow(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value."""
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _wide(data: bytes, n: int, width: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(n, width)
    return out.view("<u8")[:, 0]


def _bytes(bits: int) -> int:
    return -(-bits // 8)


def pack(layout: Layout, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> bytes:
    """One shard's filter from its sorted distinct n-grams and their counts."""
    free = layout.half - layout.shard_bits
    q = min(free, 24, max(0, len(left).bit_length() - 1))  # about one n-gram per quotient
    rest = free - q
    own = left & np.uint64((1 << free) - 1)
    runs = np.bincount((own >> np.uint64(rest)).astype(np.int64), minlength=1 << q)
    run_width, count_width = (_bytes(max(1, int(x.max(initial=0)).bit_length())) for x in (runs, counts))
    return struct.pack(_HEAD, run_width, count_width, q, len(left)) + b"".join([
        _narrow(runs, run_width), _narrow(own & np.uint64((1 << rest) - 1), _bytes(rest)), _narrow(right, _bytes(layout.half)),
        _narrow(counts, count_width)])


def unpack(layout: Layout, shard: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted n-grams and counts of a filter."""
    run_width, count_width, q, n = struct.unpack_from(_HEAD, data)
    rest, at, out = layout.half - layout.shard_bits - q, struct.calcsize(_HEAD), []
    for size, width in ((1 << q, run_width), (n, _bytes(rest)), (n, _bytes(layout.half)), (n, count_width)):
        out.append(_wide(data[at:at + size * width], size, width))
        at += size * width
    runs, remainder, right, counts = out
    quotient = np.repeat(np.arange(1 << q, dtype=np.uint64), runs.astype(np.int64))
    left = (np.uint64(shard) << np.uint64(layout.half - layout.shard_bits)) | (quotient << np.uint64(rest)) | remainder
    return left, right, counts.astype(np.int64)


def merge(layout: Layout, shard: int, filters: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of one shard's filters with their summed counts, sorted."""
    parts = [unpack(layout, shard, f) for f in filters]
    return counted(*(np.concatenate(x) for x in zip(*parts)), layout.half)

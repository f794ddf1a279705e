"""Fingerprints that stay alike while parts of a document change.

* Every window of 32 bytes has an entropy. ``fit_rarity`` counts the entropies of a whole corpus; windows of a rare
  entropy tell documents apart best.
* Of every 32 neighbouring windows the rarest is picked, ties by content. Windows picked by at least eight neighbourhoods
  are the document's features, so the same passage gives the same features wherever it stands.
* Features go into a chain of Bloom filters of 2048 bits, 160 features each, in the order of the text.
* ``likeness`` finds for each filter of the shorter chain the best partner in the other one. Common bits count from what
  chance would give (0) to all bits of the smaller filter (1).

Equal texts have equal fingerprints, and the likeness of equal fingerprints is 1. A text of fewer than 32 bytes is one
feature. A null or empty text has an empty fingerprint, which is like no other. Long texts are worked through in stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustscore.llm import hashing

WINDOW = NEIGHBOURS = 32
PICKED = 8
CLASSES = 256
#: Windows below this entropy (bits a byte), such as lines of dashes, are picked last.
LEAST_ENTROPY = 1.5
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Share of the way from chance to full overlap that still counts as chance.
NOISE = 0.3
_STRETCH = 1 << 20
_PLACE_BITS = np.uint64(24)
_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 65536).astype(np.int64)
_STEP = np.diff(_WEIGHT, prepend=0).astype(np.int32)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``data`` in ``CLASSES`` steps."""
    before, after = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for k in range(1, WINDOW):  # how often a byte stands among the last and the next ones
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    change = _STEP[before]
    change[WINDOW:] -= _STEP[after[:-WINDOW]]
    weight = np.cumsum(change, dtype=np.int64)[WINDOW - 1:]
    return ((int(_WEIGHT[-1]) - weight) * (CLASSES - 1) // int(_WEIGHT[-1])).astype(np.uint8)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets of the texts."""
    parts = [t.as_py() or b"" for t in texts.cast(pa.large_binary())]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _starts(at: np.ndarray, tail: int) -> np.ndarray:
    """Which positions have at least ``tail`` more bytes of their text after them."""
    ok = np.ones(at[-1], bool)
    for k in range(1, tail + 1):
        ok[np.maximum(at[1:] - k, 0)[at[1:] > 0]] = False
    return ok


def _picked(data: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the windows picked by any neighbourhood, ascending, and by how many."""
    window_ok = _starts(at, WINDOW - 1)
    around = _starts(at, WINDOW + NEIGHBOURS - 2)
    first = at[:-1][np.diff(at) >= WINDOW]
    around[first] = True
    places, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a in range(0, len(data), _STRETCH):
        own = data[a:a + _STRETCH + WINDOW + NEIGHBOURS]
        if len(own) < WINDOW:
            break
        total, factor = hashing.prefix_hashes(own)
        content = (total[WINDOW:] - total[:-WINDOW]) * factor[:len(own) - WINDOW + 1]
        key = (ranks[entropy_classes(own)] << np.uint64(56)) | (content >> np.uint64(32) << _PLACE_BITS) | np.arange(len(content), dtype=np.uint64)
        key[~window_ok[a:a + len(key)]] = np.iinfo(np.uint64).max
        span = 1
        while span < NEIGHBOURS:
            key[:-span] = np.minimum(key[:-span], key[span:])
            span *= 2
        place = (key[:_STRETCH][around[a:a + min(len(key), _STRETCH)]] & np.uint64((1 << 24) - 1)).astype(np.int64) + a
        run = np.flatnonzero(np.diff(place, prepend=-1))
        places.append(place[run])
        counts.append(np.diff(np.append(run, len(place))))
    place, count = np.concatenate(places), np.concatenate(counts)
    run = np.flatnonzero(np.diff(place, prepend=-1))  # a window picked on both sides of a stretch
    return place[run], np.add.reduceat(count, run) if len(run) else count


def features(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and the hash of each feature, in order, repeated ones once per text."""
    data, at = _joined(texts)
    place, count = _picked(data, at, ranks)
    text = np.searchsorted(at, place, "right") - 1
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text, count)
    chosen = count >= np.minimum(PICKED, most[text])
    place, text = place[chosen], text[chosen]
    short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < WINDOW))
    order = np.argsort(np.concatenate([text, short]), kind="stable")
    text = np.concatenate([text, short])[order]
    start = np.concatenate([place, at[short]])[order]
    width = np.minimum(WINDOW, np.diff(at)[text])
    base = 1 + np.frombuffer(np.ascontiguousarray(data), np.uint8)[np.minimum(start[:, None] + np.arange(WINDOW), max(len(data) - 1, 0))].astype(np.uint64)
    base[np.arange(WINDOW) >= width[:, None]] = 0
    hashes = np.zeros(len(start), np.uint64)
    for column in base.T:
        hashes = hashing.mix(hashes + column)
    once = np.sort(np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1, return_index=True)[1]) if len(text) else np.zeros(0, int)
    return text[once], hashes[once]


def _filters(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text."""
    text, hashes = features(texts, ranks)
    size = np.bincount(text, minlength=len(texts))
    filters = -(-size // FILTER_FEATURES)
    start = np.cumsum([0, *filters])
    number = np.arange(len(text)) - np.cumsum([0, *size])[text]
    bits = np.zeros((start[-1], FILTER_BITS), bool)
    for k in range(HASHES):
        bits[start[text] + number // FILTER_FEATURES, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(start[:-1], start[1:])]


def fit_rarity(docs: DataFrame, text_col: str = "text") -> tuple[int, ...]:
    """The rank of every entropy class, 0 for the one that fewest windows of all texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for texts in hashing.slices(batch.column(0)):
                data, at = _joined(texts)
                ok = _starts(at, WINDOW - 1)
                for a in range(0, len(data) - WINDOW + 1, _STRETCH):
                    found = entropy_classes(data[a:a + _STRETCH + WINDOW - 1])
                    sums += np.bincount(found[ok[a:a + len(found)]], minlength=CLASSES)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["class", "n"])

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    n = {r["class"]: r.n for r in found.collect()}  # one row per class
    plain = int(LEAST_ENTROPY / np.log2(WINDOW) * (CLASSES - 1))
    order = sorted(range(CLASSES), key=lambda c: (c < plain, n.get(c, 0), c))
    return tuple(int(r) for r in np.argsort(order))


def fingerprint(text: Column, rarity: tuple[int, ...]) -> Column:
    """The fingerprint of each text, as bytes. Fingerprints of one ``rarity`` can be compared."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = np.array(rarity, np.uint64)
        for batch in batches:
            yield pa.array([f for texts in hashing.slices(batch) for f in _filters(texts, ranks)], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(text)


def chain_likeness(a: bytes, b: bytes) -> float:
    """How alike two fingerprints are, 0 to 1, whichever comes first."""
    if a == b or not a or not b:
        return float(a == b and bool(a))
    few, many = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=lambda x: (len(x), x)))
    own, other = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (few, many))
    best = np.zeros(len(few))
    for i, bits in enumerate(few):
        common = np.bitwise_count(bits & many).sum(axis=1, dtype=np.int64)
        full = np.minimum(own[i], other)
        chance = own[i] * other / FILTER_BITS
        chance += NOISE * (full - chance)
        best[i] = ((common - chance) / np.maximum(full - chance, 1e-9)).max()
    return float(np.clip(best, 0, 1) @ own / own.sum())


def likeness(a: Column, b: Column) -> Column:
    """The likeness of two columns of fingerprints, 0 to 1; 0 where either is null or empty."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array([chain_likeness(x or b"", y or b"") for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(a, b)

"""Removal of passages that occurred before, at any place and in any document.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document with
a smaller id, or further up in the same one. The result is that of sorting all suffixes
of the corpus, but works on hashes that any number of tasks can count apart:

1. Every window of ``length`` bytes is marked by the short string in it that has the smallest hash (the first such one).
   Neighbouring windows mostly share their mark and form a *run*, which is about one for 35 bytes of text; equal windows have equal
   marks at equal places. Each run is reduced to one hash. Of equal runs the first one stays, and the later ones are repeats as a whole.
2. Different runs can only share a window if they also share the mark with half of what a window has beside it, on one
   side or the other. These longer strings are counted too. Runs that share one with a different run (the edges of repeated
   passages) are compared window by window; all others are done.
3. A last pass over the texts looks the tables up and removes what occurred before.

Tables are sorted files mapped into memory (see ``hash_store``). A passage that a third of all documents
share is one entry from each task.

Null texts are empty. Texts shorter than ``length`` stay whole. Equal strings in rows with the same id are told apart
by their place in the text alone, so repeated rows keep what no other document has. Rows without an id come last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustscore.llm import hash_store, hashing

MARK = 32
_PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a mark's place, to find the first of equal marks
RUNS, SIDES, WINDOWS = range(3)
_PACKED = "kind int, bucket int, keys binary, docs binary, places binary, counts binary"
_LAST = np.iinfo(np.int64).max


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


class Windows:
    """The windows and runs of some texts, laid end to end."""

    def __init__(self, ids: pa.Array, texts: pa.Array, length: int):
        parts = [t.as_py() or b"" for t in texts.cast(pa.large_binary())]
        self.data, self.length = np.frombuffer(b"".join(parts), np.uint8), length
        self.ends = np.cumsum([len(p) for p in parts])
        self.starts = self.ends - [len(p) for p in parts]
        self.ids = ids.fill_null(_LAST).to_numpy(zero_copy_only=False)
        self.total, self.inverse = hashing.prefix_hashes(self.data)
        self.start = self.stop = self.key = np.zeros(0, np.int64)
        self.sides = [(np.zeros(0, bool), np.zeros(0, np.uint64))] * 2
        if len(self.data) < length:
            return
        at = np.arange(len(self.data) - MARK + 1)
        short = (self.string_hash(at, MARK) & ~_PLACE) | (at.astype(np.uint64) & _PLACE)
        mark = _smallest(short, length - MARK + 1) & _PLACE
        valid = np.zeros(len(mark) + 1, np.int8)
        long = self.ends - self.starts >= length
        valid[self.starts[long]] += 1
        valid[self.ends[long] - length + 1] -= 1
        inside = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
        first = inside & (np.diff(mark, prepend=~mark[:1]) != 0) | (np.diff(inside.astype(np.int8), prepend=0) == 1)
        self.start = start = np.flatnonzero(first)
        self.stop = stop = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True)) + 1
        self.key = hashing.mix(self.string_hash(start, stop - start + length - 1) + (stop - start).astype(np.uint64))
        place = start + ((mark[start] - start.astype(np.uint64)) & _PLACE).astype(np.int64)
        half = (length - MARK + 1) // 2
        before, after = place - half >= start, place + MARK + half <= stop - 1 + length
        self.sides = [(before, self.string_hash(np.where(before, place - half, 0), MARK + half)),
                      (after, ~self.string_hash(np.where(after, place, 0), MARK + half))]

    def string_hash(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes that start at ``at``."""
        return hashing.mix((self.total[at + size] - self.total[at]) * self.inverse[at])

    def place(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document ids and places within the documents."""
        doc = np.searchsorted(self.ends, at, "right")
        return self.ids[doc], at - self.starts[doc]

    def windows(self, runs: np.ndarray) -> np.ndarray:
        """All windows of the chosen runs (a mask)."""
        step = np.zeros(len(self.data) + 1, np.int32)
        step[self.start[runs]] += 1
        step[self.stop[runs]] -= 1
        return np.flatnonzero(np.cumsum(step))


def _first(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """One entry per key: its first document and place, and the sum of its counts."""
    order = np.lexsort((places, docs, keys))
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return [keys[at], docs[order][at], places[order][at], np.add.reduceat(counts[order], at) if len(at) else counts]


def _packed(kind: int, entries: list[np.ndarray], bits: int) -> pa.RecordBatch:
    at = hash_store.edges(entries[0], bits)
    used = np.flatnonzero(np.diff(at))
    types = ("<u8", "<i8", "<u4", "<u4")
    cut = [pa.array([x[at[b]:at[b + 1]].astype(t).tobytes() for b in used], pa.binary()) for x, t in zip(entries, types)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(used), kind), pa.int32()), pa.array(used, pa.int32()), *cut],
                                      ["kind", "bucket", "keys", "docs", "places", "counts"])


def _tables(packed: DataFrame, folder: str) -> tuple[tuple[int, int, str], ...]:
    """Merge packed entries by kind and range, and save those that occur more than once. Returns the files."""

    def save(own: tuple[int, int], parts: list[tuple]) -> tuple[int, int, str] | None:
        columns = [np.concatenate([np.frombuffer(p, t) for p in c]) for c, t in zip(zip(*parts), ("<u8", "<i8", "<u4", "<u4"))]
        merged = _first(*columns[:3], columns[3].astype(np.int64))
        keep = merged[3] > 1
        return (*own, hash_store.save(folder, *(x[keep] for x in merged))) if keep.any() else None

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts, files = None, [], []
        for batch in batches:
            for kind, bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (kind, bucket) != own and parts:
                    files.append(save(own, parts))
                    parts = []
                own = kind, bucket
                parts.append(row)
        files += [save(own, parts)] if parts else []
        columns = zip(*(f for f in files if f)) if any(files) else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string()))], ["kind", "bucket", "name"])

    ranges = packed.repartition("kind", "bucket").sortWithinPartitions("kind", "bucket")
    return tuple(map(tuple, ranges.mapInArrow(write, "kind int, bucket int, name string").collect()))


@lru_cache(maxsize=6)
def _open(folder: str, bits: int, files: tuple[tuple[int, int, str], ...], kind: int) -> hash_store.Table:
    return hash_store.Table(folder, bits, {b: name for k, b, name in files if k == kind})


def _before(found: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether the first place found lies before the own one (unknown: no)."""
    known = found[:, 1] >= 0
    return known & ((found[:, 0] < doc) | (found[:, 0] == doc) & (found[:, 1] < place))


def remove_repeats(docs: DataFrame, path: str, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte within ``length`` bytes that occurred before.

    ``path`` is a folder for the tables. Returns one row per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed) and ``kept``, the bytes left.
    """
    folder = hash_store.mounted(path)
    bits = min(16, max(4, (4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
        for batch in batches:
            done = 0
            for texts in hashing.slices(batch.column(1)):
                yield Windows(batch.column(0)[done:done + len(texts)], texts, length)
                done += len(texts)

    def run_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in parts(batches):
            yield _packed(RUNS, _first(w.key.astype(np.uint64), *w.place(w.start), np.ones(len(w.start), np.int64)), bits)
            keys, counts = np.unique(np.concatenate([side[has] for has, side in w.sides]), return_counts=True)
            none = np.zeros(len(keys), np.int64)
            yield _packed(SIDES, [keys, none, none, counts], bits)

    runs = _tables(rows.mapInArrow(run_entries, _PACKED), folder)

    def judged(w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Masks of the runs that repeat an earlier one, and of the others whose windows need a look."""
        found = _open(folder, bits, runs, RUNS).find(w.key.astype(np.uint64), 3, -1)
        repeats, look = _before(found, *w.place(w.start)), np.zeros(len(w.start), bool)
        for has, side in w.sides:  # found more often than the run itself: in a different run too
            look[has] |= _open(folder, bits, runs, SIDES).find(side[has], 3)[:, 2] > np.maximum(found[has, 2], 1)
        return repeats, ~repeats & look

    def window_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in parts(batches):
            at = w.windows(judged(w)[1])
            yield _packed(WINDOWS, _first(w.string_hash(at, length), *w.place(at), np.ones(len(at), np.int64)), bits)

    windows = _tables(rows.mapInArrow(window_entries, _PACKED), folder)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in parts(batches):
            repeats, look = judged(w)
            at = w.windows(look)
            at = at[_before(_open(folder, bits, windows, WINDOWS).find(w.string_hash(at, length), 3, -1), *w.place(at))]
            step = np.zeros(len(w.data) + length + 1, np.int32)
            np.add.at(step, np.concatenate([w.start[repeats], at]), 1)
            np.add.at(step, np.concatenate([w.stop[repeats] - 1, at]) + length, -1)
            gone = np.cumsum(step)[:len(w.data)] > 0
            rises = gone & ~np.append(False, gone[:-1])
            rises[w.starts[w.starts < w.ends]] = gone[w.starts[w.starts < w.ends]]
            until = [np.append(0, np.cumsum(x)) for x in (gone, rises)]
            removed, spans = (x[w.ends] - x[w.starts] for x in until)
            kept = [w.data[a:b][~gone[a:b]].tobytes() for a, b in zip(w.starts, w.ends)]
            ids = pa.array(w.ids, pa.int64(), mask=w.ids == _LAST)
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in (w.ends - w.starts, removed, spans)),
                                              pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(clean, "id long, n_bytes long, n_removed long, n_spans long, kept binary")

"""An interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by its readers.

Counting: each task turns its texts into word hashes, counts words and word pairs with numpy, and
ships them as packed sorted arrays by hash range. One task per range merges the arrays and
writes them to the model's folder: sorted hashes and their counts. A pair's hash starts with its first
word, so all pairs of a word lie in one range together with the word's totals.

Scoring: every Python worker maps the files into memory and looks hashes up by binary search. Only the
pages that lookups touch are read, and the workers of a machine share them. The
folder must therefore be mounted on all executors (a local, network or FUSE path).

The model covers all training texts: its size grows with them. In pairs, words are told apart by 32 bits of
their hash; the few rare words that fall together share their counts. A null or empty
text is its end token alone. Without any training text every word has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustscore.llm import hash_store, hashing

WORDS, PAIRS, FIRSTS, SECONDS = range(4)
END, START = np.uint64(0x1D8AF066A1B6B1E5), np.uint64(0xC0FFEE1234567891)
_PACKED = "kind int, bucket int, keys binary, counts binary"
_FILES = "kind int, bucket int, name string, n long, once long, twice long, thrice long, four_times long, total long"
_HALF = np.uint64(32)


@dataclass(frozen=True)
class Model:
    """Where the model lies, its files by kind and bucket, and its totals and discounts by kind."""

    path: str
    bits: int
    files: tuple[tuple[int, int, str], ...]
    distinct: tuple[int, ...]
    total: tuple[int, ...]
    discounts: tuple[tuple[float, float, float], ...]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the offsets of the texts."""
    words, at = hashing.words(texts)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _pairs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    before = np.concatenate(([START], words[:-1]))
    before[at[:-1]] = START
    return (before >> _HALF << _HALF) | (words >> _HALF)


def _pack(kind: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple]:
    """Sorted keys and their counts, one row per hash range."""
    at = hash_store.edges(keys, bits)
    return [(kind, int(b), keys[at[b]:at[b + 1]].tobytes(), counts[at[b]:at[b + 1]].astype("<u4").tobytes())
            for b in np.flatnonzero(np.diff(at))]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The summed counts of each kind and range, from packed rows in that order."""
    own, parts = None, []

    def summed() -> tuple[int, int, np.ndarray, np.ndarray]:
        keys = np.concatenate([np.frombuffer(k, "<u8") for k, _ in parts])
        counts = np.concatenate([np.frombuffer(c, "<u4") for _, c in parts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.diff(keys, prepend=keys[0] - np.uint64(1)))
        return *own, keys[first], np.add.reduceat(counts, first)

    for batch in batches:
        for kind, bucket, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if (kind, bucket) != own and parts:
                yield summed()
                parts = []
            own = kind, bucket
            parts.append((keys, counts))
    if parts:
        yield summed()


def _save(path: str, kind: int, bucket: int, keys: np.ndarray, *values: np.ndarray) -> tuple:
    """Write one range. Returns its row for the list of files."""
    of = np.bincount(np.minimum(values[0], 5), minlength=6)
    return kind, bucket, hash_store.save(path, keys, *values), len(keys), *map(int, of[1:5]), int(values[0].sum())


def train(docs: DataFrame, path: str, text_col: str = "text") -> Model:
    """Count the texts of ``docs`` and write the model into ``path``."""
    spark, folder = docs.sparkSession, hash_store.mounted(path)
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(4, ranges.bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in hashing.slices(batch.column(0), 8 << 20):
                words, at = _words(texts)
                rows = _pack(WORDS, *np.unique(words, return_counts=True), bits)
                yield _batch(rows + _pack(PAIRS, *np.unique(_pairs(words, at), return_counts=True), bits), _PACKED)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, seconds = f"{_FILES}, keys binary, counts binary", []
        for kind, bucket, keys, counts in _merged(batches):
            rows = [(*_save(folder, kind, bucket, keys, counts), None, None)]
            if kind == PAIRS:
                first = keys >> _HALF << _HALF
                at = np.flatnonzero(np.diff(first, prepend=first[0] - np.uint64(1)))
                sums = [np.add.reduceat(x.astype(np.int64), at) for x in (counts, counts == 1, counts == 2, counts > 2)]
                rows.append((*_save(folder, FIRSTS, bucket, first[at], *sums), None, None))
                seconds.append(np.unique(keys << _HALF, return_counts=True))
            yield _batch(rows, columns)
        if seconds:  # one sum for all ranges of the task
            words, back = np.unique(np.concatenate([k for k, _ in seconds]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([c for _, c in seconds])).astype(np.int64)
            yield _batch([(k, b, None, *[None] * 6, x, c) for k, b, x, c in _pack(SECONDS, words, counts, bits)], columns)

    def by_range(packed: DataFrame) -> DataFrame:
        return packed.repartition("kind", "bucket").sortWithinPartitions("kind", "bucket")

    packed = docs.select(F.col(text_col).alias("text")).mapInArrow(count, _PACKED)
    written = by_range(packed).mapInArrow(write, f"{_FILES}, keys binary, counts binary").checkpoint()
    seconds = by_range(written.where("name is null").select("kind", "bucket", "keys", "counts"))
    names = [c.split()[0] for c in _FILES.split(", ")]
    files = [*written.where("name is not null").select(names).collect(),
             *seconds.mapInArrow(write, f"{_FILES}, keys binary, counts binary").select(names).collect()]
    distinct, total, discounts = [], [], []
    for kind in range(4):
        own = [f for f in files if f.kind == kind]
        distinct.append(sum(f.n for f in own))
        total.append(sum(f.total for f in own))
        discounts.append(_discounts(*(sum(f[k] for f in own) for k in range(4, 8))))
    return Model(folder, bits, tuple((f.kind, f.bucket, f.name) for f in files), tuple(distinct), tuple(total), tuple(discounts))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, from how many keys were counted 1 to 4 times.

    Small or odd corpora, where the estimates are undefined or out of range, get 0.5, 1 and 1.5.
    """
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        if all(0 < d < k for k, d in enumerate(found, 1)):
            return found
    return 0.5, 1.0, 1.5


class _Tables:
    """The mapped files of a model."""

    def __init__(self, model: Model):
        self.model = model
        self.tables = [hash_store.Table(model.path, model.bits, {b: name for k, b, name in model.files if k == kind})
                       for kind in range(4)]
        self.discounts = [np.array([0, *d]) for d in model.discounts]

    def find(self, kind: int, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """The counts of each key, 0 for unknown ones; an array of one row per key."""
        return self.tables[kind].find(keys, width)

    def log10_probabilities(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of each word after the one before it."""
        m, pairs = self.model, _pairs(words, at)
        if not m.total[WORDS]:
            return np.zeros(len(words))
        taken = lambda kind, n: self.discounts[kind][np.minimum(n, 3)]
        seconds = self.find(SECONDS, pairs << _HALF)[:, 0]
        left = self._left_over / m.total[SECONDS]
        lower = (seconds - taken(SECONDS, seconds)) / m.total[SECONDS] + left / (m.distinct[WORDS] + 1)
        first = self.find(FIRSTS, pairs >> _HALF << _HALF, 4)
        count = self.find(PAIRS, pairs)[:, 0]
        seen = np.maximum(first[:, 0], 1)
        upper = (count - taken(PAIRS, count)) / seen
        back_off = np.where(first[:, 0] > 0, first[:, 1:] @ self.discounts[PAIRS][1:] / seen, 1.0)
        return np.log10(upper + back_off * lower)

    @property
    def _left_over(self) -> float:
        """What discounting takes off all counts of second words together."""
        if "left" not in self.__dict__:
            off = self.discounts[SECONDS]
            self.left = float(sum(off[np.minimum(v, 3)].sum() for _, v in self.tables[SECONDS].ranges.values()))
        return self.left


@lru_cache(maxsize=1)
def _tables(model: Model) -> _Tables:
    return _Tables(model)


def score(text: Column, model: Model) -> Column:
    """Per text: ``n_tokens`` (its end included), ``n_known``, ``base_score`` (unigrams, add-one over
    the known words and one unknown) and ``score`` (log10)."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, n, v = _tables(model), model.total[WORDS], model.distinct[WORDS]
        for batch in batches:
            out = []
            for texts in hashing.slices(batch, 4 << 20):
                words, at = _words(texts)
                counts = tables.find(WORDS, words)[:, 0]
                base = np.log10((counts + 1) / (n + v + 1))
                sums = [np.add.reduceat(x, at[:-1]) for x in (counts > 0, base, tables.log10_probabilities(words, at))]
                out.append([np.diff(at), sums[0].astype(np.int64), *sums[1:]])
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 4
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 2)],
                ["n_tokens", "n_known", "base_score", "score"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<n_tokens: long, n_known: long, base_score: double, score: double>")(text)

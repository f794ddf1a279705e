"""Sorted hash tables in files, written by tasks and mapped into memory by Python workers.

A table is cut by the first bits of its keys into ranges, one pair of files each: sorted
64-bit keys, and one row of integers per key. The folder must be mounted on all executors (a local,
network or FUSE path). Workers of one machine share the mapped pages and read only those they touch.
"""

from __future__ import annotations

import os
import re
import uuid

import numpy as np


def mounted(path: str) -> str:
    """The plain path of a folder given as a path or file URI."""
    if re.match(r"(?!file:)[a-z0-9]+:", path):
        raise ValueError(f"memory-mapped tables need a mounted folder, not {path}")
    return re.sub("^file:/+", "/", path)


def edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each range starts in sorted keys, and the end."""
    return np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(keys))


def save(path: str, keys: np.ndarray, *values: np.ndarray) -> str:
    """Write one range and return its name; values take as few bytes as the largest needs."""
    os.makedirs(path, exist_ok=True)
    name, table = uuid.uuid4().hex, np.stack(values, axis=1)
    np.save(f"{path}/{name}.keys.npy", keys)
    np.save(f"{path}/{name}.values.npy", table.astype(np.result_type(*(np.min_scalar_type(int(f())) for f in (table.min, table.max)))))
    return name


class Table:
    """A table opened for lookups: ``files`` has the name of each range that has keys."""

    def __init__(self, path: str, bits: int, files: dict[int, str]):
        self.bits = bits
        self.ranges = {b: [np.load(f"{path}/{name}.{part}.npy", mmap_mode="r") for part in ("keys", "values")]
                       for b, name in files.items()}

    def find(self, keys: np.ndarray, width: int = 1, missing: int = 0) -> np.ndarray:
        """One row of values per key, ``missing`` for unknown keys."""
        own, back = np.unique(keys, return_inverse=True)
        out = np.full((len(own), width), missing, np.int64)
        at_range = edges(own, self.bits)
        for b in np.flatnonzero(np.diff(at_range)):
            if b in self.ranges:
                known, values = self.ranges[b]
                asked = own[at_range[b]:at_range[b + 1]]
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                hit = known[at] == asked
                out[at_range[b]:at_range[b + 1]][hit] = values[at[hit]]
        return out[back]

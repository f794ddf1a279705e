"""Token sequences as length-delimited binary records, with an offset index.

Layout of a store::

    <path>/data/part-<n>-<attempt>.tokens   the records, one after another
    <path>/index                            Parquet, one row per record

A record is ``length (8 bytes) | masked checksum of the length (4) | payload |
masked checksum of the payload (4)``, all little-endian. The payload is the
sequence's ids in 2 bytes each if the vocabulary allows it, else in 4 (column
``width`` of the index). Checksums are CRC-32, rotated and shifted by a constant
so that a checksum over data that holds checksums stays meaningful.

Records are in ascending id order across the files. The index tells where each
record starts, so readers can fetch records in any (shuffled) order or read
whole ranges. Tasks write to a file name of their own attempt and the index
names only files of tasks that finished, so files of lost or repeated tasks are
never read.

Files are written with pyarrow's file systems (local or mounted folders, HDFS,
object stores), so ``path`` must be a folder that all executors reach.
"""

from __future__ import annotations

import itertools
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustscore.llm.words import WordEncoder, WordMemory, pack

MASK_DELTA = 0xA282EAD8
HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
INDEX = "part int, file string, id long, offset long, n_bytes long, width int, n_tokens long, start_in_part long"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = len(payload).to_bytes(8, "little")
    return HEADER.pack(len(payload), masked_crc(length)) + payload + FOOTER.pack(masked_crc(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ``ValueError`` if any byte of it has changed."""
    length, crc = HEADER.unpack_from(record)
    payload = record[HEADER.size:HEADER.size + length]
    if (crc != masked_crc(record[:8]) or len(record) != HEADER.size + length + FOOTER.size
            or FOOTER.unpack(record[-4:])[0] != masked_crc(payload)):
        raise ValueError("damaged token record")
    return payload


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/(?!/)", "file:///", path))


@lru_cache(maxsize=2)
def _library(path: str) -> tuple[WordMemory, int]:
    """Word ids by the tokenizers library, and the bytes an id needs."""
    encoder = WordEncoder(path)
    return encoder.words, 2 if encoder.highest_id < 1 << 16 else 4


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the store ``path`` in ascending id order.

    ``tokenizer`` is a file for ``words.WordEncoder``, readable on every executor. A null text has the end id only. Rows
    with equal ids are ordered by a hash of their text; null ids come first.
    """

    end = pack([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, width = _library(tokenizer)
        part = TaskContext.get().partitionId()
        system, root = _file_system(path)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens"
        first = next(batches, None)
        if first is None:
            return
        system.create_dir(f"{root}/data", recursive=True)
        with system.open_output_stream(f"{root}/data/{name}") as out:
            offset = start = 0
            for batch in itertools.chain([first], batches):
                rows = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(words.text_ids(text.as_py()) + end, np.int32)
                    record = frame(ids.astype(f"<u{width}").tobytes())
                    out.write(record)
                    rows.append((part, name, doc, offset, len(record), width, len(ids), start))
                    offset, start = offset + len(record), start + len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)], INDEX_NAMES)

    text = F.col(text_col)
    order = [F.col("id"), F.xxhash64("text")]
    (docs.select(F.col(id_col).alias("id"), text.alias("text")).repartitionByRange(*order)
     .sortWithinPartitions(*order).mapInArrow(write, INDEX).write.parquet(f"{path}/index"))


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
INDEX_TYPES = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[c.split()[1]] for c in INDEX.split(", ")]


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, with ``start``: the number of ids in all records before it.

    Starts are summed over one row per file, not over the records.
    """
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    return index.join(parts, "part").withColumn("start", F.col("_before") + F.col("start_in_part")).drop("_before")


def read_tokens(index: DataFrame, path: str) -> DataFrame:
    """Fetch and verify the records of an index, or of any rows chosen from it.

    Returns ``id``, ``start`` and ``ids``: the ids as little-endian unsigned 32-bit integers.
    Records that follow each other in the index and in the file are read at once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(path)
        for batch in batches:
            rows = batch.to_pylist()
            for _, run in itertools.groupby(_chained(rows), key=lambda x: x[0]):
                block = [row for _, row in run]
                with system.open_input_file(f"{root}/data/{block[0]['file']}") as f:
                    f.seek(block[0]["offset"])
                    data = f.read(sum(r["n_bytes"] for r in block))
                at, ids = 0, []
                for r in block:
                    payload = unframe(data[at:at + r["n_bytes"]])
                    ids.append(np.frombuffer(payload, f"<u{r['width']}").astype("<u4").tobytes())
                    at += r["n_bytes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["id"] for r in block], pa.int64()), pa.array([r["start"] for r in block], pa.int64()),
                     pa.array(ids, pa.binary())], ["id", "start", "ids"])

    return (index.select("file", "id", "offset", "n_bytes", "width", "start")
            .mapInArrow(read, "id long, start long, ids binary"))


def _chained(rows: list[dict], most: int = 8 << 20) -> Iterator[tuple[int, dict]]:
    """Number the blocks of neighbouring records, each of about ``most`` bytes at most."""
    block, size, end = 0, 0, None
    for r in rows:
        if end is not None and (end != (r["file"], r["offset"]) or size >= most):
            block, size = block + 1, 0
        size, end = size + r["n_bytes"], (r["file"], r["offset"] + r["n_bytes"])
        yield block, r

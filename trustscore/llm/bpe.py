"""BPE encoding by forced boundaries, and decoding, for tokenizers with word ends.

Byte-pair merging is slow on long words because every merge looks at the whole
word. But two neighbouring bytes that never stand side by side inside any
token of the vocabulary can never be merged across: the cut between them is
certain. Words are cut at these places, the fragments are encoded on their own
(most repeat, so their ids are remembered), and the ids are concatenated. The
result equals that of encoding the whole text at once.

The tokenizer file is one that ``words.WordEncoder`` can read. It must be readable under the same
path on every executor.

Null and empty texts encode to no ids and decode to an empty text. Special
tokens written out in a text become their ids, as in the library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trustscore.llm.words import WordEncoder, WordMemory, pack


class ForcedBoundaryBpe(WordEncoder):
    """Encodes single words by their fragments; build one per Python worker with ``load``."""

    def __init__(self, path: str):
        from tokenizers import models

        super().__init__(path, size=93_000)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.vocab = vocab = model["vocab"]
        merges = [tuple(m) for m in model["merges"]]
        self.end = end = model["end_of_word_suffix"] or ""
        bare = (t.removesuffix(end) + " " * t.endswith(end) for t in vocab)
        self.inner_pairs = {pair for t in bare for pair in zip(t, t[1:])}
        self._inner = models.BPE(vocab, merges)
        self._last = models.BPE(vocab, merges, end_of_word_suffix=end)
        self._fragments = WordMemory(self._encode_fragment, 37_000)

    def cut(self, piece: str) -> list[str]:
        """The piece cut wherever two bytes never meet inside a token."""
        out, start = [], 0
        for i, pair in enumerate(zip(piece, piece[1:]), 1):
            if pair not in self.inner_pairs:
                out.append(piece[start:i])
                start = i
        return [*out, piece[start:]]

    def _encode_fragment(self, fragment: str) -> bytes:
        """Ids of a fragment; one that ends its word carries a trailing space as a mark."""
        if fragment[-1] == " ":
            return pack(t.id for t in self._last.tokenize(fragment[:-1]))
        return pack(t.id for t in self._inner.tokenize(fragment))

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece of a word, in the alphabet of bytes."""
        return b"".join(map(self._fragments.__getitem__, self.cut(piece + " ")))


@lru_cache(maxsize=2)
def load(path: str) -> ForcedBoundaryBpe:
    """The encoder of a tokenizer file, built once per Python worker."""
    return ForcedBoundaryBpe(path)


@lru_cache(maxsize=2)
def load_tokens(path: str) -> pa.StringArray:
    """The tokens of a tokenizer file by id, special ones included; all that decoding needs."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = load(tokenizer).words
        for texts in batches:
            ids = [words.text_ids(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")(text)


def _joined(ids: pa.ListArray, tokens: pa.StringArray) -> pa.StringArray:
    words = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens.take(ids.flatten()))
    return pc.binary_join(words, " ")


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of an array of token ids: the tokens joined by one space, special ones included."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = load_tokens(tokenizer)
        for lists in batches:
            parts = [lists[i:i + 500] for i in range(0, len(lists), 500)]
            yield pa.chunked_array([_joined(p, tokens) for p in parts], pa.string()).combine_chunks()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(ids)

"""Encoding word by word, with a bounded memory of encoded words, for tokenizer tasks."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable

_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE_BUT_SEPARATORS = re.compile(rf"[^\S{_SEPARATORS}]+")


def pack(ids: Iterable[int]) -> bytes:
    """Token ids as 32-bit integers."""
    return array("i", ids).tobytes()


def space_split(text: str) -> list[str]:
    """The text cut at Unicode white space, without empty pieces.

    ``str.split`` also cuts at the four ASCII information separators, which
    Unicode (and the tokenizers) do not count as white space.
    """
    if any(c in text for c in _SEPARATORS):
        return [w for w in _SPACE_BUT_SEPARATORS.split(text) if w]
    return text.split()


class WordMemory(dict):
    """word -> token ids (see ``pack``), computed on first use.

    Holds two generations of at most ``size`` words, about 215 bytes each: when the current one is
    full it becomes the old one, and words still in use move over. Frequent
    words stay, memory stays bounded, and results never depend on it.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int):
        super().__init__()
        self._encode, self._size, self._old = encode, size, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) > 200:
            return ids
        if len(self) >= self._size:
            self._old = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """The ids of all words of a text, in order."""
        return b"".join(map(self.__getitem__, space_split(text))) if text else b""


class WordEncoder:
    """Encodes single words to what a ``tokenizers`` JSON file gives for them; build one per Python worker.

    The file's model is a byte-level BPE that lower-cases, splits by one pattern that never keeps
    white space (so words can be encoded one by one) and has no post-processing. Words of Latin-1 letters
    and signs have a short way: they are split here, and only their pieces go to the library's model.
    ``words`` holds the ids of words seen before, twice ``size`` at most.
    """

    def __init__(self, path: str, size: int = 300_000):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        whole = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.highest_id = max([*spec["model"]["vocab"].values(), *self.special.values()])
        self._special_re = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._normalizer, self._splitter, self._model = whole.normalizer, whole.pre_tokenizer, whole.model
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self._piece = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {c: alphabet.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256)}
        self.words = WordMemory(self.encode_word, size)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece of a word, in the alphabet of bytes."""
        return pack([t.id for t in self._model.tokenize(piece)])

    def encode_word(self, word: str) -> bytes:
        """Ids of one run of non-space characters."""
        if self._special_re and "<" in word and len(parts := self._special_re.split(word)) > 1:
            return b"".join(pack([self.special[p]]) if p in self.special else self.words[p] for p in parts if p)
        if word.isprintable() and (word.isascii() or max(word) < "\u0100"):  # needs no normalizing beyond case
            lower = word.lower()
            pieces = [lower] if lower.isalpha() else self._piece.findall(lower)
            if pieces == [word]:
                return self.encode_piece(word if word.isascii() else word.translate(self._bytes))
            return b"".join(map(self.words.__getitem__, pieces))
        normal = self._normalizer.normalize_str(word)
        return b"".join(self.encode_piece(piece) for piece, _ in self._splitter.pre_tokenize_str(normal))

"""Language identification by compression.

One zstandard dictionary of raw text per language is filled from a bounded
sample of labelled documents. A text is compressed with every dictionary, and
the language whose dictionary makes it smallest wins: shared words and endings
become short references. A prediction is rejected when the runner-up is almost
as small.

Letters only are compared, lower-cased, and each distinct word once, so that
neither punctuation nor a word repeated a thousand times decides. Whole texts
are used at any length.

A text that is null or has no letter is ``und`` and rejected. Languages with no
labelled text cannot be predicted; a null label is no label. Without any labelled
text, everything is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
RESULT = "struct<lang: string, score: double, rejected: boolean>"
_NO_LETTERS = re.compile(r"[\W\d_]+")
#: zstandard's parameters: level, and texts are compressed in blocks so that the dictionary stays near.
LEVEL, BLOCK = 6, 4096


def distinct_words(text: str) -> bytes:
    """The text's distinct words in order of first use, lower-cased; empty if it has no letter."""
    return " ".join(dict.fromkeys(_NO_LETTERS.sub(" ", text.lower()).split())).encode()


def fit_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                     docs_per_language: int = 200, dictionary_bytes: int = 65536, max_languages: int = 500) -> dict[str, bytes]:
    """Raw-content dictionaries by language from a bounded sample of labelled documents.

    The sample is the ``docs_per_language`` documents of each language with the smallest hashes, with their whole texts.
    A dictionary holds their distinct words, up to ``dictionary_bytes`` of them: those in most of the documents (ties: the
    first in the alphabet), the most frequent last, where references to them are shortest. Only dictionaries reach the driver. More than ``max_languages`` labels raise.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id", "text"), "id")
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language))
    common = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    words = (sample.select("lang", F.explode(F.split(_distinct_words("text"), " ")).alias("word")).where("word != ''")
             .groupBy("lang", "word").count()
             .withColumn("size", F.sum(F.octet_length("word") + 1).over(common.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("size") <= dictionary_bytes).orderBy("lang", F.desc("size")))
    found: dict[str, list[str]] = {}
    for r in words.select("lang", "word").toLocalIterator():
        found.setdefault(r["lang"], []).append(r["word"])
        if len(found) > max_languages:
            raise ValueError(f"more than {max_languages} languages: are these labels languages?")
    return {lang: f" {' '.join(w)} ".encode() for lang, w in found.items()}


def _distinct_words(text: str) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([distinct_words(t.as_py()).decode() for t in texts], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(F.col(text))


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard as z

    out = []
    for lang, content in dictionaries:
        d = z.ZstdCompressionDict(content, dict_type=z.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        out.append((lang, z.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False,
                                           write_checksum=False, write_dict_id=False)))
    return out


def classify(text: str | None, compressors: list, min_margin: float) -> tuple[str, float, bool]:
    """Language, score (0 to 1: how much longer the runner-up is) and whether to reject."""
    words = distinct_words(text) if text and any(map(str.isalpha, text)) else b""
    if not words or not compressors:
        return UNKNOWN, 0.0, True
    blocks = [b" " + words[i:i + BLOCK] + b" " for i in range(0, len(words), BLOCK)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, False
    score = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], score, score < min_margin


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each text."""
    content = tuple(sorted(dictionaries.items()))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(content)
        for texts in batches:
            found = [classify(t.as_py(), compressors, min_margin) for t in texts]
            lang, score, rejected = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                ["lang", "score", "rejected"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, RESULT)(text)

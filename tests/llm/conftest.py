"""Small made-up documents, odd ones among them, for the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("id", T.StringType()),
                         T.StructField("tokens", T.StringType())])

#: Rows with nulls, empty and white texts, repeated rows, a repeated id, ties and odd characters, all made up.
ODD_TEXTS = [
    None, "", " \n\t ", "\n", "one", "The same line, long enough to count.\nshort\nThe same line, long enough to count.",
    "  the SAME line, long enough to count.\t\nunique to this document, and long", "x\nthe same line, long enough to count.",
    "ÉCOLE ΣΑΣ İstanbul ﬁ é \u0085 a b \x1c!   q​z 😀😀 🏳️‍🌈 don't we'll I'm",
    "a<|endoftext|>b <|startoftext|> <|endoftext", "z" * 5000 + " " + "ab" * 3000 + "!" * 400, "word " * 3000,
    "naïve café 1234567 ½ ² Ⅷ ñllñ ththwhwh qxqxzj",
]


@pytest.fixture(scope="session")
def odd_rows():
    rows = [(i, t, None if i % 5 == 0 else "en", "clash", None) for i, t in enumerate(ODD_TEXTS)]
    return [*rows, rows[5], (6, "another text under an id that is taken", "de", None, "clash"), (None, "no id", "de", None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENT).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

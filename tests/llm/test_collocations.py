"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_root
from trustscore.llm import collocations, quotient_filter
from trustscore.sources.sinks import work_path


def plain_phrases(rows, least=10, most=2000):
    """(lang, rank, phrase, a, l, r, n, score) of every listed phrase."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {}
        for p, c in often.items():
            if len(p) == 3:
                for q in (p[:2], p[1:]):
                    inside[q] = max(inside.get(q, 0), c)
        found = []
        for p, a in often.items():
            if len(p) == 2 and 100 * inside.get(p, 0) >= 50 * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("id_bits, shard_bits", [(1, 0), (7, 3), (21, 5), (22, 9), (31, 12)])
def test_filters_are_lossless(id_bits, shard_bits):
    rng = np.random.default_rng(id_bits)
    layout = quotient_filter.Layout(id_bits, shard_bits)
    grams = rng.integers(0, 1 << id_bits, (3, 5000), dtype=np.uint64)
    grams[:, :2000] = grams[:, :1]
    want = Counter(zip(*grams.tolist()))
    shards = {}
    for part in np.array_split(grams, 3, axis=1):
        left, right, n = quotient_filter.counted(*layout.permute(*part), None, layout.half)
        for s in np.unique(layout.shard(left)):
            own = layout.shard(left) == s
            shards.setdefault(int(s), []).append(quotient_filter.pack(layout, left[own], right[own], n[own]))
    got = Counter()
    for s, filters in shards.items():
        left, right, n = quotient_filter.merge(layout, s, filters)
        got.update(dict(zip(zip(*(x.tolist() for x in layout.restore(left, right))), n.tolist())))
    assert got == want


def test_odd_texts_ties_and_long_texts(spark):
    rng = random.Random(3)
    words = ["of", "the", "New", "york", "a\x01", "a", "é", "don't", "x" * 70, "日本"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "!"]) for _ in range(n))
    rows = [(text(300), rng.choice(["en", "de", None, "und"])) for _ in range(40)]
    rows += [(None, "en"), ("", None), (" . ", "fr"), ("same words again " * 4000, "en"), (text(20_000), "de"), *rows[:5]]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, f string, id int").repartition(4)
    got = collocations.mine(df, work_path(spark, "phrases"), most=50)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, most=50)


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine(df, work_path(spark, "phrases")).collect() == []


def test_whole_table(spark):
    docs = spark.read.parquet(str(data_root() / "sf0.01" / "documents.parquet"))
    got = collocations.mine(docs, work_path(spark, "phrases"))
    assert sorted(map(tuple, got.collect())) == plain_phrases([(r.text, r.lang) for r in docs.select("text", "lang").collect()])


def test_scores_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    row = spark.range(1).select(collocations.exact_score(F.lit(a), F.lit(left), F.lit(right))).first()
    assert row[0] == 1_000_000 * a * a // (left * right)

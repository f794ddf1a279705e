"""The language model against counts in plain Python, and on held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trustscore.llm import kneser_ney


def tokens(text):
    return [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def plain_scores(training, texts):
    """(tokens, known, base score, score) of each text, by the formulas over dictionaries."""
    words, pairs = Counter(), Counter()
    for t in training:
        w = tokens(t)
        words.update(w)
        pairs.update(zip(["<start>", *w], w))
    firsts = Counter()
    for (u, _), c in pairs.items():
        firsts[u] += c
    seconds = Counter(w for _, w in pairs)

    def discounts(counts):
        return kneser_ney._discounts(*(sum(c == k for c in counts.values()) for k in range(1, 5)))

    d2, d1 = discounts(pairs), discounts(seconds)
    off = lambda c, d: d[min(c, 3) - 1] if c else 0
    left = sum(off(c, d1) for c in seconds.values()) / len(pairs)
    back = Counter()
    for (u, _), c in pairs.items():
        back[u] += off(c, d2) / firsts[u]
    total, out = words.total(), []
    for t in texts:
        w, base, score = tokens(t), 0.0, 0.0
        for u, x in zip(["<start>", *w], w):
            base += math.log10((words[x] + 1) / (total + len(words) + 1))
            lower = (seconds[x] - off(seconds[x], d1)) / len(pairs) + left / (len(words) + 1)
            upper = (pairs[u, x] - off(pairs[u, x], d2)) / firsts[u] if firsts[u] else 0
            score += math.log10(upper + (back[u] if firsts[u] else 1) * lower)
        out.append((len(w), sum(words[x] > 0 for x in w), base, score))
    return out


@pytest.mark.parametrize("size", [0, 3, 400])
def test_scores_equal_plain_counts(spark, scratch, odd_rows, size):
    rng = random.Random(size)
    say = lambda: " ".join(rng.choices(["the", "The", "cat", "sat", "on", "a", "mat", "dog", "ran"], [9, 5, 4, 4, 3, 3, 2, 1, 1], k=12))
    training = [say() for _ in range(size)] + [None] * (size > 0)
    texts = [say() for _ in range(20)] + ["unknown words here", *[r[1] for r in odd_rows]]
    docs = spark.createDataFrame([(t,) for t in training], "text string").repartition(3)
    model = kneser_ney.train(docs, f"file://{scratch}/model")
    scored = spark.createDataFrame([(t,) for t in texts], "text string").select(kneser_ney.score(F.col("text"), model).alias("s")).collect()
    if not training:
        assert all(r.s.score == 0 and r.s.n_known == 0 for r in scored)
        return
    for r, want in zip(scored, plain_scores(training, texts), strict=True):
        assert tuple(r.s) == pytest.approx(want)
        assert r.s.score <= 0


def test_word_order_makes_held_out_texts_likelier(spark, scratch):
    rng = random.Random(400)
    names = ["the", "cat", "sat", "on", "a", "mat", "dog", "ran"]
    follows = {w: rng.sample(names, 3) for w in names}

    def say():
        words = [rng.choice(names)]
        while len(words) < 12:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    frame = lambda n: spark.createDataFrame([(say(),) for _ in range(n)], "text string")
    model = kneser_ney.train(frame(400), f"file://{scratch}/model")
    scored = frame(100).select(kneser_ney.score(F.col("text"), model).alias("s")).collect()
    assert all(r.s.score > r.s.base_score for r in scored)


def test_base_scores_are_probabilities(spark, scratch):
    """Over all known words, the end and one unknown word they sum to 1."""
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    model = kneser_ney.train(frame(["a b a c", "b a"]), f"file://{scratch}/model")
    end, *words = [r.s.base_score for r in frame(["", "a", "b", "c", "unknown"]).select(kneser_ney.score(F.col("text"), model).alias("s")).collect()]
    assert 10**end + sum(10 ** (w - end) for w in words) == pytest.approx(1)

"""Fingerprints against entropies computed window by window, and on edited texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trustscore.llm import fingerprints as fp

RANKS = np.arange(fp.CLASSES, dtype=np.uint64)


def made_text(rng, n):
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(300)]
    return " ".join(rng.choices(words, k=n))


def filters(*texts):
    return fp._filters(pa.array(texts, pa.string()), RANKS)


def test_entropy_of_every_window():
    data = b"aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" + bytes(range(40)) + b"the cat sat on the mat and ate the rat" * 3
    got = fp.entropy_classes(np.frombuffer(data, np.uint8))
    for i, c in enumerate(got):
        counts = Counter(data[i:i + fp.WINDOW]).values()
        entropy = -sum(n / fp.WINDOW * math.log2(n / fp.WINDOW) for n in counts)
        assert abs(int(c) - entropy / 5 * (fp.CLASSES - 1)) <= 1.01


def test_picked_windows_match_a_plain_search():
    rng = random.Random(1)
    texts = [made_text(rng, n) for n in (1, 8, 12, 40, 200)] + ["", "x" * 33, "short"]
    data, at = fp._joined(pa.array(texts))
    want = Counter()
    for a, b in zip(at[:-1], at[1:]):
        n = b - a - fp.WINDOW + 1
        if n > 0:
            own = data[a:b]
            total, factor = fp.hashing.prefix_hashes(data)
            content = (total[a + fp.WINDOW:b + 1] - total[a:b + 1 - fp.WINDOW]) * factor[a:b + 1 - fp.WINDOW] >> np.uint64(32)
            key = list(zip(fp.entropy_classes(own).tolist(), content.tolist(), range(a, b)))
            want.update(min(key[i:i + fp.NEIGHBOURS])[2] for i in range(max(1, n - fp.NEIGHBOURS + 1)))
    place, count = fp._picked(data, at, RANKS)
    assert dict(zip(place.tolist(), count.tolist())) == want


def test_long_texts_do_not_depend_on_stretches(monkeypatch):
    text = made_text(random.Random(2), 4000)
    whole = filters(text, "next", text)
    monkeypatch.setattr(fp, "_STRETCH", 1000)
    assert filters(text, "next", text) == whole and whole[0] == whole[2]


def test_likeness_follows_what_texts_share():
    rng = random.Random(3)
    edited, other = [], []
    for n in (60, 100, 300, 1000, 5000, 20_000):
        a, b = made_text(rng, n), made_text(rng, n)
        mixed = a[:len(a) * 2 // 3] + b[:len(a) // 3]
        x, y, z = filters(a, mixed, b)
        assert fp.chain_likeness(x, x) == 1 and fp.chain_likeness(x, y) == fp.chain_likeness(y, x)
        edited.append(fp.chain_likeness(x, y))
        other.append(fp.chain_likeness(x, z))
    assert min(edited) > 0.25 and max(other) < 0.1, (edited, other)


def test_odd_documents(spark, odd_docs, no_docs):
    rarity = fp.fit_rarity(odd_docs)
    assert sorted(rarity) == list(range(fp.CLASSES))
    own = odd_docs.select("text", fp.fingerprint(F.col("text"), rarity).alias("own"))
    rows = own.select("text", "own", fp.likeness(F.col("own"), F.col("own")).alias("same"), fp.likeness(F.col("own"), F.lit(None).cast("binary")).alias("none")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert bool(r.own) == bool(r.text) and r.same == float(bool(r.text)) and r.none == 0
    assert len({(r.text, bytes(r.own)) for r in rows}) == len({r.text for r in rows})
    assert no_docs.select(fp.fingerprint(F.col("text"), fp.fit_rarity(no_docs))).collect() == []

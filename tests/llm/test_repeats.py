"""Removal of repeated passages against a dictionary of all strings."""

from __future__ import annotations

import random
from collections import Counter

from trustscore.llm import repeats


def plain_removal(rows, length):
    """(id, bytes, removed, spans, kept) by looking every string up."""
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - length + 1):
            first[b[p:p + length]] = min(first.get(b[p:p + length], (i, p)), (i, p))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if first[b[p:p + length]] < (i, p):
                gone[p:p + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return Counter(out)


def test_equals_looking_every_string_up(spark, scratch, odd_rows, no_docs):
    rng = random.Random(9)
    letters = lambda n, of="abcdefgé ": "".join(rng.choices(of, k=n))
    passages = [letters(rng.randint(60, 400)) for _ in range(8)]
    rows = [(r[0], r[1]) for r in odd_rows if r[0] is not None]
    for i in range(100, 260):
        text = "".join(rng.choice([letters(rng.randint(0, 150)), rng.choice(passages), rng.choice(passages)[20:]]) for _ in range(rng.randint(0, 6)))
        if i % 9 == 0:
            text += rng.choice(["ab", "a", "xyz" * 20]) * rng.randint(1, 200)
        rows.append((i, text))
    rows += [(1000 + i, rows[40 + i][1]) for i in range(20)] + [rows[50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = Counter(tuple(r[:4]) + (bytes(r.kept),) for r in repeats.remove_repeats(docs, f"file://{scratch}/r").collect())
    assert got == plain_removal(rows, 100)
    assert sum(n * r[2] for r, n in got.items()) > 1000
    assert repeats.remove_repeats(no_docs, f"file://{scratch}/n").count() == 0


def test_short_periodic_texts(spark, scratch):
    """Each text repeats only itself, within one or two hundred bytes."""
    units = ["a", "-=", "one ", "word after word ", "".join(map(chr, range(40, 73))), "".join(map(chr, range(40, 108))), "".join(map(chr, range(40, 109)))]
    for k, size in enumerate([101, 102, 130, 150, 168, 169, 170, 240]):
        rows = [(i, (chr(0x4E00 + i) + u * size).encode()[:size + 3].decode()) for i, u in enumerate(units)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        got = Counter(tuple(r[:4]) + (bytes(r.kept),) for r in repeats.remove_repeats(docs, f"file://{scratch}/{k}").collect())
        assert got == plain_removal(rows, 100)
    alone = spark.createDataFrame([(1, "a" * 130)], "doc_id long, text string")
    assert repeats.remove_repeats(alone, f"file://{scratch}/alone").first().n_removed == 129

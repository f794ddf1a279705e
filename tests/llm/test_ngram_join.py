"""The similarity join against all pairs, and components against union-find."""

from __future__ import annotations

import random
import re

from trustscore.llm import ngram_join
from trustscore.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def smallest_reachable(ids, edges):
    """id -> smallest id of its component."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        lo, hi = sorted((root(a), root(b)))
        parent[hi] = lo
    return {i: root(i) for i in ids}


def all_pairs(rows, n, percent):
    """id -> (set size, component) by comparing every pair."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    ids = sorted(sets)
    edges = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    part = smallest_reachable(ids, edges)
    return {i: (len(sets[i]), part[i]) for i in ids}


def test_links_equal_all_pairs(spark, odd_rows):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = " ".join(word() for _ in range(30))
    rows = [(r[0] + 1000, r[1]) for r in odd_rows[:13]]
    for base in range(25):
        original = [word() for _ in range(rng.choice([3, 4, 8, 20, 60, 200]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(original)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            text = " ".join(copy) + (" " + passage if base % 3 == 0 else "")
            rows.append((len(rows), text.upper() if base % 4 == 0 else text.replace(" ", "\n ")))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for n, percent in ((4, 85), (2, 60)):
        found = {r.id: (r.n_shingles, r.component_id) for r in ngram_join.link(docs, n, percent).collect()}
        assert found == all_pairs(rows, n, percent)


def test_edited_copies_around_the_threshold(spark):
    """One text edited again and again: many pairs are close, few are linked, some only through a third copy."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    copies = [[word() for _ in range(150)]]
    while len(copies) < 250:
        copy = list(copies[0] if rng.random() < 0.7 else rng.choice(copies))
        for _ in range(rng.choice([1, 2, 3, 4, 6])):
            copy[rng.randrange(len(copy))] = word()
        copies.append(copy[:rng.choice([150, 150, 147, 140])])
    rng.shuffle(copies)
    rows = [(i, " ".join(c)) for i, c in enumerate(copies)] + [(7, "another text with an id that is taken")]
    expected = all_pairs(rows[:-1], 4, 85)
    assert 20 < len({c for _, c in expected.values()}) < 240
    found = ngram_join.link(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.id: r.component_id for r in found.collect()} == {i: c for i, (_, c) in expected.items()}


def test_pairs_at_a_low_threshold_are_found(spark):
    """Each pair shares 60 of 100 words and nothing with other pairs."""
    rows = [(2 * p + side, " ".join(f"w{p}x{k}" for k in [*range(60), *range(60 + 20 * side, 80 + 20 * side)])) for p in range(300) for side in (0, 1)]
    found = ngram_join.link(spark.createDataFrame(rows, "doc_id long, text string"), 1, 60)
    assert {r.id: r.component_id for r in found.collect()} == {i: i - i % 2 for i, _ in rows}


def test_tiles_miss_few_pairs_at_any_threshold():
    for percent in range(1, 100):
        tiles, rows = ngram_join.tiling(percent)
        assert (1 - (percent / 100) ** rows) ** tiles <= 0.00001 * (1 + 1e-9)


def test_odd_and_empty_tables(odd_docs, odd_rows, no_docs):
    found = ngram_join.link(odd_docs).collect()
    assert len(found) == len(odd_rows)
    assert {r.component_id for r in found if r.id == 5} == {5}
    assert ngram_join.link(no_docs).count() == 0


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    some = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    edges = chain + star + some + star[:5] + [(3, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = [(a, b) for a, b in edges if a != b]
    assert found == smallest_reachable({x for e in linked for x in e}, linked)

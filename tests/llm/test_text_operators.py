"""Line dedup, token files, BPE, personal data, languages and decontamination against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trustscore.llm import bpe, decontaminate, language, line_dedup, pii, token_files
from trustscore.llm.words import WordEncoder, pack

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_line_dedup(rows):
    """(id, text) rows -> (id, lines, dropped lines, kept text) by the definition."""
    key = lambda line: line.strip(WHITE).translate(LOWER)
    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20 and i is not None:
                held[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < 3 or i == max(held[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_line_dedup(odd_docs, odd_rows, no_docs):
    got = line_dedup.dedup_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "line_dedup"]
    found = [(r.doc_id, r.line_dedup.n_lines, r.line_dedup.n_dropped, r.text) for r in got.collect()]
    want = plain_line_dedup([r[:2] for r in odd_rows])
    assert Counter(found) == Counter(want)
    assert sum(w[2] for w in want) >= 3
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_encoding_and_decoding_equal_the_library(odd_docs, no_docs, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    ids = odd_docs.select("text", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    for r in ids.withColumn("decoded", bpe.decode(F.col("ids"), tokenizer)).collect():
        want = whole.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want, (r.text or "")[:80]
        assert r.decoded == whole.decode(want, skip_special_tokens=False)
    assert no_docs.select(bpe.encode(F.col("text"), tokenizer)).count() == 0


def test_every_character_encodes_as_in_the_library(tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    plain, by_fragments = WordEncoder(tokenizer), bpe.load(tokenizer)
    for c in map(chr, range(0x600)):
        for text in (c, f"a{c}B", f"{c}'S", f"'{c}1", f"É{c}{c}.x"):
            ids = pack(whole.encode(text, add_special_tokens=False).ids)
            assert plain.words.text_ids(text) == by_fragments.words.text_ids(text) == ids, (text, ord(c))


def test_cuts_never_separate_a_token(tokenizer):
    encoder = bpe.load(tokenizer)
    assert len(encoder.cut("qxzjthe")) > 1 and "".join(encoder.cut("qxzjthe ")) == "qxzjthe "
    assert all(len(encoder.cut(t.removesuffix(encoder.end))) == 1 for t in encoder.vocab)


def test_token_files_round_trip(spark, odd_docs, odd_rows, no_docs, tokenizer, scratch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    token_files.write_tokens(odd_docs, f"file://{scratch}/t", tokenizer, end_id=1)
    index = token_files.read_index(spark, f"file://{scratch}/t")
    rows = sorted(token_files.read_tokens(index, f"file://{scratch}/t").collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted((r[0] for r in odd_rows), key=lambda i: -1 if i is None else i)
    encoded = lambda t: (*whole.encode(t or "", add_special_tokens=False).ids, 1)
    assert Counter((r.id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == Counter(
        (r[0], encoded(r[1])) for r in odd_rows)
    start = 0
    for r in rows:
        assert r.start == start
        start += len(r.ids) // 4
    one = token_files.read_tokens(index.where("id = 4"), f"file://{scratch}/t").collect()
    assert [r.id for r in one] == [4]
    token_files.write_tokens(no_docs, f"file://{scratch}/none", tokenizer, end_id=1)
    assert token_files.read_index(spark, f"file://{scratch}/none").count() == 0


def test_damaged_records_are_noticed():
    record = token_files.frame(b"\x01\x02\x03\x04")
    assert token_files.unframe(record) == b"\x01\x02\x03\x04"
    for i in range(len(record)):
        damaged = record[:i] + bytes([record[i] ^ 4]) + record[i + 1:]
        with pytest.raises(ValueError):
            token_files.unframe(damaged)


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD, PHONE = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_pii(text):
    """The four base kinds by patterns over the whole text."""
    out = [(*m.span(), "email") for m in re.finditer(EMAIL, text)]
    out += [(*m.span(), "ip") for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(CARD, text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if k % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for k, x in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and total % 10 == 0:
            out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in re.finditer(PHONE, text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_personal_data_equals_whole_text_patterns():
    rng = random.Random(5)
    pieces = ["a@b.cd", "@", ".", "-", " ", "+", "(", ")", "1", "25", "256", "0", "192.168.0.1", "4111 1111-1111 1111", "x.y",
              "+1 (555) 010-2345", "4111111111111111", "é", "\n", "@e.f", "..", "10.0.0.1.2.3.4.5", "  "]  # made up
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert [s for s in pii.find(text) if s[2] in pii.BASE_KINDS] == plain_pii(text), repr(text)


def test_personal_data_beyond_patterns_and_masking(spark, no_docs):
    # Made-up credentials and addresses.
    text = 'see ftp://jo:pw1@host.example/x, IBAN: DE12500105170648489890 or token = "ab12cd34"; mail jo@example.com.'
    assert [(text[a:b], k) for a, b, k in pii.find(text) if k != "email"] == [
        ("DE12500105170648489890", "account"), ("ab12cd34", "account")]
    df = spark.createDataFrame([(text,), (None,), ("",), ("1" * 100_000,), ("a@" * 50_000,)], "text string")
    got = df.select("text", pii.spans(F.col("text")).alias("s"), pii.masked(F.col("text")).alias("m")).collect()
    assert "<email>." in got[0].m and "<account>" in got[0].m and "jo@example.com" not in got[0].m
    assert [(r.s, r.m == r.text) for r in got[1:]] == [([], True)] * 4
    assert no_docs.select(pii.spans(F.col("text"))).count() == 0


@pytest.mark.parametrize("text, found", [  # made-up numbers, and examples from IBAN descriptions
    ("IBAN: DE89 3704 0044 0532 0130 00 by May", "DE89 3704 0044 0532 0130 00"),
    ("IBAN DE89-3704-0044-0532-0130-00, 2 days", "DE89-3704-0044-0532-0130-00"),
    ("iban: GB82 WEST 1234 5698 7654 32 2024", "GB82 WEST 1234 5698 7654 32"),
    ("IBAN: DE89 3704 0044 0532 0130 01 is mistyped", "DE89 3704 0044 0532 0130 01"),
    ("IBAN: DE89370400440532013000 2024", "DE89370400440532013000"),
    ("account no. 1234 5678 90 was closed", "1234 5678 90"),
    ("SSN 123 45 6789", "123 45 6789"),
    ("account 12345678 was closed 2nd", "12345678"),
    ("account 12345678 2nd notice", "12345678"),
    ("account 12 was closed", None),
])
def test_grouped_identifiers(text, found):
    assert [(text[a:b], k) for a, b, k in pii.find(text)] == ([(found, "account")] if found else [])


@pytest.fixture(scope="module")
def made_up_languages(spark):
    """Two made-up languages with their own syllables."""
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "shi", "no"], "bb": ["ber", "sch", "ung", "eit", "zen", "ger"]}
    say = lambda s: " ".join("".join(rng.choices(s, k=rng.randint(1, 4))) for _ in range(40))
    rows = [(i, say(syllables[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(made_up_languages, odd_docs, no_docs):
    dictionaries = language.fit_dictionaries(made_up_languages.where("doc_id < 60"))
    assert set(dictionaries) == {"aa", "bb"}
    held_out = made_up_languages.where("doc_id >= 60")
    found = held_out.select("lang", language.identify(F.col("text"), dictionaries).alias("f")).collect()
    assert all(r.f.lang == r.lang and not r.f.rejected and 0 < r.f.score <= 1 for r in found)
    odd = odd_docs.select("text", language.identify(F.col("text"), dictionaries).alias("f")).collect()
    assert all((r.f.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    assert language.fit_dictionaries(no_docs) == {}
    nothing = odd_docs.select(language.identify(F.col("text"), {}).alias("f")).collect()
    assert {r.f.lang for r in nothing} == {"und"}


def test_decontamination_finds_copies_with_replaced_words(spark, odd_docs, no_docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [(k, " ".join(word() for _ in range(30))) for k in range(12)] + [(90, None), (91, "too short"), (None, "")]
    docs, want = [], set()
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 300))]
        if i % 3 == 0:
            copy = items[i % 12][1].upper().split()
            for k in range(0, 30, 7):
                copy[k] = word()
            at = rng.randint(0, len(text))
            text[at:at] = copy
            want.add((i, i % 12))
        docs.append((i, ", ".join(text)))
    docs += docs[:5]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    for most in (1_000_000, 10):  # with the seeds broadcast, and shuffled
        leaks = decontaminate.find_leaks(docs_df, items_df, max_broadcast_seeds=most).collect()
        assert {(r.id, r.item_id) for r in leaks} == want and len(leaks) == len(want)
        assert all(20 <= r.n_matched <= 26 for r in leaks)
    assert decontaminate.find_leaks(odd_docs, items_df).count() == 0
    assert decontaminate.find_leaks(no_docs, items_df).count() == 0
    assert decontaminate.find_leaks(docs_df, items_df.limit(0)).count() == 0


def test_short_items_match_word_for_word(spark):
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choices("abc", k=n))
    docs = [(i, say(rng.choice([1, 2, 3, 30]))) for i in range(60)] + [(60, None), (61, "")]
    items = [(i, say(1 + i % 7)) for i in range(40)] + [(40, None), (41, " ?! ")]
    leaks = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"), min_phrase=4).collect()
    holds = lambda text, item: text == item if len(item.split()) < 4 else f" {item} " in f" {text} "
    want = {(d, i) for d, text in docs for i, item in items[:40] if text and holds(text, item)}
    assert {(r.id, r.item_id) for r in leaks} == want and len(leaks) == len(want) > 40
    assert all(r.n_matched == r.n_words for r in leaks)


def test_common_words_fill_a_small_dictionary(spark):
    docs = spark.createDataFrame([(i, "xx", f"often {'seldom' if i % 2 else 'some'} {'x' * (i + 1)}") for i in range(9)] + [(9, "yy", "often " * 9999 + "end")],
                                 "doc_id long, lang string, text string")
    assert language.fit_dictionaries(docs, dictionary_bytes=11) == {"xx": b" some often ", "yy": b" often end "}

"""Personal data found from anchors.

One pass of an Aho-Corasick automaton finds anchors in a text: at-signs, digits,
schemes (``://``) and identifier cues (``iban``, ``token``, ...). Only around an anchor does
a small parser extend the span to both sides and validate it, so texts without
anchors cost one scan and no pattern runs over whole texts.

Kinds: ``email``; ``ip`` (four numbers of at most 255); ``card`` (14 to 19 digits that pass
the Luhn check); ``phone`` (a plus and 10 to 15 digits); ``address`` (a URL that
carries a user name); ``account`` (an identifier of at least 6 characters, a digit among
them, right after its cue). Groups of an identifier may be parted by single spaces or hyphens: an IBAN
ends where its country's length and its check digits say, others with the last group that has a digit and
no small letters. The last two are left out where they overlap one of the others.

Spans are in code points, the end exclusive, by start and then in the order of
kinds above. A null or empty text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]
#: Words that announce an identifier.
CUES = ("account", "acct", "api_key", "apikey", "bsn", "iban", "konto", "nif", "passport", "password",
        "secret", "siren", "ssn", "steuernummer", "tax id", "token")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_ZONE_CHARS = frozenset("0123456789 .()+-")
_ZONE = re.compile(r"[0-9 .()+-]+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_USER = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[^\s<>\"]+")
_LEAD = r"(?:\s?(?:number|nr|no)\b\.?)?\s?[:=#]?\s?[\"']?"
_AFTER_CUE = re.compile(_LEAD + r"((?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{6,})")
_GROUP = r"(?=[A-Z]*[0-9])[A-Z0-9]++(?![A-Za-z0-9_])"
_GROUPS_AFTER_CUE = re.compile(f"{_LEAD}({_GROUP}(?:[ -]{_GROUP})++)")
_IBAN_AFTER_CUE = re.compile(_LEAD + r"(([A-Za-z]{2})[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30})")
#: Characters of an IBAN by country.
_IBAN_LENGTHS = {country: int(size) for size, countries in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST",
    "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE",
    "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}


def luhn(digits: str) -> bool:
    """Whether a string of ASCII digits has a valid Luhn check digit."""
    double = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def _iban(text: str, start: int, country: str) -> tuple[int, int] | None:
    """The span of the IBAN that starts here, if its length and check digits are right."""
    size = _IBAN_LENGTHS.get(country.upper())
    m = size and re.compile(r"[A-Za-z0-9](?:[ -]?[A-Za-z0-9]){%d}(?![A-Za-z0-9_])" % (size - 1)).match(text, start)
    if m:
        plain = re.sub("[ -]", "", m[0])
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return m.span()
    return None


def _identifier(text: str, at: int) -> tuple[int, int] | None:
    """The span of the identifier after a cue that ends here."""
    if (m := _IBAN_AFTER_CUE.match(text, at)) and (span := _iban(text, m.start(1), m[2])):
        return span
    found = [m.span(1)] if (m := _AFTER_CUE.match(text, at)) else []
    if (m := _GROUPS_AFTER_CUE.match(text, at)) and sum(c.isalnum() for c in m[1]) >= 6:
        found.append(m.span(1))
    return max(found, key=lambda s: s[1], default=None)


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """IP addresses, card and phone numbers in a stretch of digits and their separators."""
    for chain in _DOTTED.finditer(text, start, end):
        groups = [m.span() for m in re.finditer("[0-9]+", chain[0])] if "." in chain[0] else []
        for k in range(0, len(groups) - 3, 4):
            if all(len(p := chain[0][a:b].lstrip("0")) <= 3 and int(p or 0) <= 255 for a, b in groups[k:k + 4]):
                yield chain.start() + groups[k][0], chain.start() + groups[k + 3][1], "ip"
    for m in _CARD.finditer(text, start, end):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield *m.span(), "card"
    for m in _PHONE.finditer(text, start, end) if "+" in text[start:end] else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield *m.span(), "phone"


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "0")
    for word in ("@", "://"):
        automaton.add_word(word, word)
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def find(text: str | None) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of one text."""
    base: list[tuple[int, int, str]] = []
    more: list[tuple[int, int, str]] = []
    zone_end = email_end = 0
    for at, anchor in _anchors().iter(text) if text else ():
        if anchor == "0":
            if at < zone_end:
                continue
            start = at
            while start > zone_end and text[start - 1] in _ZONE_CHARS:
                start -= 1
            zone_end = _ZONE.match(text, start).end()
            base += _numbers(text, start, zone_end)
        elif anchor == "@":
            start = at
            while start > email_end and _LOCAL.match(text, start - 1):
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                base.append((start, email_end, "email"))
        elif anchor == "://":
            if m := _URL_USER.match(text, at - 2):
                start = at - 2
                while start and text[start - 1].isalpha():
                    start -= 1
                more.append((start, m.end(), "address"))
        elif span := _identifier(text, at + 1):
            more.append((*span, "account"))
    by_place = lambda s: (s[0], KINDS.index(s[2]))
    base.sort(key=by_place)
    if not more:
        return base
    return sorted(base + _outside(sorted(set(more)), base), key=by_place)


def _outside(more: list[tuple[int, int, str]], base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Those of ``more`` (by start) that overlap neither ``base`` nor one kept before them."""
    kept, taken, k, reach = [], 0, 0, 0
    for start, end, kind in more:
        while k < len(base) and base[k][0] < end:
            reach, k = max(reach, base[k][1]), k + 1
        if reach <= start and taken <= start:
            kept.append((start, end, kind))
            taken = end
    return kept


def spans(text: Column) -> Column:
    """The spans of each text: array<struct<kind, start, end>>."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in find(t.as_py())] for t in texts], kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<struct<kind: string, start: int, end: int>>")(text)


def masked(text: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def mask(value: str | None) -> str | None:
        out, at = [], 0
        for start, end, kind in find(value):
            if start >= at:
                out += [value[at:start], f"<{kind}>"]
            at = max(at, end)
        return value if not out else "".join([*out, value[at:]])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([mask(t.as_py()) for t in texts], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(text)

"""Personal data in text, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, URL schemes,
digits and cue words such as ``token`` or ``iban``.  A small parser for each
anchor then reads outwards from it and checks what it found, so texts without
anchors cost one scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The kinds of personal data, in the order in which spans are listed.  The
# first four follow fixed patterns; the others need a cue in the text.
PATTERN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PATTERN_KINDS, "masked_email", "login", "account"]

SPANS = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts with the first digit of a run; trying the others would take quadratic time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MASKED_DOMAIN = re.compile(r" ?([A-Za-z0-9-]+(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]+)+)")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
# An identifier follows its cue after an optional "number" and a colon or equals sign.
# Spaces may group the digits of a number, but end any other identifier.
IDENTIFIER = re.compile(r"""(?: ?(?:number|no\.?|nr\.?|id))? ?[:=#] ?["']?([0-9](?:[ -]?[0-9])*+(?!-?[A-Za-z_])|[A-Za-z0-9](?:-?[A-Za-z0-9_])*+)""")
IBAN = re.compile(r" ?:? ?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
# How many letters and digits the account numbers of each country have.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
CUES = ["account", "acct", "passport", "ssn", "token", "api_key", "apikey", "secret", "password"]


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    anchors = {"@": "at", "://": "scheme", **dict.fromkeys("0123456789", "digit")}
    anchors |= {f"{a}at{b}": "masked" for a, b in ("()", "[]")}
    for cue in CUES:
        anchors |= dict.fromkeys((cue, cue.capitalize(), cue.upper()), "cue")
    anchors |= dict.fromkeys(("iban", "Iban", "IBAN"), "iban")
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_iban(value: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _iban_end(text: str, start: int, end: int) -> int:
    """Where the account number from ``start`` ends, or 0 if there is none; capital letters after it may reach to ``end``.

    Numbers of unknown countries end with a word, the last one that fits.
    """
    places = [i + 1 for i in range(start, end) if text[i] != " "]
    size = IBAN_SIZES.get(text[start:start + 2])
    ends = places[size - 1:size] if size else [e for e in places[:13:-1] if e == end or text[e] == " "]
    return next((e for e in ends if passes_iban(text[start:e].replace(" ", ""))), 0)


def _numbers(text: str, first: int) -> Iterator[tuple[str, int, int]]:
    """IP addresses, card numbers and phone numbers; no digit stands before ``first``."""
    for m in IP.finditer(text, first):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text, first):
        if len(m[0]) <= 37 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text, max(0, first - 1)):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def _left_of(text: str, end: int, floor: int) -> int:
    start = end
    while start > floor and text[start - 1] in LOCAL_PART:
        start -= 1
    return start


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, ordered by kind as in ``KINDS``, then by start."""
    found: list[tuple[str, int, int]] = []
    email_end, first_digit = 0, -1
    for last, (anchor, size) in automaton.iter(text):
        at = last + 1
        if anchor == "digit":
            if first_digit < 0:
                first_digit = last
        elif anchor == "at":
            start = _left_of(text, last, email_end)
            if start < last and last >= email_end and (m := DOMAIN.match(text, at)):
                found.append(("email", start, email_end := m.end()))
        elif anchor == "masked":
            end = at - size
            end -= text[end - 1:end] == " "
            start = _left_of(text, end, 0)
            if start < end and (m := MASKED_DOMAIN.match(text, at)):
                found.append(("masked_email", start, m.end()))
        elif anchor == "scheme":
            if m := LOGIN.match(text, at):
                found.append(("login", *m.span()))
        elif anchor == "iban":
            if (m := IBAN.match(text, at)) and (end := _iban_end(text, *m.span(1))):
                found.append(("account", m.start(1), end))
        elif (m := IDENTIFIER.match(text, at)) and len(m[1]) >= 6 and any("0" <= c <= "9" for c in m[1]):
            found.append(("account", *m.span(1)))
    if first_digit >= 0:
        found.extend(_numbers(text, first_digit))
    return sorted(set(found), key=lambda span: (KINDS.index(span[0]), *span[1:]))


def personal_data(text: str | Column) -> Column:
    """The spans of personal data in each whole text, as an array of ``(kind, start, end)``.

    Offsets count code points; ``end`` is exclusive.  Spans of one kind do not
    overlap, spans of different kinds may.  NULL and empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        automaton = _anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "", automaton)] for t in column], kind)

    return spans(text)

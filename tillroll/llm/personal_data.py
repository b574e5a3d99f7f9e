"""Personal data in text: patterns propose spans, checks confirm them, context words weigh them.

Base kinds, in this order: ``email``, ``ip`` (four parts up to 255), ``card``
(13 to 19 digits that pass the Luhn check) and ``phone`` (international, 9 to
15 digits). A base span that passes its check always counts. The other kinds
need a score of 0.5 or more: ``iban`` (mod-97), ``secret`` (access keys,
passwords and tokens given in the text) and ``id`` (a social security number,
which needs a context word nearby).

Positions count characters, the end excluded. Spans of one kind never overlap;
those of different kinds may. Patterns are matched in time proportional to the
text. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "secret", "id")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SECRET = re.compile(r"\bAKIA[A-Z0-9]{16}\b|\b(?:password|passwd|secret|token|api_key) ?[=:] ?\"?([A-Za-z0-9_/+-]{8,})", re.I)
_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Words within 40 characters before a span that make its kind more likely.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("address", "host", "server", "ip"),
    "card": ("card", "visa", "payment", "credit"),
    "phone": ("call", "phone", "tel", "mobile"),
    "iban": ("iban", "account", "bank"),
    "secret": ("key", "login", "credential"),
    "id": ("ssn", "social security", "insurance"),
}
_START = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "secret": 0.8, "id": 0.4}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str):
    free = 0  # end of the last address or at-sign: the part before the next one begins after it
    for m in _DOMAIN.finditer(text):
        before = text[free : m.start()]
        start = free + len(before.rstrip(_LOCAL))
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposals(text: str):
    if "@" in text:
        yield from (("email", a, b) for a, b in _emails(text))
    if re.search("[0-9]", text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                yield "ip", *m.span()
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = _digits(m[0])
                if 13 <= len(digits) <= 19 and luhn(digits):
                    yield "card", *m.span()
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    yield "phone", *m.span()
        for m in _IBAN.finditer(text):
            if mod97(m[0].replace(" ", "")):
                yield "iban", *m.span()
        for m in _SECRET.finditer(text):
            if re.search("[0-9]", m[0]):
                yield "secret", *m.span(1 if m[1] else 0)
        yield from (("id", *m.span()) for m in _ID.finditer(text))


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans, by kind in the order of ``KINDS`` and then by start."""
    found = []
    for kind, start, end in _proposals(text or ""):
        near = text[max(0, start - 40) : start].lower()
        score = min(1.0, _START[kind] + 0.2 * any(w in near for w in CONTEXT[kind]))
        if kind in BASE or score >= 0.5:
            found.append(Span(kind, start, end, score))
    return found


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    spans = find_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())]))


@pandas_udf(_SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [s._asdict() for s in find_spans(t)])


@pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask)


def personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """All rows and columns with the array of spans (kind, start, end, score) of the text."""
    return docs.withColumn(out, _spans(text))


def without_personal_data(text: Column | str) -> Column:
    """The text with personal data masked; null stays null."""
    return _masked(text)

"""Spans against the plain patterns, checks, and masking. All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            if (
                kind == "email"
                or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                or kind == "card" and 13 <= len(digits) <= 19 and pii.luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                yield kind, m.start(), m.end()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a@.-+ 0129%é(", max_size=60))
def test_base_spans_equal_the_plain_patterns(text):
    assert [s[:3] for s in pii.find_spans(text) if s.kind in pii.BASE] == list(plain_spans(text))


def test_cards_and_ibans():
    rng = random.Random(1)
    for _ in range(200):
        digits = "".join(rng.choices("0123456789", k=15))
        text = "é " + " ".join(digits + str(last) for last in range(10)).replace(" ", "\n")
        assert [s[:3] for s in pii.find_spans(text) if s.kind == "card"] == [x for x in plain_spans(text) if x[0] == "card"]
    assert pii.mod97("GB82WEST12345698765432") and not pii.mod97("GB83WEST12345698765432")


def test_other_kinds_and_masking():
    text = 'Bank GB82 WEST 1234 5698 7654 32, SSN 123-45-6789, part 123-45-6789x, password=abc123def456, mail a.b@c.example or +1 (319) 555-0132.'
    kinds = [s.kind for s in pii.find_spans(text)]
    assert kinds == ["email", "phone", "iban", "secret", "id", "id"]
    assert pii.mask(text) == "Bank [IBAN], SSN [ID], part [ID]x, password=[SECRET], mail [EMAIL] or [PHONE]."
    assert pii.mask(None) is None and pii.mask("") == "" and pii.mask("number 123-45-6789") == "number 123-45-6789"


def test_rows(spark):
    texts = [None, "", "x@y.example", "x@y.example", "9" * 300_000 + "@", "a" * 300_000, "1 " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "spans long, text string, kind string").withColumnRenamed("spans", "id")
    got = pii.personal_data(docs).collect()
    assert [len(r.spans) for r in got] == [0, 0, 1, 1, 0, 0, 0]
    masked = docs.select(pii.without_personal_data("text").alias("t")).collect()
    assert [r.t for r in masked[:4]] == [None, "", "[EMAIL]", "[EMAIL]"]

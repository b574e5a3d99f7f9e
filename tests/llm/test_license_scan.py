"""Phrases and template blocks against a plain scan; the texts are made up for the tests."""

from __future__ import annotations

import math
import random

from test_decontamination import split

from tillroll.llm import license_scan as scan


def plain(text):
    w = split(text)
    places = [(i, label) for p, label in scan.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    labels, share = {x for _, x in places}, 1.0 if places else 0.0
    all_names = [set(split(x)) for x in scan.NAMES.values()]
    for template, label in scan.TEMPLATES.items():
        own, names = set(split(template)), set(split(scan.NAMES.get(template, "")))
        rivals = {word for other in all_names if names and names < other for word in other - names}
        span = int(len(split(template)) / 0.8 + 1e-9)
        for a in range(len(w)):
            inside = set(w[a : a + span])
            common = len(own & inside)
            if w[a] in own and common >= math.ceil(len(own) * 0.8 - 1e-9) and names <= inside and not rivals & inside:
                labels.add(label)
                share = max(share, common / len(own))
    at = [i for i, _ in places]
    return len(w), len(at), min(at, default=None), max(at, default=None), sorted({x for _, x in places}), sorted(labels), share


def test_equals_plain_scan(spark):
    rng = random.Random(2)
    filler = ["the", "under", "license", "public", "mit", "of", "été", "2", "work", "is", "all"] + [f"w{i}" for i in range(40)]
    docs = [(0, None), (1, ""), (2, "MIT License, mit-license! General\npublic (license)")]
    for d in range(3, 150):
        notice = split(rng.choice([*scan.TEMPLATES]))
        notice = [w for w in notice if rng.random() > rng.choice([0, 0.1, 0.3])]
        words = [rng.choice(filler) for _ in range(rng.choice([0, 10, 200]))]
        at = rng.randint(0, len(words))
        docs.append((d, " ".join([*words[:at], *notice, *words[at:]]).upper()))
    got = scan.scan(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {d: plain(t) for d, t in docs}


def test_notices_of_other_licenses(spark):
    texts = {
        "Released under the BSD License": [],
        "Licensed under the Mozilla Public License, Version 2.0": ["mpl"],
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "He studied at MIT under the professor who had a driving license": [],
        "Rights of all kinds are reserved": [],
        "All rights\nreserved.": ["all-rights-reserved"],
        "Released under MIT License": ["mit"],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
    }
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert [r.labels for r in scan.scan(docs).orderBy("doc_id").collect()] == [*texts.values()]


def test_long_templates_at_every_position(spark):
    notice = " ".join(f"term{i}" for i in range(90))
    docs = [(d, "other " * d + notice + " other" * 50) for d in range(0, 240, 7)] + [(1000, "other " * 60_000 + notice), (1001, notice.replace("term4", "x "))]
    got = scan.scan(spark.createDataFrame(docs, "doc_id long, text string"), templates={notice: "own"}, names={}).collect()
    assert {r.doc_id: r.labels for r in got} == {d: ["own"] for d, _ in docs}


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "mit license"), (1, "mit license"), (None, "mit license")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_base) for r in scan.scan(docs).collect()) == [(0, 0), (1, 1), (1, 1)]
    assert scan.scan(docs.limit(0)).count() == 0

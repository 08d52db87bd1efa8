"""Phrase places against a plain walk, template matches against comparing all sets."""

from __future__ import annotations

import random
import re

from cadence.llm import licenses as li

TEXTS = [
    None, "", "...", "Licensed under CC BY-NC 4.0.", "cc-by CC\tBY ccby acc by cc bye", "All Rights\nReserved all rights reserved!",
    "GNU General Public License, general public licensé general  public. LICENSE", "Licensed under the Apache License, Version 2.0.",
    "under license version 2", "K all rights reserved", "w " * 20000 + "cc by", "Released under the MIT License.\nfine",
]


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for p, label in li.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    rows = {r.doc_id: r for r in li.scan_licenses(docs).collect()}
    assert {i: tuple(r[1:6]) for i, r in rows.items()} == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert rows[7].labels == "apache" and rows[8].labels == "" and rows[11].labels == "mit" and rows[0].score == 0
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows.values())
    assert li.scan_licenses(docs.where("false")).count() == 0


def test_join_equals_comparing_all_sets(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnop"
    templates = tuple((f"t{i}", " ".join(rng.sample(letters, rng.randint(3, 9)))) for i in range(8))
    lines = [(i, sorted(set(rng.choices(letters, k=rng.randint(3, 14))))) for i in range(400)]
    for share in (0.5, 0.8, 1.0):
        found = li.match_templates(spark.createDataFrame(lines, "doc_id long, words array<string>"), templates, share)
        want = {(i, label) for i, ws in lines for label, t in templates if len(set(t.split()) & set(ws)) >= share * len(t.split()) - 1e-9}
        assert {(r.doc_id, r.label) for r in found.collect()} == want


def test_wrapped_notices(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not"
    texts = {f"{label} {i}": text for label, notice in (("bsd", bsd), ("mpl", mpl)) for i, text in enumerate((
        notice, "/* " + notice, "word " * 37 + notice + " word" * 50, "\n# ".join(notice.split()), "\r\n\r\n" + notice.replace("\n", "\r\n")))}
    texts |= {f"{t[1]} all {i}": "\n".join(["other words"] * i + t[1].split()) for i, t in enumerate(li.TEMPLATES)}
    apart = "\n".join(w + " and some other words" for w in li.TEMPLATES[3][1].split())
    docs = spark.createDataFrame([*enumerate(texts.values()), (-1, apart)], "doc_id long, text string")
    rows = {r.doc_id: r.labels.split(",") for r in li.scan_licenses(docs).collect()}
    labels = [k.split()[0] for k in list(texts)[:10]] + [label for label, *_ in li.TEMPLATES]
    assert [label for i, label in enumerate(labels) if label not in rows[i]] == []
    assert rows[-1] == [""]


def test_sentences_about_licenses_are_not_notices(spark):
    nc_nd = "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    cases = {
        "The album was released under license in Japan by the label": "",
        "Released under the Apache License": "",
        "Released under license. " + "The band stayed in the studio. " * 30 + "MIT": "",
        "Released under\nthe MIT License": "mit",
        f"This work is licensed under a {nc_nd}.": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    }
    rows = li.scan_licenses(spark.createDataFrame([(None, t) for t in cases], "doc_id long, text string")).collect()
    assert sorted(r.labels for r in rows) == sorted(cases.values())


def test_own_templates(spark):
    own = [("house", "For internal use by the reading club only", "club"), ("plain", "Copy this as you like")]
    docs = spark.createDataFrame([
        (1, "for internal use by\nthe reading club only"), (2, "for internal use by the reading group only"),
        (3, "copy this as you like"), (4, "Released under the MIT License")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in li.scan_licenses(docs, own).collect()} == {1: "house", 2: "", 3: "plain", 4: ""}

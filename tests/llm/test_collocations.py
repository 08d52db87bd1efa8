"""Phrase counts and scores against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from cadence.llm import collocations as c


def plain(docs, least, first):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if a >= least and len(p) > 2}

    def inside(p, q):
        return any(q[1 + i : i + len(p)] == p[1:] for i in range(len(q) - len(p) + 1)) and p[0] == q[0]

    rows = []
    for p, a in often.items():
        if any(len(q) > len(p) and inside(p, q) and 100 * b >= 80 * a for q, b in often.items()):
            continue
        cuts = [(2_000_000 * a // (f[p[: 1 + k]] + f[(p[0], *p[1 + k :])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        rows.append((p[0], -score, -a, " ".join(p[1:]), f[p[: 1 + k]], f[(p[0], *p[1 + k :])]))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= first:
            out.append((lang, ranks[lang], phrase, -a, l, r, n[lang], -score))
    return out


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    words = ["New", "york", "of", "the", "city", "É", "x", "état"]
    docs = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(80)))) for _ in range(200)]
    docs += [("en", "the the the the the"), ("en", None), (None, ""), ("de", "Once"), ("fr", "à la carte, " * 40), ("en", "a b c d e " * 20)]
    table = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(docs)], "doc_id long, lang string, text string, f int")
    got = sorted(tuple(r) for r in c.collocations(table.repartition(3), 6, 25).collect())
    assert got == sorted(plain(docs, 6, 25)) and len(got) > 40
    assert c.collocations(table.limit(0)).collect() == []


def test_slices_lose_and_split_no_piece(monkeypatch):
    monkeypatch.setattr(c, "SLICE", 20)
    texts = [b"One two three, four five six; seven", None, b"", b"x" * 50 + b" y. z", b"a b", b"c\td" * 9]
    pieces = [p for t in texts if t for p in t.translate(c.READ_AS).split(b".") if p]
    assert sorted(p for s in c.slices(texts) for p in s.split(b".") if p) == sorted(pieces)

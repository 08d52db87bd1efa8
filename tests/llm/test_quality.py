"""Text statistics against a plain walk, and the fitted verdict against known labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from cadence.llm import quality

TEXTS = [
    None,
    "",
    " \t\n",
    "one two",
    "a b c a b c d",
    "x\ny\nx\n \n \nx",
    "a a a a a",
    "## <b> 100% *bold* $5 | a&b",
    "line one here\nline one here\nöther líne \x0b end",
    " no break here stays one",
    "é" * 5000 + " " + "ab cd ef " * 400,
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_walk(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    rows = quality.with_statistics(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == {i: expected(t) for i, t in enumerate(TEXTS)}


def prose(i, n=200):
    rng = random.Random(i)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 9))) for _ in range(n))


def test_noise_goes_and_prose_stays(spark):
    good = [(i, prose(i)) for i in range(60)]
    bad = [(100 + i, " ".join(w + "***" for w in prose(i).split())) for i in range(8)]
    bad += [(200 + i, "\n".join(["buy this now cheap"] * 30)) for i in range(8)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {i for i, _ in good}


def test_good_votes_outweigh_a_bad_one(spark):
    """Long words alone don't condemn a text; noise that several rules see does."""
    long_words = " ".join(w + "isationen" for w in prose(500).split())
    noise = " ".join(w + "##%%" for w in prose(501).split())
    docs = [(i, prose(i)) for i in range(200)] + [(900, long_words), (901, noise)] + [
        (1000 + i, " ".join(w + "***" for w in prose(i).split())) for i in range(20)]
    voted = quality.with_votes(quality.with_statistics(spark.createDataFrame(docs, "doc_id long, text string")))
    rows = {r.doc.doc_id: r for r in quality.judge(voted, quality.fit_votes(voted)).collect()}
    assert rows[900].votes.count(False) == 1 and rows[900].kept
    assert rows[901].votes.count(False) >= 2 and not rows[901].kept and not rows[901].base_failed


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept string")
    out = quality.keep_good_documents(docs)
    assert out.columns == docs.columns and out.count() == 0


def test_verdict_against_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = quality.document_quality(spark, f"{data_root}/sf0.01").where("not base_failed").join(labels, "doc_id").collect()
    good = [r for r in judged if r.quality == 1]
    assert sum(r.kept for r in good) >= 0.99 * len(good)
    assert sum(r.kept == (r.quality == 1) for r in judged) >= 0.99 * len(judged)

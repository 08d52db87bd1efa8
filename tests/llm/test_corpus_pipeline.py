"""All stages on made-up documents: nothing clean is lost or mixed up, and decisions take effect."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"{''.join(rng.choices('aeioulnrst', k=rng.randint(3, 7)))}" for _ in range(n))


def test_stages_from_documents_to_ids(spark, scratch_dir):
    good = {i: prose(i) for i in range(30)}
    secret = "AKIA" + "QWERTY1234ZXCVBN5678"  # made up for this test
    rows = [(None if i % 5 == 0 else i // 2, text) for i, text in good.items()]  # doc_ids repeat or are missing
    rows += [(500, good[3]), (None, good[4]), (501, f"{prose(99)} {secret} {prose(98)}")]
    rows += [(600, None), (601, ""), (602, "too short"), (603, " ".join(w + "***" for w in prose(97).split()))]
    docs = spark.createDataFrame([(d, t, "en", "web", len(t or "")) for d, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch_dir).collect()
    assert all(r.restored and r.parts == 1 for r in out)
    texts = Counter(r.text for r in out if r.doc_id != 501)
    assert texts == Counter(good.values())  # one source, so its target is its own size
    (masked,) = [r.text for r in out if r.doc_id == 501]
    assert secret not in masked and masked.startswith(prose(99)) and masked.endswith(prose(98))


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0

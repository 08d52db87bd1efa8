"""Ids against those of the sentencepiece library, chunks against whole texts."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from cadence.llm import piece_coding as pc
from cadence.llm.common import tokenizer_file

TEXTS = [
    "", " ", "a", "Hello world, this is  a test.\n\n  indented   line\n", "naïve café ▁ ☃ 𝄞\x00 \t tabs",
    " " * 40 + "x" + " " * 21, "nospacesatall" * 30, "漢字かな交じり文" * 10, "\n \n  \n", "the " * 100,
    "Segmentation of unusual words: overfitting, tokenizers, <s> snake_case(x1)->y's",
]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(pc.MODEL_FILE))


@pytest.fixture(scope="module")
def coder():
    return pc.coder(tokenizer_file(pc.MODEL_FILE))


def random_texts():
    rng = random.Random(1)
    return ["".join(rng.choices("ab th e\n.'_1é漢", k=200)) for _ in range(50)]


def test_chunks_have_the_ids_of_the_library(coder, library):
    for text in [*TEXTS[1:], *random_texts()]:
        for size in (1, 17, 50, 1000):
            ids = [i for part in coder.cut(" " + text, size) for i in coder.encode(part)]
            assert coder.decode(ids) == " " + text
            if pc.BLANK not in text:  # the library can't tell this character from a blank
                assert ids == library.encode(text)


def test_documents_have_the_ids_of_the_library(spark, library):
    texts = [*TEXTS, None, "twin text " * 9, "twin text " * 9, *random_texts()]
    rows = [*enumerate(texts), (0, "other text of a repeated id " * 50), (None, "text without an id " * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for chunk in (20, 1000):
        out = pc.encode_documents(docs, chunk=chunk).collect()
        assert all(r.restored for r in out)
        out = sorted(out, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.parts, r.part))
        found = []
        for _, parts in groupby(out, lambda r: (r.doc_id, r.parts)):
            parts = list(parts)
            found.append((parts[0].doc_id, "".join(r.text for r in parts), [i for r in parts for i in r.ids]))
        assert sorted((str(d), t) for d, t, _ in found) == sorted((str(d), t or "") for d, t in rows)
        assert all(ids == library.encode(t) for _, t, ids in found if pc.BLANK not in t)
    assert pc.encode_documents(docs.where("false")).count() == 0


def test_query(spark, data_root, library):
    rows = pc.encoded_documents(spark, f"{data_root}/sf0.001").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert len(rows) == len(texts) and all(r.restored for r in rows)
    assert all(r.n_tokens == len(library.encode(texts[r.doc_id] or "")) for r in rows)
    for r in rows:
        assert r.text == (texts[r.doc_id] or "") and r.ids == library.encode(r.text)


def test_whole_documents_have_all_ids_and_their_text(spark, library):
    texts = ["", None, "short", "a longer text of several chunks " * 9, "a longer text of several chunks " * 9, "other " * 50]
    docs = spark.createDataFrame([*zip([0, 1, 2, 3, 3, None], texts)], "doc_id long, text string")
    found = [(r.doc_id, r.text, r.ids, r.n_tokens, r.restored) for r in pc.encode_whole_documents(docs, chunk=20).collect()]
    want = [(d, t or "", ids := library.encode(t or ""), len(ids), True) for d, t in docs.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)

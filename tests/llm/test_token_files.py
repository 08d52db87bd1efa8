"""Token files: exact round trips of grammars, ranges and whole tables."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cadence.llm.common import Memo, tokenizer_file
from cadence.llm.token_files import (
    END_ID,
    VOCABULARY_FILE,
    IdEncoder,
    ShardReader,
    build_grammar,
    document_token_files,
    encoder,
    read_token_files,
    write_token_files,
)


@lru_cache
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_any_range_is_read_back(ids, start, stop):
    ids = np.array(ids, "<u4")
    grammar = build_grammar(ids, least=2)
    stop = min(stop, len(ids))
    read = ShardReader(*grammar).read(min(start, stop), stop)
    assert read.tolist() == ids[min(start, stop) : stop].tolist()


def test_repeated_passages_are_stored_once():
    ids = np.tile(np.arange(100, dtype="<u4"), 200)
    _, rules, _, symbols = build_grammar(ids)
    assert len(symbols) + 2 * len(rules) < len(ids) / 20


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sSdAbé09,.<|>endoftxΣİ́ \x1c")), max_size=60))
def test_words_encode_like_whole_texts(text):
    assert np.frombuffer(encoder().encode(text), "<u4").tolist() == tokenizer().encode(text, add_special_tokens=False).ids


def test_a_word_is_remembered_once_whatever_its_case_and_punctuation():
    words = IdEncoder(tokenizer_file(VOCABULARY_FILE))
    text = 'Thing, thing.\n"THING" thing'
    assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer().encode(text, add_special_tokens=False).ids
    remembered = [w for memo in vars(words).values() if isinstance(memo, Memo) for w in memo]
    assert sorted(remembered) == ['"', ",", ".", "thing"]


def test_tables_are_read_back_in_order(spark, scratch_dir):
    rows = [(i * 7 % 101, f"Document {i}, it's about topic {i % 5}.\nIt repeats, it repeats.", 1) for i in range(101)]
    rows += [(500, None, None), (501, "", None), (502, "word " * 20_000, None), (503, "same", None), (503, "same", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    write_token_files(docs, f"{scratch_dir}/files", shard_ids=256)
    found = sorted(read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    at = 0
    for r, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)


def test_empty_table(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/files")
    assert read_token_files(spark, f"{scratch_dir}/files").collect() == []


def test_pairs_are_replaced_until_no_rule_would_pay():
    import numpy as np

    from cadence.llm import token_files

    rng = np.random.default_rng(3)
    passage = rng.integers(0, 40_000, 300)
    ids = np.concatenate([x for _ in range(4) for x in (passage, rng.integers(0, 40_000, 5000))] + [np.full(99, 7)]).astype("<u4")
    first, rules, lengths, symbols = token_files.build_grammar(ids)
    assert (token_files.ShardReader(first, rules, lengths, symbols).read(0, len(ids)) == ids).all()
    assert lengths.max() == 300 and (symbols == first + lengths.argmax()).sum() == 4  # each copy is one symbol
    assert (rules >= first).any()


def test_checksums_of_a_folder_of_documents(spark, scratch_dir):
    texts = {3: "It's ONE text, isn't it?", 1: None, 2: "naïve café " * 50, 9: "<|endoftext|> x y"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in document_token_files(spark, scratch_dir).collect()}
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), crc)
        start += len(ids)

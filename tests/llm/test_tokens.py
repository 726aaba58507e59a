"""Encoding, token counts and packing against the tokenizers library and plain sums."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from easel.llm.encoding import encode_documents
from easel.llm.packing import pack_documents
from easel.llm.token_counts import length_histogram, limit_totals
from easel.llm.word_bpe import library_encoder, prefix_encoder, vocabulary_path

# Made up for the test, odd characters included.
TEXTS = ["It's 2024, thanks!", "", None, "  \n\t ", "<|endoftext|> ΣΑΣ don't", "naïve café ²½", "x" * 3000, "the cat " * 3000, "the cat " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id", "other")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0xFFFF, exclude_categories=["Cs", "Cn"]) | st.sampled_from("AbC12 .,'\n"), max_size=40))
def test_ids_equal_the_library(text):
    library = Tokenizer.from_file(vocabulary_path())
    ids = library.encode(text, add_special_tokens=False).ids
    for encoder in (prefix_encoder(vocabulary_path()), library_encoder(vocabulary_path())):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
    packed = np.array(ids, "<u4").tobytes()
    assert prefix_encoder(vocabulary_path()).decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_every_row_is_encoded(docs):
    rows = encode_documents(docs, vocabulary_path()).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {r.doc_id for r in rows if not r.ids} == {1, 2, 3}


def test_totals_for_every_limit(docs):
    lengths = [len(library_encoder(vocabulary_path()).encode(t)) // 4 for t in [*TEXTS, "no id"]]
    rows = limit_totals(length_histogram(docs, vocabulary_path())).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)


def test_sequences_have_no_gaps_and_hold_all_tokens(docs):
    rows = pack_documents(docs, vocabulary_path(), context=64).collect()
    encoded = {i: library_encoder(vocabulary_path()).encode(t) + b"\x01\0\0\0" for i, t in [*enumerate(TEXTS), (None, "no id")]}
    sequences = {}
    for r in rows:
        part = encoded[r.doc_id][4 * r.start : 4 * (r.start + r.length)]
        assert len(part) == 4 * r.length and zlib.crc32(part) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, encoded.values())) // 4
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_empty_tables(docs):
    none = docs.where("false")
    assert encode_documents(none, vocabulary_path()).count() == 0
    assert limit_totals(length_histogram(none, vocabulary_path())).count() == 0
    assert pack_documents(none, vocabulary_path()).count() == 0

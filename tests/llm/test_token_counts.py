"""Tests for the token-counting transducer, using the tokenizers library as a reference."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import encoding
from rollbook.llm.queries import document_token_counts
from rollbook.llm.token_counts import TokenCounter, with_token_counts
from rollbook.llm.transducer import Transducer, compose_maps
from rollbook.llm.vocabulary import read_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import to_multiset

# Covers contractions, every kind of whitespace, a combining accent and special token fragments.
TEXT_FRAGMENTS = [*"'srelvtmd  \n\t\r\x0b\x1c\x85\xa0 　\0a1²,.=é漢😀́", "th", "ing"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "aaaaaaaaaaa", "   "]
REPETITIVE_TEXTS = [
    "a" * 50_001,
    " " * 3000,
    "=" * 7001,
    "0" * 5000 + "ab" * 3000,
    "'" * 999 + "s",
    "",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(90))) for _ in range(count)
    ] + REPETITIVE_TEXTS


def test_counts_match_library_on_edge_case_texts(library_ids):
    texts = generate_edge_case_texts(3000)
    counts = TokenCounter(read_tokenizer()).count(texts)
    assert counts.tolist() == [len(library_ids(text)) for text in texts]


def test_token_ids_match_library_after_cache_eviction(library_ids, monkeypatch):
    # Each entry takes at least 12 bytes, so the cache holds at most 6,000 words.
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 6000 * 12)
    encoder = encoding.Encoder(read_tokenizer())
    texts = generate_edge_case_texts(3000)
    for start in range(0, len(texts), 500):
        token_ids, offsets = encoder.encode(
            pa.array(texts, pa.large_string())[start : start + 500]
        )
        actual = [sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])]
        assert actual == [library_ids(text) for text in texts[start : start + 500]]


def test_scan_is_correct_when_state_speculation_fails():
    # The state is the running sum modulo 7, and each carry is counted.
    transducer = Transducer(
        0, lambda state, digit: divmod(state + digit, 7)[::-1], max_transitions=5
    )
    symbols = np.random.default_rng(0).integers(5, size=20_000, dtype=np.int32)
    offsets = np.array([0, 1, 129, 5000, 20_000])
    expected = [sequence.sum() // 7 for sequence in np.split(symbols, offsets[1:-1])]
    assert transducer.totals(symbols, offsets).tolist() == expected
    assert transducer.totals(symbols, offsets).tolist() == expected


def test_compose_maps_accumulates_counts_to_end_of_each_text():
    successors = np.array([1, 2, -1, 4, -1, 2])
    counts = np.array([1, 10, 100, 2, 20, 50])
    assert compose_maps(successors, counts).tolist() == [111, 110, 100, 22, 20, 150]


def test_handles_edge_case_rows_and_conflicting_columns(spark, library_ids):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "n_tokens")
    result_df = with_token_counts(df)
    assert result_df.columns == df.columns
    expected = [(row[0], "extra", len(library_ids(row[1]))) for row in EDGE_CASE_ROWS]
    assert to_multiset(result_df.select("doc_id", "row", "n_tokens")) == to_multiset(
        expected
    )
    assert not with_token_counts(documents(spark, [])).collect()


def test_rejects_non_byte_level_tokenizer(spark):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), tokenizer_path)


def test_document_token_counts_on_sample_corpus(
    spark, sample, sample_documents, library_ids
):
    doc_stats = [
        (d.doc_id, len(d.text.encode()), len(library_ids(d.text)))
        for d in sample_documents
    ]
    expected = [(*stats, stats[2] > 1024) for stats in doc_stats]
    assert to_multiset(document_token_counts(spark, sample)) == to_multiset(expected)

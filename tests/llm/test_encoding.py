"""Tests for the encoder's word cache."""

import pyarrow as pa

from rollbook.llm import encoding
from rollbook.llm.vocabulary import read_tokenizer
from tests.llm.support import generate_text


def test_cache_stays_bounded_and_correct_with_and_without_spaces(
    library_ids, monkeypatch
):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 20_000)
    encoder = encoding.Encoder(read_tokenizer())
    unspaced = [generate_text(seed, 2000, "dd").replace(" ", "") for seed in range(3)]
    spaced = [
        generate_text(seed, 400, lang)
        for seed in range(3)
        for lang in ("aa", "bb", "cc")
    ]
    for text in [*unspaced, *spaced, *unspaced, *spaced]:
        token_ids, _ = encoder.encode(pa.array([text], pa.large_string()))
        assert token_ids.tolist() == library_ids(text)
        assert encoder.remembered_bytes <= 20_000
    assert encoder.remembered_bytes > 10_000

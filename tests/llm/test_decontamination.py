"""Tests for benchmark decontamination. All items and paraphrases are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import clues, decontamination, latent
from rollbook.llm.alignment import WordPlaces, lcs_lengths
from rollbook.llm.decontamination import (
    Thresholds,
    drop_contaminated,
    index_benchmark,
    with_leaks,
)
from rollbook.llm.queries import benchmark_leaks, read_table
from rollbook.llm.words import plain_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
ITEMS = [
    (i, generate_text(500 + i, 20 + 10 * i, "cc"), f"answer number {i}")
    for i in range(20)
]
ITEMS += [(20, "一二三四五六七八九十百千万", None), (21, "too short", None), ITEMS[0]]
ITEMS += [
    (None, generate_text(1, 200, "cc"), None),
    (22, None, "no question"),
    (23, "", None),
]
CORPUS = [(i, generate_text(i, 200, "cc")) for i in range(100)]


@pytest.fixture(scope="module")
def index(spark):
    corpus_df = with_conflicting_columns(
        documents(spark, CORPUS + EDGE_CASE_ROWS), "weight"
    )
    return index_benchmark(
        with_conflicting_columns(spark.createDataFrame(ITEMS, BENCHMARK_SCHEMA)),
        corpus_df,
        rank=96,
    )


def find_passage_leaks(spark, index, passages):
    rows = [
        (i, f"{CORPUS[i][1]} {text} {CORPUS[-i][1]}") for i, text in enumerate(passages)
    ]
    return [
        [
            (leak.item_id, round(leak.overlap, 2), leak.answer_found)
            for leak in row.leaks
        ]
        for row in with_leaks(documents(spark, rows), index).collect()
    ]


def test_detects_copies_and_paraphrases_but_not_reordered_words(spark, index):
    words = ITEMS[2][1].split()
    lightly_edited, heavily_edited = (
        " ".join(
            "other" if 0 < i % 5 <= num_replaced else word
            for i, word in enumerate(words)
        )
        for num_replaced in (1, 2)
    )
    cases = {
        ITEMS[0][1]: [(0, 1.0, False)],
        "“" + ",\n".join(words).upper() + "”": [(2, 1.0, False)],
        lightly_edited: [(2, 0.8, False)],
        heavily_edited: [],
        f"{heavily_edited}? Answer: number 2.": [(2, 0.6, True)],
        " ".join(sorted(words)): [],
        " ".join(ITEMS[19][1].split()[90:170]): [(19, 1.0, False)],
        "問：一二三四五六七八九十百千万。": [(20, 1.0, True)],
        "too short": [],
        f"{generate_text(7, 50_000, 'cc')} {ITEMS[3][1]} {ITEMS[1][1]}": [
            (1, 1.0, False),
            (3, 1.0, False),
        ],
    }
    assert find_passage_leaks(spark, index, cases) == list(cases.values())


def test_detects_long_quotation_but_not_short_quotation(spark, index):
    words = ITEMS[4][1].split()
    quotations = [f"quote {' '.join(words[20:end])} unquote" for end in (40, 32)]
    long_leaks, short_leaks = find_passage_leaks(spark, index, quotations)
    assert [item_id for item_id, overlap, _ in long_leaks if overlap < 0.5] == [
        4
    ] and short_leaks == []


def test_detects_all_quotations_and_short_items_in_large_benchmark(spark):
    items = [
        (i, generate_text(10_000 + i, 8 if i % 2 else 90, "cc"), None)
        for i in range(3200)
    ]
    index = index_benchmark(
        spark.createDataFrame(items, BENCHMARK_SCHEMA), documents(spark, CORPUS)
    )
    quotations = [
        text if i % 2 else " ".join(text.split()[i : i + 13])
        for i, text, _ in items[:78]
    ]
    leaked_ids = [
        [item_id for item_id, *_ in leaks]
        for leaks in find_passage_leaks(spark, index, quotations)
    ]
    assert leaked_ids == [[i] for i in range(78)]


def test_low_rank_index_matches_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(clues, "HITS_AT_ONCE", 50)
    answers = [None, "yes", "it is the third one"]
    rng = random.Random(0)
    items = [
        (i, generate_text(700 + i, 6 + 4 * i, "cc"), answers[i % 3]) for i in range(24)
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    index = index_benchmark(benchmark_df, documents(spark, CORPUS), rank=2)
    texts = []
    for i, (_, text, answer) in enumerate(items * 8):
        edit_rate, edits = rng.choice([0, 0.3, 0.5, 0.7]), ["", "other", "{} other"]
        words = [
            rng.choice(edits).format(w) if rng.random() < edit_rate else w
            for w in text.split()
        ]
        prefix, gap, suffix = (
            generate_text(i + n, rng.choice([0, 9, n]), "cc") for n in (150, 30, 100)
        )
        texts.append(" ".join([prefix, *words, gap, answer or "", suffix]))

    def find_leak_pairs(thresholds: Thresholds) -> set:
        leaks = index.leaks(pa.array(texts, pa.large_string()), thresholds).to_pylist()
        return {
            (i, leak["item_id"])
            for i, doc_leaks in enumerate(leaks)
            for leak in doc_leaks
        }

    for overrides in (
        {},
        {"overlap": 0.9, "overlap_with_answer": 0.4, "words": 4, "quoted_words": 7},
    ):
        exhaustive_pairs = find_leak_pairs(Thresholds(cosine=-2, **overrides))
        assert (
            len(exhaustive_pairs) > 100
            and find_leak_pairs(Thresholds(cosine=2, **overrides)) == exhaustive_pairs
        )


def test_detects_short_question_with_answer_and_logs_skipped_items(spark, caplog):
    question = "Who built the lighthouse?"
    answer = "A mason from the northern isles"
    items = [
        (1, question, answer),
        (2, "Why?", "Because"),
        (3, "too short", None),
        ITEMS[0],
    ]
    index = index_benchmark(
        spark.createDataFrame(items, BENCHMARK_SCHEMA), documents(spark, CORPUS)
    )
    cases = [
        f"{question} {answer}",
        f"Q: {question} Answer: {answer}.",
        question,
        answer,
    ]
    assert find_passage_leaks(spark, index, cases) == [
        [(1, 1.0, True)],
        [(1, 1.0, True)],
        [],
        [],
    ]
    assert index.left_out == [2, 3] and "2 benchmark items are left out" in caplog.text


def test_preserves_edge_case_rows_and_clean_documents(spark, index):
    df = with_conflicting_columns(
        documents(spark, [*CORPUS, *EDGE_CASE_ROWS, (None, ITEMS[5][1])]), "leaks"
    )
    assert to_multiset(drop_contaminated(df, index)) == to_multiset(df.collect()[:-1])
    assert with_leaks(df, index).columns == df.columns
    assert not with_leaks(documents(spark, []), index).collect()


@pytest.mark.parametrize(("items", "corpus"), [([], CORPUS), (ITEMS, []), ([], [])])
def test_handles_empty_benchmark_or_corpus(spark, items, corpus):
    index = index_benchmark(
        spark.createDataFrame(items, BENCHMARK_SCHEMA), documents(spark, corpus)
    )
    assert find_passage_leaks(spark, index, [ITEMS[0][1]]) == [
        [(0, 1.0, False)] if items else []
    ]


def test_rejects_benchmark_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 100)
    with pytest.raises(ValueError, match="more than 100 bytes"):
        index_benchmark(
            spark.createDataFrame(ITEMS, BENCHMARK_SCHEMA), documents(spark, CORPUS)
        )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    for size in (1, 7, 63, 64):
        section, rows = (
            rng.integers(1, 9, shape, np.uint64) for shape in (size, (20, 90))
        )
        expected = []
        for row in rows:
            table = np.zeros((len(row) + 1, size + 1), int)
            for i, j in np.ndindex(len(row), size):
                diagonal = table[i, j] + (row[i] == section[j])
                table[i + 1, j + 1] = max(table[i, j + 1], table[i + 1, j], diagonal)
            expected.append(table[-1, -1])
        word_positions = WordPlaces.of(section, np.array([0]), np.array([size]))
        assert (
            lcs_lengths(word_positions.look_up(np.zeros(20, int), rows)).tolist()
            == expected
        )


def test_distributed_svd_matches_dense_svd(spark):
    texts = [
        generate_text(i, 30, lang)
        for i, lang in enumerate(["aa"] * 150 + ["bb"] * 90 + ["dd"] * 60)
    ]
    df = spark.createDataFrame(
        [(text, 1.0) for text in texts], "text string, weight double"
    )
    frequencies, num_passages = latent.passage_frequencies(df)
    assert (num_passages, frequencies.sum()) == (
        300,
        sum(len(set(text.split())) for text in texts),
    )
    vocabulary = latent.Vocabulary.of(
        np.flatnonzero(frequencies > 5), frequencies, num_passages
    )
    words = plain_words(pa.array(texts, pa.large_string()))
    dense = np.zeros((300, len(vocabulary.idf)))
    for row, terms in zip(
        dense, vocabulary.rows(words, latent.split_passages(words.bounds, 32))
    ):
        row[terms] = vocabulary.idf[terms]
    _, expected_values, expected_vectors = np.linalg.svd(
        latent.normalise_rows(dense), full_matrices=False
    )
    singular_values, singular_vectors = latent.randomised_svd(
        df, vocabulary, 32, rank=3, passes=4
    )
    assert singular_values == pytest.approx(expected_values[:3], rel=0.01)
    assert np.abs(expected_vectors[:3] @ singular_vectors) == pytest.approx(
        np.eye(3), abs=0.02
    )


def test_cosine_search_has_high_recall_against_exhaustive_search(
    spark, sample, sample_documents
):
    benchmark_df = read_table(spark, sample, "benchmark")
    rng = random.Random(0)
    index = index_benchmark(benchmark_df, read_table(spark, sample))
    texts = []
    for item, document in zip(benchmark_df.collect() * 3, sample_documents):
        context_words = document.text.split()[:120]
        edited_words = [
            rng.choice(context_words) if rng.random() < 0.25 else w
            for w in item.text.split()
        ]
        texts.append(" ".join(context_words[:50] + edited_words + context_words[50:]))

    def find_leak_pairs(thresholds: Thresholds) -> set:
        leaks = index.leaks(pa.array(texts, pa.large_string()), thresholds).to_pylist()
        return {
            (i, leak["item_id"])
            for i, doc_leaks in enumerate(leaks)
            for leak in doc_leaks
        }

    exhaustive_pairs = find_leak_pairs(Thresholds(cosine=-2))
    assert len(exhaustive_pairs) > 80 and len(
        find_leak_pairs(Thresholds())
    ) >= 0.97 * len(exhaustive_pairs)


def test_benchmark_leaks_on_sample_corpus(spark, sample, sample_documents):
    def normalise_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalise_text(item.text)
        for item in read_table(spark, sample, "benchmark").collect()
    ]
    texts = {
        document.doc_id: normalise_text(document.text) for document in sample_documents
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert dict(row[:2] for row in benchmark_leaks(spark, sample).collect()) == expected

"""Tests for I-Match fingerprints."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.llm import fingerprints
from rollbook.llm.fingerprints import (
    Lexicon,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from rollbook.llm.queries import document_fingerprints
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_runs_in_the_jvm,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

CORPUS = [(i, "the " + generate_text(i, 300)) for i in range(60)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        with_conflicting_columns(documents(spark, CORPUS), "term"),
        min_idf=1,
        max_idf=3.5,
    )


def compute_similarities(spark, lexicon, pairs):
    df = spark.createDataFrame(pairs, "one string, other string")
    df = with_fingerprints(df, lexicon, text="one", name="a")
    df = with_fingerprints(df, lexicon, text="other", name="b")
    return [
        value
        for (value,) in df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_first_digests_match_iff_terms_in_idf_range_match(
    spark, sample, sample_documents
):
    terms_by_doc = {
        d.doc_id: set(re.findall(r"[^\W_]+", d.text.lower())) for d in sample_documents
    }
    doc_frequency = Counter(term for terms in terms_by_doc.values() for term in terms)
    lexicon_terms = {
        term
        for term, n in doc_frequency.items()
        if 1.5 <= math.log(len(terms_by_doc) / n) <= 6
    }
    result_df = document_fingerprints(spark, sample)
    assert_runs_in_the_jvm(result_df)
    term_digests = [
        (frozenset(terms_by_doc[i] & lexicon_terms), digests[:16])
        for i, digests in result_df.collect()
    ]
    pairs = {pair for pair in term_digests if pair[0]}
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs}) > 800


def test_similarity_decreases_with_edit_size(spark, lexicon):
    text, other_text = CORPUS[0][1], CORPUS[1][1]
    words = text.split()
    noisy_text = ", ".join(reversed(words)).upper() + " the the zzunheardof"
    edited_texts = [" ".join(words[:-n] + other_text.split()[-n:]) for n in (10, 100)]
    same_terms, small_edit, large_edit, unrelated = compute_similarities(
        spark,
        lexicon,
        [(text, variant) for variant in (noisy_text, *edited_texts, other_text)],
    )
    assert 1 == same_terms > small_edit > large_edit > unrelated == 0


@pytest.mark.parametrize(("copies", "exact"), [(30, True), (30, False), (240, False)])
def test_near_duplicates_in_large_group_have_similar_fingerprints(spark, copies, exact):
    text, other_text = CORPUS[0][1], CORPUS[1][1]
    duplicate_rows = [
        (100 + i, text if exact else f"{text} edit{i}") for i in range(copies)
    ]
    lexicon = build_lexicon(documents(spark, CORPUS + duplicate_rows))
    variants = (
        text.upper(),
        text.removeprefix("the "),
        f"{text} {other_text.split()[-1]} edit0",
        other_text,
    )
    uppercased, without_stopword, edited, unrelated = compute_similarities(
        spark, lexicon, [(text, variant) for variant in variants]
    )
    assert uppercased == without_stopword == 1 and edited > 0.5 and unrelated == 0


def test_joined_and_inline_common_terms_give_same_lexicon_with_many_duplicates(
    spark, monkeypatch
):
    df = documents(spark, CORPUS + CORPUS[:1] * 30)
    inline_lexicon = build_lexicon(df)
    monkeypatch.setattr(fingerprints, "INLINE_TERMS", 0)
    assert to_multiset(build_lexicon(df).table) == to_multiset(inline_lexicon.table)


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, lexicon):
    pairs = [
        (None, ""),
        ("?!", "?!"),
        ("?!", "!?"),
        ("the", CORPUS[0][1]),
        (CORPUS[0][1], None),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 0, 0, 0]


def test_joined_lexicon_matches_inline_on_edge_case_rows_and_conflicting_columns(
    spark, lexicon, as_if_large
):
    df = with_conflicting_columns(
        documents(spark, CORPUS + EDGE_CASE_ROWS), "terms", "fingerprint"
    )
    inline_df = with_fingerprints(df, lexicon)
    assert to_multiset(inline_df.drop("fingerprint")) == to_multiset(
        df.drop("fingerprint")
    )
    assert all(
        re.fullmatch("[0-9a-f-]{16,}", row.fingerprint) for row in inline_df.collect()
    )
    assert to_multiset(
        with_fingerprints(df, Lexicon(lexicon.table, None))
    ) == to_multiset(inline_df)


def test_empty_corpus_produces_empty_lexicon(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert not with_fingerprints(documents(spark, []), empty_lexicon).collect()
    assert compute_similarities(
        spark, empty_lexicon, [("a b", "a b"), ("a b", "b a")]
    ) == [1, 0]

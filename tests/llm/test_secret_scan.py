"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from rollbook.llm.markov import ALPHABET, train_randomness_model
from rollbook.llm.queries import document_secrets, read_table
from rollbook.llm.secret_scan import generate_labelled_samples, with_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_runs_in_the_jvm,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
# Each rule is (kind, pattern, capture group, minimum length of that group).
RULES = [
    (
        "assign",
        SECRET_NAME_PATTERN + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

IDENTIFIERS = """
AbstractSingletonProxyFactory getElementsByClassName internationalization MAX_RETRY_ATTEMPTS_ALLOWED
src/main/resources/application load_balancer_health_check_2 state-of-the-art-results
Donaudampfschifffahrtsgesellschaft quarterly_report_2023_final ConcurrentModificationException
""".split()


def brute_force_scan(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_randomness_model(generate_labelled_samples(read_table(spark, sample)))


def spans(spark, model, texts):
    rows = with_secrets(documents(spark, enumerate(texts)), model).collect()
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_pattern_spans_match_brute_force(spark, model):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "paſſwd",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        "0123456789abcdef",
        "short",
        "secret=",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += ["token=token = abcdefghij", "😀 AKIA0123456789AB " * 5000]
    actual = [
        [span for span in doc_spans if span[0] != "random"]
        for doc_spans in spans(spark, model, texts)
    ]
    assert actual == [brute_force_scan(text) for text in texts]


def test_detects_unseen_random_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(0)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        alphanumeric + "-_",
        string.ascii_uppercase + string.digits,
    ]
    alphabets += ["0123456789abcdef"]
    keys = ["".join(rng.choices(alphabet, k=30)) for alphabet in alphabets * 60]
    actual = spans(spark, model, [f"é use {key}." for key in keys])
    assert sum(doc_spans == [("random", 6, 36)] for doc_spans in actual) >= 0.95 * len(
        keys
    )
    assert spans(spark, model, IDENTIFIERS) == [[]] * len(IDENTIFIERS)


def test_evidence_sums_transition_log_ratios_and_sign_matches_labels(spark):
    samples = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("abcd", None),
        ("é", True),
    ]
    model = train_randomness_model(
        spark.createDataFrame(samples, "text string, is_random boolean")
    )
    ab_score, cd_score = (
        spark.range(1)
        .select(*[model.evidence(F.lit(t)) for t in ("abab", "cdcd")])
        .first()
    )
    log_ratios = model.log_ratios
    assert (
        ab_score == pytest.approx(2 * log_ratios[1] + log_ratios[len(ALPHABET)])
        and ab_score > 0 > cd_score
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_corpus(spark, model):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "secrets", "is_random"
    )
    assert to_multiset(with_secrets(df, model)) == to_multiset(
        df.withColumn("secrets", F.array())
    )
    assert any(train_randomness_model(generate_labelled_samples(df)).log_ratios)
    untrained_model = train_randomness_model(
        generate_labelled_samples(documents(spark, []))
    )
    assert not any(untrained_model.log_ratios)
    assert not with_secrets(documents(spark, []), untrained_model).collect()


def test_document_secrets_on_sample_corpus(spark, sample, sample_documents):
    result_df = document_secrets(spark, sample)
    assert_runs_in_the_jvm(result_df)
    for row, document in zip(
        sorted(result_df.collect()), sample_documents, strict=True
    ):
        expected_spans = brute_force_scan(document.text)
        formatted_spans = [":".join(map(str, span)) for span in expected_spans]
        counts = [sum(span[0] == rule[0] for span in expected_spans) for rule in RULES]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert row[:5] == (document.doc_id, *counts, digest)
        assert set(formatted_spans) <= set(row.spans.split(","))

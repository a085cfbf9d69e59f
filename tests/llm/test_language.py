"""Tests for GRU-based language identification."""

import zlib

import numpy as np
import pytest

from rollbook.llm import gru
from rollbook.llm.language import keep_languages, train_language_model, with_language
from rollbook.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

TRAINING_ROWS = [
    (i, generate_text(i, 50, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 20)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)), steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GruWeights(
        *(param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    symbols = np.array([[0, 1, 2], [1, 1, 0], [2, 0, gru.PAD], [0, 2, gru.PAD]])
    labels = [0, 1, 1]

    def compute_loss() -> float:
        true_class_probs = gru.predict_position_probabilities(network, symbols)[
            :, labels, range(3)
        ]
        return -np.log(true_class_probs[symbols != gru.PAD]).mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, symbols, np.array(labels))
    ):
        for idx in np.ndindex(*np.minimum(weights.shape, 3)):
            base_loss = compute_loss()
            weights[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[idx], abs=1e-5
            )
            weights[idx] -= 1e-7


def test_padding_does_not_change_predictions():
    network = gru.init_weights(4, 3, np.random.default_rng(0))
    unpadded = np.array([[5], [6], [7]])
    padded = np.array([[5], [6], [7], [gru.PAD], [gru.PAD]])
    padded_probs = gru.predict_position_probabilities(network, padded)[:3]
    assert padded_probs == pytest.approx(
        gru.predict_position_probabilities(network, unpadded), abs=1e-6
    )


def test_pools_predictions_over_entire_text(spark, model):
    text = generate_text(1, 1000, "aa")[:3000] + generate_text(2, 3000, "bb")[:7000]
    (row,) = with_language(documents(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "bb" and row.score == pytest.approx(0.7, abs=0.05)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "lang_pred"
    )
    predictions = with_language(df, model).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 4 + ["aa"] * 4 + [
        "bb",
        "aa",
        "und",
    ]
    assert all(
        0.8 < r.score <= 1 if r.lang_pred != "und" else r.score == 0
        for r in predictions
    )
    assert to_multiset(keep_languages(df, model)) == to_multiset(df.collect()[4:10])
    assert [row.lang for row in keep_languages(df, model, ["bb"]).collect()] == ["bb"]
    assert not with_language(documents(spark, []), model).collect()


def test_drops_text_without_dominant_language(spark, model):
    text = " ".join(generate_text(1, 400, lang)[:1000] for lang in ("aa", "bb", "cc"))
    assert not keep_languages(documents(spark, [(1, text)]), model).collect()


def test_model_trained_without_labels_predicts_undetermined(spark):
    df = documents(spark, [(1, "some letters")])
    (row,) = with_language(df, train_language_model(df)).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_partitioning_does_not_change_the_model(spark):
    df = documents(spark, TRAINING_ROWS)
    expected, actual = (
        train_language_model(df.repartition(n), 5, steps=3).network for n in (1, 5)
    )
    assert all(map(np.array_equal, expected, actual))


def test_held_out_accuracy_on_sample_corpus(spark, sample, sample_documents):
    true_labels = {document.doc_id: document.lang for document in sample_documents}
    rows = document_languages(spark, sample).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )

"""Tests for source mixing with a golden-ratio schedule."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from rollbook.llm import frames
from rollbook.llm.mixing import (
    golden_step,
    apply_mix,
    plan_mix,
    allocate_source_budgets,
)
from rollbook.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, get_query_plan

SOURCES = ["hot"] * 6 + ["news", "news", None, "tiny"]
ROWS = [
    (i, generate_text(i, 2 if i % 10 == 9 else 5 + i % 37), "aa", SOURCES[i % 10])
    for i in range(400)
]
WEIGHTS = {"hot": 1, "news": 2, None: 1, "tiny": 5}


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), WEIGHTS, block_words=16)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0, "unweighted": 50}
    targets = allocate_source_budgets(
        sizes, {"a": 2, "b": 1, "c": 1, "empty": 3}, Fraction(1000), 3
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "empty": 0, "unweighted": 0}
    with pytest.raises(ValueError, match="negative"):
        allocate_source_budgets(sizes, {"a": -1}, Fraction(1), 3)


@pytest.mark.parametrize("count", [1, 2, 6, 30_030, 2**20, 10**13])
def test_golden_step_is_coprime_with_slot_count(count):
    assert math.gcd(golden_step(count), count) == 1


def test_each_source_meets_its_target_and_samples_documents_evenly(mix):
    rows_by_source = defaultdict(list)
    for row in mix.taken().collect():
        rows_by_source[row.source].append(row)
    assert rows_by_source["tiny"][0].target == 3 * 80
    for rows in rows_by_source.values():
        assert sum(row.taken for row in rows) == round(rows[0].target)
        epochs = rows[0].target / rows[0].source_size
        assert all(
            math.floor(epochs) <= r.taken / r["size"] <= math.ceil(epochs) for r in rows
        )


def test_blocks_have_equal_size_and_every_schedule_prefix_matches_target_weights(mix):
    slots = defaultdict(list)
    for segment in (
        mix.schedule.join(mix.documents, "row").orderBy("slot", "slot_offset").collect()
    ):
        assert segment.slot_offset == sum(
            previous.n_words for previous in slots[segment.slot]
        )
        assert (
            0
            <= segment.first_word
            < segment.first_word + segment.n_words
            <= segment["size"]
        )
        slots[segment.slot].append(segment)
    assert list(slots) == list(range(len(slots)))
    assert all(
        len({segment.source for segment in segments}) == 1
        for segments in slots.values()
    )
    size_counts = Counter(
        sum(segment.n_words for segment in segments) for segments in slots.values()
    )
    assert max(size_counts) == 16 and size_counts[16] >= len(slots) - len(WEIGHTS)
    source_order = [segments[0].source for segments in slots.values()]
    for source in WEIGHTS:
        fraction = source_order.count(source) / len(source_order)
        assert all(
            abs(source_order[:n].count(source) - n * fraction) < 4
            for n in range(len(source_order))
        )


def test_schedule_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    df = documents(spark, ROWS[::-1]).repartition(3)
    same_seed_mix, other_seed_mix = (
        plan_mix(df, WEIGHTS, block_words=16, seed=seed) for seed in (0, 1)
    )
    assert to_multiset(same_seed_mix.schedule.drop("row")) == to_multiset(
        mix.schedule.drop("row")
    )
    assert to_multiset(other_seed_mix.schedule.drop("row")) != to_multiset(
        mix.schedule.drop("row")
    )


def test_apply_mix_repeats_documents_by_rounded_epoch_count(spark, mix):
    repeat_counts = {
        row.doc_id: math.floor(row.taken / row["size"] + 0.5)
        for row in mix.taken().collect()
    }
    expected = [row for row in ROWS for _ in range(repeat_counts[row[0]])]
    assert to_multiset(apply_mix(documents(spark, ROWS), mix)) == to_multiset(expected)


def test_salts_hot_key_when_repeat_counts_cannot_be_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rows = ROWS[:60] + [ROWS[0]] * 30
    df = documents(spark, rows)
    mixed_df = apply_mix(df, plan_mix(df, WEIGHTS, share=100))
    assert "_salt" in get_query_plan(mixed_df)
    assert to_multiset(mixed_df) == to_multiset(3 * rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "size", "target", "reads", "read", "name"
    )
    mix = plan_mix(df, {"web": 1, "books": 1, None: 1}, share=100)
    expected = [
        (row[0], len(split_words(row[1])), 3 * len(split_words(row[1])))
        for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(mix.taken().select("doc_id", "size", "taken")) == to_multiset(
        expected
    )
    assert to_multiset(apply_mix(df, mix)) == to_multiset(3 * df.collect()[3:10])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(documents(spark, rows), {None: 1})
    assert [row.taken for row in mix.taken().collect()] == [0] * len(rows)
    assert not apply_mix(documents(spark, rows), mix).collect()


def test_source_mix_on_sample_corpus(spark, sample, sample_documents):
    sizes = Counter()
    sampled_words = Counter()
    rows = sorted(source_mix(spark, sample).collect())
    for row, document in zip(rows, sample_documents, strict=True):
        assert row[:2] == (document.doc_id, len(split_words(document.text)))
        assert row.taken <= 3 * row["size"]
        sizes[document.source] += row["size"]
        sampled_words[document.source] += row.taken
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    for row in rows:
        target = sizes.total() * weights[row.source] / sum(weights.values())
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(target),
        )
        assert sampled_words[row.source] == round(target)

"""Tests for decontamination against benchmark suites split into parts. All items are synthetic."""

import pytest

from rollbook.llm.suites import drop_suite_leaks, split_suite, with_suite_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan

ITEMS = [(i, generate_text(500 + i, 30, "cc")) for i in range(12)]
PART_BYTES = 1500
CLEAN_ROWS = [(i, generate_text(i, 100, "cc")) for i in range(40)] + EDGE_CASE_ROWS
# One row per item, many duplicates of one leak (a hot key), and a null-ID row containing all items.
CONTAMINATED_ROWS = [(100 + i, f"{CLEAN_ROWS[i][1]} {text}") for i, text in ITEMS]
CONTAMINATED_ROWS += [(200, CONTAMINATED_ROWS[0][1])] * 30 + [
    (None, " ".join(text for _, text in reversed(ITEMS)))
]


@pytest.fixture(scope="module")
def benchmark(spark):
    edge_case_items = [(None, CLEAN_ROWS[0][1]), (50, None), *[ITEMS[0]] * 100]
    return with_conflicting_columns(
        spark.createDataFrame(ITEMS + edge_case_items, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return with_conflicting_columns(
        documents(spark, CLEAN_ROWS + CONTAMINATED_ROWS), "leak", "leaks", "item_id"
    )


def test_split_suite_assigns_each_item_to_one_part_and_ignores_duplicates(benchmark):
    parts = [
        part_df.drop("answer").collect()
        for part_df in split_suite(benchmark, PART_BYTES)
    ]
    assert len(parts) == 2 and all(parts)
    assert to_multiset(parts[0] + parts[1]) == to_multiset(ITEMS)
    assert (
        len(split_suite(benchmark))
        == len(split_suite(benchmark.limit(0), PART_BYTES))
        == 1
    )


def test_merges_leaks_from_all_parts_for_each_row(corpus, benchmark, as_if_large):
    result_df = with_suite_leaks(corpus, benchmark, part_bytes=PART_BYTES)
    expected = [(row[0], []) for row in CLEAN_ROWS] + [(100 + i, [i]) for i, _ in ITEMS]
    expected += [(200, [0])] * 30 + [(None, [i for i, _ in ITEMS])]
    assert to_multiset(result_df.select("doc_id", "leaks.item_id")) == to_multiset(
        expected
    )
    assert to_multiset(result_df.drop("leaks")) == to_multiset(corpus.drop("leaks"))
    assert "_salt" in get_query_plan(result_df)


def test_drops_rows_contaminated_by_any_part(corpus, benchmark):
    clean_df = drop_suite_leaks(corpus, benchmark, part_bytes=PART_BYTES)
    assert to_multiset(clean_df) == to_multiset(corpus.collect()[: len(CLEAN_ROWS)])


def test_drops_same_rows_when_latent_space_is_fitted_on_zero_passages(
    corpus, benchmark
):
    clean_df = drop_suite_leaks(corpus, benchmark, fit_passages=0)
    assert to_multiset(clean_df) == to_multiset(corpus.collect()[: len(CLEAN_ROWS)])

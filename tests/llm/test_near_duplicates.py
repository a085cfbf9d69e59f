"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from rollbook.llm import frames, near_duplicates
from rollbook.llm.components import find_connected_components
from rollbook.llm.minhash import MinHasher
from rollbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rollbook.llm.queries import duplicate_groups
from rollbook.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_groups,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, brute_force_components


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_large_groups_chains_and_shared_passages_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    base_text = generate_text(1, 200)
    chain = [generate_text(2, 200)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], rng.randint(3, 5), rng))
    variants = [
        apply_random_edits(base_text, rng.randint(1, 9), rng) for _ in range(120)
    ]
    # Each of these matches only one variant, never the representative of its buckets.
    derived_variants = [
        apply_random_edits(variant, 4, rng) for variant in variants[:60]
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(100 + i, rng.randint(5, 40))}"
        for i in range(80)
    ]
    texts = (
        [base_text] * 100 + chain + variants + derived_variants + shared_prefix_texts
    )
    texts += ["A b", "a  B", "a b c", "É", "é"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert to_multiset(groups_df) == to_multiset(brute_force_groups(rows, 5, 80))


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    rows = [
        (i, f"{generate_text(0, 100)} {generate_text(i, 30, 'bb')}")
        for i in range(1, 300)
    ]
    sketches_df = near_duplicates._compute_sketches(
        documents(spark, rows), MinHasher(), with_shingles=True
    )
    sketches_df = sketches_df.withColumns(
        {"component": F.col("node"), "pull": F.lit(0)}
    )
    assert near_duplicates._prefix_filter_pairs(
        sketches_df, Fraction(4, 5), materialize
    ).isEmpty()


def test_threshold_is_inclusive_and_edge_case_rows_match_brute_force(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    rows += [
        *EDGE_CASE_ROWS,
        (9010, EDGE_CASE_ROWS[8][1].upper()),
        (9011, EDGE_CASE_ROWS[9][1]),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "node", "kept", "sketch", "component_id"
    )
    groups = near_duplicate_groups(df).collect()
    assert to_multiset(groups) == to_multiset(brute_force_groups(rows, 5, 80))
    assert {(1, 100, 1, True), (2, 80, 1, False), (3, 79, 3, True)} <= set(groups)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    duplicate_rows = [
        (9100, EDGE_CASE_ROWS[5][1]),
        (9101, EDGE_CASE_ROWS[4][1] + " more"),
    ]
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + duplicate_rows), "kept"
    )
    deduped = drop_near_duplicates(df).collect()
    assert set(deduped) <= set(df.collect())
    assert to_multiset((row.doc_id,) for row in deduped) == to_multiset(
        (i,) for i in [*range(9001, 9008), None, None]
    )
    assert not drop_near_duplicates(documents(spark, [])).collect()


def test_finds_connected_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((250, i) for i in range(200, 300)),
        (400, 401),
        (401, 400),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)]
    expected_ids = {
        node: min(component)
        for node, component in brute_force_components(edges).items()
    }
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), materialize
    )
    assert to_multiset(components_df) == to_multiset(
        item for item in expected_ids.items() if item[0] != item[1]
    )


def test_duplicate_groups_on_sample_corpus(spark, sample, sample_documents):
    assert to_multiset(duplicate_groups(spark, sample)) == to_multiset(
        brute_force_groups(sample_documents, 3, 85)
    )

"""Tests for duplicate detection, ID merges and contact groups against brute-force results."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from rollbook import identity, privacy
from rollbook.operators.graph import connected_components, resolve_pointer_chains
from rollbook.operators.similarity import find_similar_pairs
from rollbook.plans.sql import DIRECTORY, OPTED_OUT
from tests.support import to_multiset, brute_force_components, edit_distance, sql_rows


@pytest.fixture(params=["sample", "awkward"])
def college(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def find_matching_pairs(folder):
    people_by_birth_date = defaultdict(list)
    for id_, birth_date, *names in sql_rows(
        folder,
        "SELECT id, birth_date::DATE, first_name, last_name FROM person ORDER BY id",
    ):
        names = [(name or "").strip(" ").lower() for name in names]
        if birth_date and all(names):
            people_by_birth_date[birth_date].append((id_, *names))
    return [
        (a[0], b[0], distance)
        for people in people_by_birth_date.values()
        for a, b in combinations(people, 2)
        if a[1] == b[1] or a[2] == b[2]
        if (distance := edit_distance(a[1], b[1]) + edit_distance(a[2], b[2])) <= 2
    ]


def get_opted_out_ids(folder):
    return {
        id_ for (id_,) in sql_rows(folder, f"SELECT id FROM person WHERE {OPTED_OUT}")
    }


def resolve_pointer_chain(pointers, node):
    """Return the terminal node and hop count from `node`, or (None, None) on a cycle."""
    for hops in range(len(pointers) + 1):
        if node not in pointers:
            return node, hops
        node = pointers[node]
    return None, None


def test_duplicate_pairs(spark, college):
    assert to_multiset(identity.duplicate_person_pairs(spark, college)) == to_multiset(
        find_matching_pairs(college)
    )


def test_duplicate_clusters(spark, college):
    opted_out_ids = get_opted_out_ids(college)
    clusters = brute_force_components(pair[:2] for pair in find_matching_pairs(college))
    expected = [
        (id_, min(ids), len(ids), bool(ids & opted_out_ids))
        for id_, ids in clusters.items()
    ]
    assert to_multiset(
        identity.duplicate_person_clusters(spark, college)
    ) == to_multiset(expected)


def test_detects_opt_out_leaks_through_duplicate_records(spark, awkward):
    opted_out_ids = get_opted_out_ids(awkward)
    clusters = brute_force_components(pair[:2] for pair in find_matching_pairs(awkward))
    expected = [
        (id_, min(clusters[id_]), len(clusters[id_]))
        for (id_,) in sql_rows(
            awkward, f"WITH {DIRECTORY} SELECT person_id FROM listed"
        )
        if clusters.get(id_, set()) & opted_out_ids
    ]
    assert expected and to_multiset(
        privacy.duplicate_opt_out_leaks(spark, awkward)
    ) == to_multiset(expected)


def resolve_merge_chains(folder):
    merges_sql = (
        "SELECT id, merged_into FROM person_changes WHERE merged_into IS NOT NULL"
    )
    pointers = dict(sql_rows(folder, f"{merges_sql} ORDER BY changed_at, change_id"))
    return {id_: resolve_pointer_chain(pointers, id_) for id_ in pointers}


def test_merged_ids(spark, college):
    expected = [
        (id_, final_id, hops, hops is None)
        for id_, (final_id, hops) in resolve_merge_chains(college).items()
    ]
    assert to_multiset(identity.merged_id_resolution(spark, college)) == to_multiset(
        expected
    )


def test_rekeyed_enrolments(spark, college):
    resolved_ids = {
        id_: final_id
        for id_, (final_id, hops) in resolve_merge_chains(college).items()
        if hops
    }
    expected = [
        (
            id_,
            resolved_ids.get(person_id, person_id),
            *rest,
            person_id if person_id in resolved_ids else None,
        )
        for id_, person_id, *rest in sql_rows(college, "FROM student_acad_cred")
    ]
    assert to_multiset(identity.rekeyed_enrolments(spark, college)) == to_multiset(
        expected
    )


def test_shared_contact_groups(spark, college):
    known_ids = {id_ for (id_,) in sql_rows(college, "SELECT id FROM person")}
    ids_by_contact = defaultdict(set)
    for id_, address_id in sql_rows(
        college, "SELECT id, address_id FROM person_addresses_view"
    ):
        if address_id is not None:
            ids_by_contact["address", address_id].add(id_)
    for id_, _, phone_type, phone_number in sql_rows(college, "FROM perphone"):
        digits = re.sub("[^0-9]", "", phone_number or "")
        if phone_type not in (None, "FAX", "BUS") and len(digits) >= 7 and int(digits):
            ids_by_contact["phone", digits].add(id_)
    edges = (
        pair
        for ids in ids_by_contact.values()
        for pair in combinations(ids & known_ids, 2)
    )
    opted_out_ids = get_opted_out_ids(college)
    groups = brute_force_components(edges, known_ids)
    expected = [
        (id_, min(ids), len(ids), len(ids & opted_out_ids))
        for id_, ids in groups.items()
    ]
    assert to_multiset(identity.shared_contact_groups(spark, college)) == to_multiset(
        expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1001, 1500)]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    edges_df = spark.createDataFrame(edges, "a int, b int")
    components = defaultdict(set)
    for node, component_id in connected_components(edges_df).collect():
        components[component_id].add(node)
    assert all(component_id in nodes for component_id, nodes in components.items())
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, brute_force_components(edges).values())
    )


def test_pointer_resolution_handles_long_chains_and_cycles(spark):
    chain = {n: n + 1 for n in range(70)}
    cycle_with_tail = {n: n + 1 for n in range(100, 120)} | {120: 110}
    pointers = chain | cycle_with_tail | {200: 200, 201: 200, 300: 35}
    resolved_df = resolve_pointer_chains(
        spark.createDataFrame(pointers.items(), "node int, target int")
    )
    assert to_multiset(resolved_df) == to_multiset(
        (node, *resolve_pointer_chain(pointers, node)) for node in pointers
    )


def test_signature_blocking_finds_all_similar_pairs_across_string_lengths(spark):
    # Generate synthetic strings from random letters, then apply random edits.
    rng, alphabet = random.Random(0), "abé𠀙"
    texts = set()
    for length in (1, 2, 3, 6, 37, 39, 40, 41, 43, 70):
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(14):
            text = original
            for _ in range(rng.randrange(3)):
                edit_start = rng.randrange(len(text) + 1)
                edit_end = edit_start + rng.randrange(2)
                text = (
                    text[:edit_start]
                    + rng.choice(["", "", *alphabet])
                    + text[edit_end:]
                )
            texts.add(text)
    expected = [
        (a, b, distance)
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    texts_df = spark.createDataFrame(
        [(0, t, t) for t in texts], "block int, text string, node string"
    )
    assert to_multiset(
        find_similar_pairs(texts_df, ["block"], direct_block_size=1)
    ) == to_multiset(expected)

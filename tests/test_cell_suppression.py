"""Tests that suppressed small counts cannot be reconstructed from a published table."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest

from rollbook import privacy
from rollbook.operators.cell_suppression import suppress_cells
from rollbook.privacy.sql import HEADCOUNT_MEMBERS
from tests.support import sql_rows

SUPPRESSION_THRESHOLD = 5


@cache
def places_of(cell):
    return frozenset(product(*[(value, None) for value in cell]))


def with_totals(cells):
    cube = Counter()
    for cell, count in cells.items():
        for cube_key in places_of(cell):
            cube[cube_key] += count
    return cube


class ReconstructionAttack:
    """Search for alternative counts in non-empty cells that yield the same published values."""

    def __init__(self, cells, suppressed):
        self.cells, self.hidden = cells, suppressed
        self.lines, self.beneath, self.alike = (defaultdict(list) for _ in range(3))
        for cube_key, axis in product(suppressed, range(3)):
            self.lines[cube_key[:axis], cube_key[axis + 1 :]].append(cube_key[axis])
        for cell in suppressed & cells.keys():
            self.alike[places_of(cell) - suppressed].append(cell)
            for cube_key in places_of(cell):
                self.beneath[cube_key].append(cell)

    def transfers(self, cell):
        donors = self.alike[places_of(cell) - self.hidden]
        return ({cell: 1, donor: -1} for donor in donors if donor != cell)

    def boxes(self, cell):
        for opposite_corner in product(
            *[self.lines[cell[:axis], cell[axis + 1 :]] for axis in range(3)]
        ):
            if self.hidden.issuperset(product(*zip(opposite_corner, cell))):
                corners = (
                    corner
                    for corner in product(*zip(cell, opposite_corner))
                    if None not in corner
                )
                yield {
                    corner: (-1) ** sum(a != b for a, b in zip(corner, cell))
                    for corner in corners
                }

    def could_be_different(self, cube_key):
        for strategy, cell in product(
            (self.transfers, self.boxes), self.beneath[cube_key]
        ):
            for deltas in strategy(cell):
                if all(self.cells[key] + delta > 0 for key, delta in deltas.items()):
                    changed_keys = {
                        key for key, delta in with_totals(deltas).items() if delta
                    }
                    if cube_key in changed_keys and changed_keys <= self.hidden:
                        return True
        return False


def assert_safe(published, cells, extra_sensitive_keys=()):
    """Assert that published counts are correct and small ones protected; return suppressed keys."""
    cube = with_totals(cells)
    suppressed = {row[:3] for row in published if row.masked}
    assert len(published) == len(cube)
    assert {row[:3]: row.people for row in published} == {
        cube_key: None if cube_key in suppressed else count
        for cube_key, count in cube.items()
    }
    attack = ReconstructionAttack(cells, suppressed)
    for cube_key, count in cube.items():
        if count < SUPPRESSION_THRESHOLD or cube_key in extra_sensitive_keys:
            assert attack.could_be_different(cube_key), cube_key
    return suppressed


@pytest.mark.parametrize("density", [0.3, 0.9])
def test_protects_small_counts_in_random_tables(spark, density):
    rng = random.Random(density)
    cells = {
        cell: rng.choice([1, 1, 2, 4] + list(range(5, 25)))
        for cell in product("ABCD", ["", *"abcdefg"], "123")
        if rng.random() < density
    }
    cells_df = spark.createDataFrame(
        [(*cell, n) for cell, n in cells.items()],
        "x string, y string, z string, people long",
    )
    assert_safe(
        suppress_cells(cells_df, ["x", "y", "z"], SUPPRESSION_THRESHOLD).collect(),
        cells,
    )


def test_one_small_cell_suppresses_seven_complementary_cells_and_no_totals(spark):
    cells = dict.fromkeys(product("ABC", "abc", "123"), 50) | {("B", "b", "2"): 1}
    cells_df = spark.createDataFrame(
        [(*cell, n) for cell, n in cells.items()],
        "x string, y string, z string, people long",
    )
    suppressed = assert_safe(
        suppress_cells(cells_df, ["x", "y", "z"], SUPPRESSION_THRESHOLD).collect(),
        cells,
    )
    assert len(suppressed) == 8 and suppressed <= cells.keys()


def check_headcount_suppression(spark, folder):
    """Validate a college's published headcounts and return the true counts and suppressed keys."""
    members = sql_rows(folder, HEADCOUNT_MEMBERS)
    cells = Counter(row[:3] for row in members)
    ids_by_key = defaultdict(set)
    for *cell, person_id in members:
        for cube_key in with_totals({tuple(cell): 1}):
            ids_by_key[cube_key].add(person_id)
    sensitive_keys = {
        cube_key
        for cube_key, ids in ids_by_key.items()
        if len(ids) < SUPPRESSION_THRESHOLD
    }
    published = privacy.complementary_cell_suppression(spark, folder).collect()
    return with_totals(cells), assert_safe(published, cells, sensitive_keys)


def test_protects_small_headcounts_in_edge_case_records(spark, awkward):
    check_headcount_suppression(spark, awkward)


def test_sample_college_publishes_main_totals_and_suppresses_small_totals(
    spark, sample
):
    cube, suppressed = check_headcount_suppression(spark, sample)
    main_totals = {
        key for key, count in cube.items() if key[1:] == (None, None) and count >= 100
    }
    assert len(main_totals) > 15 and not main_totals & suppressed

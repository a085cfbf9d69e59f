"""Tests that estimates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import functions as F

from rollbook import Records, analytics, privacy
from rollbook.analytics.estimates import (
    estimate_headcounts,
    estimate_term_overlaps,
    write_term_sketches,
)
from rollbook.analytics.sql import REGISTRATION_LEADS
from rollbook.operators.bloom import BloomFilter
from rollbook.plans.sql import ADULT, DIRECTORY, ENROLMENTS, OPTED_OUT
from rollbook.privacy.audit import sample_by_program
from rollbook.privacy.screen import load_screening_filter
from tests.support import to_multiset, sql_rows


@pytest.fixture(params=["sample", "awkward"])
def college(request):
    return request.getfixturevalue(request.param)


def get_people_by_term(folder):
    people_by_term = defaultdict(set)
    for term, person_id in sql_rows(folder, f"WITH {ENROLMENTS} FROM attendance"):
        people_by_term[term].add(person_id)
    return people_by_term


def test_approx_headcounts_are_within_tolerance(spark, college):
    exact = defaultdict(set)
    for term, person_ids in get_people_by_term(college).items():
        exact["term", term] |= person_ids
        exact["all", ""] |= person_ids
        if "/" in term:
            exact["year", term[1:]] |= person_ids
    estimates = {
        row[:2]: row.people
        for row in analytics.approx_headcount(spark, college).collect()
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in exact.items()}, rel=0.01
    )


def test_term_overlaps_are_exact_below_sketch_capacity(spark, college):
    people_by_term = get_people_by_term(college)
    expected = [
        (
            a,
            b,
            len(people_by_term[a] | people_by_term[b]),
            len(people_by_term[a] & people_by_term[b]),
        )
        for a, b in combinations(sorted(people_by_term), 2)
    ]
    assert to_multiset(analytics.approx_term_overlap(spark, college)) == to_multiset(
        expected
    )


def test_saturated_sketches_have_bounded_size_and_error(spark, awkward, tmp_path):
    row_id = F.col("id")
    enrolments_df = spark.range(300_000).select(
        row_id.cast("string").alias("student_acad_cred_id"),
        F.when(row_id < 200_000, row_id)
        .otherwise(row_id - 50_000)
        .cast("string")
        .alias("stc_person_id"),
        F.when(row_id < 200_000, "F22/23").otherwise("W22/23").alias("stc_term"),
        F.lit("C").alias("stc_acad_level"),
        F.lit(1).alias("pos"),
        F.lit("N").alias("stc_status"),
        *[
            F.lit(None).cast("timestamp_ntz").alias(f"stc_{x}_date")
            for x in ("start", "status")
        ],
    )
    records = Records.from_folder(spark, awkward).replacing(
        student_acad_cred=enrolments_df, stc_statuses=enrolments_df
    )
    sketches_df = write_term_sketches(records, str(tmp_path))
    assert all(len(row.sketch) < 300_000 for row in sketches_df.collect())
    estimates = {
        row.period: row.people for row in estimate_headcounts(sketches_df).collect()
    }
    exact = {"F22/23": 200_000, "W22/23": 100_000, "22/23": 250_000, "": 250_000}
    assert estimates == pytest.approx(exact, rel=0.03)
    union_and_intersection = estimate_term_overlaps(sketches_df).first()[2:]
    assert union_and_intersection == pytest.approx((250_000, 50_000), abs=7500)


def test_registration_lead_percentiles_are_within_rank_tolerance(spark, college):
    lead_times = dict(sql_rows(college, REGISTRATION_LEADS))
    rows = analytics.approx_registration_lead(spark, college).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (t, p) for t in lead_times for p in (10, 50, 90, 99)
    )
    for term, percentile, count, days in rows:
        assert count == len(lead_times[term]) and days in lead_times[term]
        rank = count * percentile / 100
        tolerance = count / 100 + 1
        assert bisect_left(lead_times[term], days) + 1 <= rank + tolerance
        assert bisect_right(lead_times[term], days) >= rank - tolerance


def test_screening_filter_has_no_false_negatives_and_stores_no_ids(
    spark, college, tmp_path
):
    protected_ids = sql_rows(
        college, f"SELECT id FROM person WHERE {OPTED_OUT} OR NOT {ADULT}"
    )
    protected_ids = {id_ for (id_,) in protected_ids}
    enrolled_ids = {
        id_
        for (id_,) in sql_rows(college, "SELECT stc_person_id FROM student_acad_cred")
    }
    verdicts = dict(
        privacy.approx_suppression_screen(spark, college, tmp_path).collect()
    )
    assert verdicts.keys() == enrolled_ids - {None}
    assert all(verdicts[id_] for id_ in protected_ids & enrolled_ids)
    unprotected_verdicts = [
        withhold for id_, withhold in verdicts.items() if id_ not in protected_ids
    ]
    assert sum(unprotected_verdicts) <= max(0.02 * len(unprotected_verdicts), 5)
    assert {
        dtype for _, dtype in load_screening_filter(spark, tmp_path).words.dtypes
    } == {"bigint"}


def test_large_bloom_filter_has_low_false_positive_rate(spark):
    bloom_filter = BloomFilter.of(spark.range(50_000), "id")
    membership_df = bloom_filter.test(spark.range(150_000), "id", "found")
    hit_rate = F.avg(F.col("found").cast("int"))
    rates = dict(membership_df.groupBy(F.col("id") < 50_000).agg(hit_rate).collect())
    assert rates[True] == 1 and rates[False] < 0.006


def test_audit_sample_has_exact_size_per_program(spark, college):
    directory_sql = f"WITH {DIRECTORY} SELECT person_id, program_code FROM listed"
    programs = dict(sql_rows(college, directory_sql))
    sizes = Counter(programs.values())
    sampled_rows = privacy.release_audit_sample(spark, college).collect()
    assert len({row.person_id for row in sampled_rows}) == len(sampled_rows)
    assert all(
        programs[id_] == code and sizes[code] == size
        for id_, code, size in sampled_rows
    )
    assert Counter(row.program_code for row in sampled_rows) == {
        c: ceil(n / 20) for c, n in sizes.items()
    }


def test_sample_depends_on_seed_not_row_order(spark, as_if_large):
    directory_df = (
        spark.range(4000).select("id", F.lit("A")).toDF("person_id", "program_code")
    )
    sampled_rows = to_multiset(sample_by_program(directory_df, 20, seed=1))
    assert sampled_rows == to_multiset(
        sample_by_program(directory_df.orderBy(F.desc("person_id")), 20, seed=1)
    )
    assert (
        len(sampled_rows & to_multiset(sample_by_program(directory_df, 20, seed=2)))
        < 30
    )
    assert 75 < sum(id_ < 2000 for id_, _, _ in sampled_rows) < 125

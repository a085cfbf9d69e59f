"""Tests that evaluate the models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook import Records, identity, models
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.models.forecast import forecast_winter, previous_year_term
from rollbook.models.logistic import fit_logistic_regression
from rollbook.models.sql import (
    ATTENDANCE_FEATURES,
    DROP_OUTCOMES,
    RETURN_OUTCOMES,
    WINTER_HEADCOUNTS,
)
from tests.awkward import T
from tests.support import to_multiset, brute_force_components, sql_rows, write_tables


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    ("model", "cases", "least_area", "largest_bias"),
    [
        (models.drop_risk, DROP_OUTCOMES, 0.6, 0.05),
        (models.return_next_term, RETURN_OUTCOMES, 0.57, 0.08),
    ],
    ids=["drop_risk", "return_next_term"],
)
def test_predictions_meet_auc_and_bias_thresholds(
    spark, sample, model, cases, least_area, largest_bias
):
    rows = model(spark, sample).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(sql_rows(sample, cases))
    _, labels, scores = zip(*rows)
    assert area_under_curve(labels, scores) >= least_area
    assert abs(np.mean(scores) - np.mean(labels)) <= largest_bias


@pytest.mark.parametrize(
    ("model", "cases", "unseen"),
    [
        (
            models.drop_risk,
            DROP_OUTCOMES,
            "stc_term = 'F22/23' AND stc_status_date > '2022-08-29'",
        ),
        (models.return_next_term, RETURN_OUTCOMES, "stc_term = 'W22/23'"),
    ],
    ids=["drop_risk", "return_next_term"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward, model, cases, unseen
):
    records = Records.from_folder(spark, awkward)
    before = model(spark, records).collect()
    assert to_multiset(row[:2] for row in before) == to_multiset(
        sql_rows(awkward, cases)
    )
    assert all(0 <= row[2] <= 1 for row in before)

    modified_statuses_df = (
        records["stc_statuses"]
        .join(records["student_acad_cred"].distinct(), "student_acad_cred_id", "left")
        .withColumn(
            "stc_status", F.when(F.expr(unseen), "D").otherwise(F.col("stc_status"))
        )
    )
    after = model(spark, records.replacing(stc_statuses=modified_statuses_df)).collect()
    assert to_multiset(row[:2] for row in after) != to_multiset(
        row[:2] for row in before
    )
    assert {row[0]: row[2] for row in after} == pytest.approx(
        {row[0]: row[2] for row in before}
    )


def test_single_class_training_data_yields_smoothed_base_rate(spark):
    df = spark.range(8)
    assert (
        df.select(fit_logistic_regression(df, {"n": F.col("id")}, F.lit(True))).first()[
            0
        ]
        == 0.9
    )


def test_forecast_outperforms_previous_winter_baseline(spark, sample):
    rows = models.program_headcount_forecast(spark, sample).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        sql_rows(sample, WINTER_HEADCOUNTS)
    )
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error < sum(abs(row.last_winter - row.actual) for row in rows)


def test_forecast_applies_historical_growth_and_ignores_actuals(spark):
    headcounts_df = spark.createDataFrame(
        [
            ("F99/00", T("1999-12-17"), "ART", 100),
            ("W99/00", T("2000-04-28"), "ART", 120),
            ("F00/01", T("2000-12-15"), "ART", 200),
            ("F00/01", T("2000-12-15"), "NEW", 10),
            ("W00/01", T("2001-04-27"), "ART", 7),
        ],
        "term string, term_end timestamp_ntz, program_code string, enrolled long",
    )
    assert previous_year_term("W00/01") == "W99/00"
    forecast_df = forecast_winter(
        headcounts_df, "W00/01", timestamp_ntz_lit(T("2001-01-08"))
    )
    assert to_multiset(forecast_df) == to_multiset(
        [("ART", 120, 7, 240.0), ("NEW", 0, 0, 12.0)]
    )


def test_attendance_clusters_are_compact_and_converged(spark, sample):
    rows = models.attendance_segments(spark, sample).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        sql_rows(sample, ATTENDANCE_FEATURES)
    )

    features = np.array([(np.log(row[1]), np.log(row[2]), row[3]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array([features[segments == n].mean(axis=0) for n in range(5)])
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * (features**2).sum()


@pytest.mark.parametrize(
    ("model", "cases"),
    [
        (models.program_headcount_forecast, WINTER_HEADCOUNTS),
        (models.attendance_segments, ATTENDANCE_FEATURES),
    ],
    ids=["forecast", "segments"],
)
def test_all_edge_case_records_get_valid_predictions(spark, awkward, model, cases):
    rows = model(spark, awkward).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        sql_rows(awkward, cases)
    )
    assert all(0 <= row[-1] < np.inf for row in rows)


def test_match_model_finds_held_out_merges(spark, sample):
    records = Records.from_folder(spark, sample)
    train_changes_df = records["person_changes"].where(F.col("id") < "05")
    held_out = sql_rows(
        sample,
        """SELECT least(id, merged_into), greatest(id, merged_into) FROM person_changes
        WHERE id <> merged_into
            AND id IN (SELECT id FROM person) AND merged_into IN (SELECT id FROM person)
        GROUP BY 1, 2 HAVING min(id) >= '05'""",
    )
    scored_pairs = models.duplicate_match_model(
        spark, records.replacing(person_changes=train_changes_df)
    ).collect()
    assert all(0 <= row.match_probability <= 1 for row in scored_pairs)
    matches = {row[:2] for row in scored_pairs if row.is_match}
    train_components = brute_force_components(
        train_changes_df.select("id", "merged_into").dropna().collect()
    )
    held_out = [(a, b) for a, b in held_out if b not in train_components.get(a, ())]
    true_positives = len(matches.intersection(held_out))
    assert true_positives >= 0.7 * len(held_out) > 10
    # Manual review misses some duplicates, so unconfirmed matches are not all false positives.
    all_components = brute_force_components(
        records["person_changes"].select("id", "merged_into").dropna().collect()
    )
    assert sum(b in all_components.get(a, ()) for a, b in matches) >= 0.25 * len(
        matches
    )


def test_match_model_scores_all_unmerged_duplicates_and_skips_merged_pairs(
    spark, sample
):
    resolved_df = identity.merged_id_resolution(spark, sample).select(
        "person_id", "surviving_id"
    )
    surviving_ids = dict(resolved_df.fillna("in a circle").collect())
    duplicate_pairs = {
        row[:2] for row in identity.duplicate_person_pairs(spark, sample).collect()
    }
    scored_pairs = {
        row[:2] for row in models.duplicate_match_model(spark, sample).collect()
    }
    assert {
        (a, b)
        for a, b in duplicate_pairs
        if surviving_ids.get(a, a) != surviving_ids.get(b, b)
    } <= scored_pairs
    assert not any(
        surviving_ids.get(a, a) == surviving_ids.get(b, b) != "in a circle"
        for a, b in scored_pairs
    )


def test_match_model_pairs_all_records_in_group_without_capping_edit_distance(
    spark, tmp_path
):
    # Synthetic records for one person. A merge chain links a, b and c; f has a new surname.
    shared_fields = {"first_name": "Kim", "birth_date": T("1980-02-03")}
    people = [
        {"id": i, "last_name": "Oakwood" if i == "f" else "Lee", **shared_fields}
        for i in "abcdef"
    ]
    merge_chain = enumerate([("c", "x"), ("x", "b"), ("b", "a")])
    merges = [
        (n, source_id, "D", T("2023-03-01"), T("2023-03-01"), target_id)
        for n, (source_id, target_id) in merge_chain
    ]
    addresses = [("e", "1"), ("f", "1")]
    write_tables(
        tmp_path, person=people, person_addresses_view=addresses, person_changes=merges
    )
    scored_pairs = models.duplicate_match_model(spark, tmp_path).collect()
    expected = dict.fromkeys(["ad", "ae", "bd", "be", "cd", "ce", "de"], 0) | {"ef": 7}
    assert {row[0] + row[1]: row.last_name_edits for row in scored_pairs} == expected


def test_match_model_distinguishes_misspelt_duplicates_from_twins(spark, tmp_path):
    # Synthetic two-record households: either one person entered twice or twins with similar names.
    people = [("odd", None, None)]
    addresses = [("odd", "0")]
    merges = []
    expected_matches = set()
    for household_id in range(80):
        a = f"{household_id:03d}a"
        b = f"{household_id:03d}b"
        are_twins = household_id % 2
        shared_fields = {
            "last_name": f"Family {household_id}",
            "birth_date": T(f"{1920 + household_id}-02-03"),
        }
        people.append({"id": a, "first_name": "Marian", **shared_fields})
        people.append(
            {
                "id": b,
                "first_name": "Dorian" if are_twins else "Mariann ",
                **shared_fields,
            }
        )
        addresses += [(a, str(household_id)), (b, str(household_id))]
        if household_id % 4 == 0:
            merges.append((household_id, b, "D", T("2023-03-01"), T("2023-03-01"), a))
        elif not are_twins:
            expected_matches.add((a, b))
    write_tables(
        tmp_path, person=people, person_addresses_view=addresses, person_changes=merges
    )
    scored_pairs = models.duplicate_match_model(spark, tmp_path).collect()
    assert len(scored_pairs) == 60
    assert {row[:2] for row in scored_pairs if row.is_match} == expected_matches

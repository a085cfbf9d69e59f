"""Report boundary cases with hand-computed expected rows. All personal data is synthetic."""

from datetime import date

import pytest

from rollbook import analytics, privacy, quality, trace
from rollbook.privacy.verification import verify_enrolments
from tests.awkward import T
from tests.support import to_multiset, build_enrolment_tables, write_tables

WINTER = ("W22/23", T("2023-01-09"), T("2023-04-28"))
REGULAR_TERMS = [
    ("F20/21", T("2020-09-01")),
    ("W20/21", T("2021-01-11")),
    ("S20/21", T("2021-05-10")),
    ("F21/22", T("2021-09-01")),
    ("W21/22", T("2022-01-10")),
    ("F99/00", None),
    WINTER,
]
CATALOG = [(code, f"Title {code}", T("2010-01-01")) for code in "ABCD"]


@pytest.fixture
def college(tmp_path):
    return lambda **tables: write_tables(tmp_path, **{"terms": [WINTER], **tables})


def adult(person_id, **attributes):
    return {"id": person_id, "birth_date": T("1990-05-05"), **attributes}


def make_change(change_id, person_id, changed_at, op="U", received=None, **attributes):
    timestamps = {"changed_at": T(changed_at), "received_at": T(received or changed_at)}
    return {
        "change_id": change_id,
        "id": person_id,
        "op": op,
        **timestamps,
        **attributes,
    }


def build_enrollment_tables(*periods):
    return {
        "acad_programs": CATALOG,
        "student_programs": [(key,) for key, _, _ in periods],
        "stpr_dates": [
            (key, 1, T(start), end and T(end)) for key, start, end in periods
        ],
    }


def test_census_cutoff_is_exactly_fourteen_days_after_term_start(spark, college):
    data_dir = college(
        student_acad_cred=[
            (i, i, "W22/23", "C") for i in ("on", "after", "tie", "undated")
        ],
        stc_statuses=[
            ("on", 2, "N", T("2023-01-23")),
            ("on", 1, "D", T("2023-01-23 00:00:01")),
            ("after", 1, "A", T("2023-01-23 00:00:01")),
            ("tie", 2, "N", T("2023-01-10")),
            ("tie", 1, "D", T("2023-01-10")),
            ("undated", 1, "N", None),
        ],
    )
    assert to_multiset(
        analytics.census_cohort(spark, data_dir).drop("term")
    ) == to_multiset(
        [("on", True, False), ("after", False, True), ("undated", False, True)]
    )


def test_daily_headcount_uses_end_of_day_status(spark, college):
    enrolments = {
        "1": "two courses",
        "2": "two courses",
        "3": "same day",
        "4": "null status",
    }
    data_dir = college(
        student_acad_cred=[
            (*enrolment, "W22/23", "C") for enrolment in enrolments.items()
        ],
        stc_statuses=[
            ("1", 2, "N", T("2022-12-01 23:59")),
            ("1", 1, "D", T("2023-01-05")),
            ("2", 1, "A", T("2023-01-05 18:00")),
            ("3", 2, "N", T("2023-01-02 09:00")),
            ("3", 1, "D", T("2023-01-02 10:00")),
            ("4", 2, "N", T("2022-12-01")),
            ("4", 1, None, T("2023-06-01")),
        ],
    )
    assert to_multiset(analytics.daily_term_headcount(spark, data_dir)) == to_multiset(
        [("W22/23", date(2022, 12, 1), 2, 0, 2), ("W22/23", date(2023, 6, 1), 0, 1, 1)]
    )


def test_status_transitions_span_position_gaps_but_not_null_statuses(spark, college):
    history_with_gap = [
        ("1", 5, "N", T("2023-01-03 23:00")),
        ("1", 1, "D", T("2023-01-01 01:00")),
    ]
    history_with_null = [("2", 4, "N"), ("2", 3, "D"), ("2", 2, None), ("2", 1, "A")]
    data_dir = college(stc_statuses=2 * history_with_gap + history_with_null)
    assert analytics.status_transitions(spark, data_dir).collect() == [
        ("N", "D", 2, 2, -2.0)
    ]
    assert quality.history_list_check(spark, data_dir).collect() == [
        ("stc_statuses", "1", 2, False, True, True)
    ]


def test_opt_out_period_continues_across_flag_swap_and_ends_on_delete(spark, college):
    data_dir = college(
        person=[adult("P", directory_flag="n "), adult("Q")],
        person_changes=[
            make_change(1, "P", "2023-03-01", privacy_flag="DU"),
            make_change(2, "P", "2023-03-02"),
            make_change(3, "P", "2023-03-03", directory_flag="N"),
            make_change(4, "P", "2023-03-04", op="D", directory_flag="N"),
            make_change(5, "Q", "2023-03-05", directory_flag="N"),
            make_change(6, "Q", "2023-03-05"),
            make_change(7, "new", "2023-03-06", privacy_flag="L"),
        ],
    )
    assert to_multiset(privacy.opt_out_periods(spark, data_dir)) == to_multiset(
        [
            ("P", 1, None, T("2023-03-02")),
            ("P", 2, T("2023-03-03"), T("2023-03-04")),
            ("new", 1, T("2023-03-06"), None),
        ]
    )


def test_opt_out_is_reported_as_missed_if_effective_at_request_time(spark, college):
    person_ids = ["at", "late", "after", "undone", "deleted"]
    requested_at = "2023-03-10 12:00"
    data_dir = college(
        **build_enrolment_tables(*person_ids),
        person=map(adult, person_ids),
        directory_requests=[
            (1, "press", "W22/23", None, T(requested_at)),
            (2, "press", "W22/23"),
        ],
        person_changes=[
            make_change(1, "at", requested_at, directory_flag="N"),
            make_change(
                2, "late", "2023-03-01", received=f"{requested_at}:01", privacy_flag="l"
            ),
            make_change(3, "after", f"{requested_at}:01", directory_flag="N"),
            make_change(4, "undone", "2023-03-02", directory_flag="N"),
            make_change(5, "undone", "2023-03-02"),
            make_change(6, "deleted", "2023-03-02", op="D", directory_flag="N"),
        ],
    )
    assert to_multiset(privacy.missed_opt_outs(spark, data_dir)) == to_multiset(
        [(1, "at", 1, T(requested_at), False), (1, "late", 2, T("2023-03-01"), True)]
    )


def test_spells_and_retention_count_regular_terms_even_without_enrolments(
    spark, college
):
    enrolments = [
        ("P", term) for term in ("F20/21", "W20/21", "S20/21", "F99/00", "W22/23")
    ]
    enrolments += [("Q", "F20/21"), ("R", "W20/21"), ("R", "F21/22")]
    data_dir = college(
        terms=REGULAR_TERMS,
        student_acad_cred=[
            (str(i), *enrolment, "C") for i, enrolment in enumerate(enrolments)
        ],
        stc_statuses=[(str(i), 1, "A") for i in range(len(enrolments))],
    )
    assert to_multiset(analytics.enrolment_spells(spark, data_dir)) == to_multiset(
        [
            ("P", "F20/21", "W20/21", 2, None),
            ("P", "W22/23", "W22/23", 1, 2),
            ("Q", "F20/21", "F20/21", 1, None),
            ("R", "W20/21", "F21/22", 2, None),
        ]
    )
    assert to_multiset(analytics.cohort_retention(spark, data_dir)) == to_multiset(
        [
            ("F20/21", "F20/21", 2, 2, 1.0),
            ("F20/21", "W20/21", 2, 1, 0.5),
            ("F20/21", "W22/23", 2, 1, 0.5),
            ("W20/21", "W20/21", 1, 1, 1.0),
            ("W20/21", "F21/22", 1, 1, 1.0),
        ]
    )


def test_program_overlap_includes_endpoints_and_excludes_inverted_intervals(
    spark, college
):
    data_dir = college(
        **build_enrollment_tables(
            ("0000001*A", "2020-01-01", "2021-01-01"),
            ("0000001*B", "2021-01-01", None),
            ("0000001*C", "2021-01-01 00:00:01", "2030-01-01"),
            ("0000001*D", "2022-06-01", "2022-05-01"),
            ("0000002*A", "2020-01-01", "2020-01-02"),
            ("0000002*B", "2020-01-04", None),
        )
    )
    as_of = T("2023-02-28 12:00")
    assert to_multiset(analytics.concurrent_programs(spark, data_dir)) == to_multiset(
        [
            ("0000001", "0000001*A", "0000001*B", T("2021-01-01"), T("2021-01-01")),
            ("0000001", "0000001*B", "0000001*C", T("2021-01-01 00:00:01"), as_of),
        ]
    )
    assert to_multiset(analytics.program_switches(spark, data_dir)) == to_multiset(
        [("A", "B", 2, (366 + 3) / 2), ("B", "C", 1, 0.0), ("C", "D", 1, 516.0)]
    )


def test_minors_come_of_age_on_birthday_or_march_first_if_born_on_leap_day(
    spark, college
):
    birth_dates = {
        "adult": "2005-02-28 23:00",
        "last day": "2005-04-28 09:00",
        "leap": "2008-02-29",
    }
    data_dir = college(
        **build_enrolment_tables(*birth_dates),
        person=[adult(i, birth_date=T(birth_dates[i])) for i in birth_dates],
    )
    assert to_multiset(privacy.coming_of_age(spark, data_dir)) == to_multiset(
        [("last day", date(2023, 4, 28), True), ("leap", date(2026, 3, 1), False)]
    )


def test_placeholder_birth_date_is_flagged_regardless_of_time_of_day(spark, college):
    birth_dates = [
        "1900-01-01",
        "1900-01-01 09:00",
        "1900-01-02",
        "2023-02-28 12:00",
        "2023-02-28 12:01",
    ]
    data_dir = college(person=[adult(ts, birth_date=T(ts)) for ts in birth_dates])
    flagged_ids = {
        row.person_id for row in trace.implausible_births(spark, data_dir).collect()
    }
    assert flagged_ids == {"1900-01-01", "1900-01-01 09:00", "2023-02-28 12:01"}


def test_address_leak_is_reported_for_every_resident_of_large_residence(
    spark, college, as_if_large
):
    resident_ids = [f"resident {i}" for i in range(40)]
    data_dir = college(
        **build_enrolment_tables(*resident_ids),
        person=[adult(person_id, preferred_address="1") for person_id in resident_ids]
        + [adult("out", directory_flag="N")],
        person_addresses_view=[
            (person_id, "1", "1 Hall Loop, [East]")
            for person_id in [*resident_ids, "out"]
        ],
    )
    expected = [(person_id, "address", 1) for person_id in resident_ids]
    assert to_multiset(privacy.shared_contact_leaks(spark, data_dir)) == to_multiset(
        expected
    )


def test_shared_addresses_match_on_id_or_normalized_text(spark, college):
    addresses = {
        "same id": ("1", "12 Elm Street", None, "Town"),
        "second id": ("2", "12 Elm St", None, "Town"),
        "recased": ("3", " 12  ELM st", "", "town", None, None, "USA"),
        "both ways": ("1", "12 Elm St", None, "Town"),
        "next door": ("4", "14 Elm St", None, "Town"),
        "no street": ("5", None, None, "Town"),
    }
    protected_addresses = [
        ("out", "1", "12 Elm St", None, "Town"),
        ("out", "6", None, None, "Town"),
    ]
    protected_addresses += [("held", "7", "12 elm st", None, "Town")]
    data_dir = college(
        **build_enrolment_tables(*addresses),
        person=[
            adult(person_id, preferred_address=address[0])
            for person_id, address in addresses.items()
        ]
        + [adult("out", directory_flag="N"), adult("held", privacy_flag="L")],
        person_addresses_view=[
            (person_id, *address) for person_id, address in addresses.items()
        ]
        + protected_addresses,
        perphone=[("next door", 1, "HOME", "555-0100"), ("out", 1, "CELL", "555 0100")],
    )
    assert to_multiset(privacy.shared_contact_leaks(spark, data_dir)) == to_multiset(
        [
            ("same id", "address", 1),
            ("second id", "address", 2),
            ("recased", "address", 2),
            ("both ways", "address", 2),
            ("next door", "phone", 1),
        ]
    )


def test_inquiry_is_confirmed_only_if_match_is_unique_and_listed(spark, college):
    data_dir = college(
        **build_enrolment_tables("0000001", "0000002", "0000004"),
        **build_enrollment_tables(("0000001*A", "2022-09-01", None)),
        person=[
            adult("0000001", last_name="Ésa", first_name="Jo", nickname="jo "),
            adult("0000002", last_name="Twin", first_name="Al"),
            adult("0000003", last_name="Twin", first_name="Alan", nickname="Al"),
            adult("0000004", last_name="Shy", first_name="Bo", directory_flag="N"),
            adult("0000005", last_name="Gone", first_name="Cy"),
        ],
    )
    names = [
        (" éSA", "JO"),
        ("Twin", "Al"),
        ("Shy", "Bo"),
        ("Gone", "Cy"),
        ("Esa", "Jo"),
    ]
    inquiry_rows = [
        (i, *name, T("1990-05-05 17:00"))
        for i, name in enumerate([*names, ("Ésa", " ")])
    ]
    inquiries_df = spark.createDataFrame(
        [*inquiry_rows, (6, "Ésa", "Jo", None)],
        "inquiry_id long, last_name string, first_name string, birth_date timestamp_ntz",
    )
    assert sorted(verify_enrolments(spark, data_dir, inquiries_df).collect()) == [
        (0, "confirmed", "A", "Title A"),
        *[(i, "no_information", None, None) for i in (1, 2, 3, 4)],
        *[(i, "incomplete", None, None) for i in (5, 6)],
    ]


def test_records_are_generalized_to_k_anonymity_of_five(spark, college):
    zip_codes = (
        ["12345-6789"] * 5
        + [f"1230{n}" for n in range(5)]
        + list("abcde")
        + list("vwxyz")
    )
    person_ids = [f"{number:07d}" for number in range(21)]
    programs = [
        (f"{i}*{code}", "2022-09-01", None) for i, code in zip(person_ids[15:], "AABCD")
    ]
    data_dir = college(
        **build_enrolment_tables(person_ids[0], *person_ids),
        **build_enrollment_tables(*programs),
        person=[adult(i, preferred_address="1") for i in person_ids[:20]]
        + [adult(person_ids[20], birth_date=T("2003-01-01"))],
        person_addresses_view=[
            {"id": i, "address_id": "1", "zip": z}
            for i, z in zip(person_ids, zip_codes)
        ]
        + [{"id": person_ids[0], "address_id": "1", "zip": "99999"}],
    )
    assert to_multiset(privacy.deidentified_release(spark, data_dir)) == {
        (1, "25_and_over", 32, "12345", "", 2): 1,
        (1, "25_and_over", 32, "12345", "", 1): 4,
        (2, "25_and_over", None, "123", "", 1): 5,
        (3, "25_and_over", None, None, "", 1): 5,
        (4, "25_and_over", None, None, None, 1): 5,
    }

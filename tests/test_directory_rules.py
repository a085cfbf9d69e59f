"""Tests for the directory rules with hand-computed results. All people are fictional."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook import Records, Request, plans, trace
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.functions.people import age_years, date_at_age, is_releasable
from rollbook.sources.schemas import DIRECTORY_TABLES
from tests.support import to_multiset, write_tables

T = datetime.fromisoformat

REQUEST = Request("W98/99", "N98/99", T("1999-06-15 12:00"))
TERMS = [
    ("W98/99", T("1998-01-01"), T("1998-04-30")),
    ("N98/99", T("1998-01-01"), T("1998-12-31")),
]
CATALOG = [
    ("ART", "Art", T("1990-01-01"), None),
    ("BIO", "Biology", T("1990-01-01"), None),
    ("OLD", "Alchemy", T("1990-01-01"), T("1997-12-31")),
    ("BLANK", "", T("1990-01-01"), None),
]
COUNTRIES = [("USA", "Home"), ("QA", "Farland")]
WITHHELD = None


def make_address(country=None, line="1 Elm St", address_id="A"):
    return (address_id, line, None, "Town", "QA", "01234", country)


# One person per case: (overrides for a default enrolled adult, expected output fields).
CASES = {
    "ordinary": (
        {},
        {"first_name": "Pat", "suffix": "", "phone": "", "program_code": ""},
    ),
    "non-credit course within the term": (
        {"course": ("N98/99", "N", T("1998-02-01"))},
        {},
    ),
    "non-credit course at the last midnight": (
        {"course": ("N98/99", "N", T("1998-04-30"))},
        {},
    ),
    "non-credit course on the last morning": (
        {"course": ("N98/99", "N", T("1998-04-30 09:00"))},
        WITHHELD,
    ),
    "non-credit level in the main term": ({"course": ("W98/99", "N", None)}, {}),
    "other level": ({"course": ("W98/99", "X", None)}, WITHHELD),
    "dropped after being active": ({"statuses": [(1, "D"), (2, "A")]}, WITHHELD),
    "no current status": ({"statuses": [(2, "A")]}, WITHHELD),
    "nickname": ({"nickname": "Al"}, {"first_name": "Al"}),
    "empty chosen name": (
        {"nickname": "Al", "person_chosen_first_name": ""},
        {"first_name": ""},
    ),
    "eighteen today": (
        {"birth_date": T("1981-06-15 23:00")},
        {"age": 18, "birthdate": date(1981, 6, 15)},
    ),
    "eighteen tomorrow": ({"birth_date": T("1981-06-16")}, WITHHELD),
    "no birth date": ({"birth_date": None}, WITHHELD),
    "unlisted flags": ({"directory_flag": " N", "privacy_flag": "X"}, {}),
    "directory opt-out": ({"directory_flag": "N"}, WITHHELD),
    "sloppy directory opt-out": ({"directory_flag": "n "}, WITHHELD),
    "privacy hold": ({"privacy_flag": "L"}, WITHHELD),
    "sloppy privacy hold": ({"privacy_flag": "dU  "}, WITHHELD),
    "domestic address": (
        {"addresses": [make_address("USA")]},
        {"zip": "01234", "country": ""},
    ),
    "foreign address": ({"addresses": [make_address("QA")]}, {"country": "Farland"}),
    "unknown country": (
        {"addresses": [make_address("ZZ")]},
        {"city": "Town", "country": ""},
    ),
    "address that is not preferred": (
        {"addresses": [make_address(address_id="B")]},
        {"city": ""},
    ),
    "unlisted phone type": (
        {"phones": [(1, "CELL", "1"), (2, "HOME", "2"), (3, "OTHER", "3")]},
        {"phone": "3"},
    ),
    "home before mobile": (
        {
            "phones": [
                (1, "CELL", "1"),
                (3, "HOME", "3"),
                (2, "HOME", "2"),
                (4, "PAR", None),
            ]
        },
        {"phone": "2"},
    ),
    "no printable phone": (
        {"phones": [(1, "FAX", "1"), (2, "BUS", "2"), (3, None, "3")]},
        {"phone": ""},
    ),
    "any separator": (
        {"programs": [("-BIO", "1997-09-01", None)]},
        {"program_title": "Biology"},
    ),
    "blank title": (
        {"programs": [("*BLANK", "1997-09-01", None)]},
        {"program_code": "BLANK"},
    ),
    "discontinued program": (
        {"programs": [("*OLD", "1998-01-01", None)]},
        {"program_code": ""},
    ),
    "program starting later": (
        {"programs": [("*ART", "1999-09-01", None)]},
        {"program_code": ""},
    ),
    "oldest overlapping program": (
        {"programs": [("*ART", "1998-02-01", None), ("*BIO", "1996-09-01", None)]},
        {"program_code": "BIO"},
    ),
    "nearest start, not nearest end": (
        {
            "programs": [
                ("*ART", "1995-01-01", "1997-12-31"),
                ("*BIO", "1998-09-01", None),
            ]
        },
        {"program_code": "BIO"},
    ),
    "lowest code on a tie": (
        {"programs": [("*BIO", "1997-09-01", None), ("*ART", "1997-09-01", None)]},
        {"program_code": "ART"},
    ),
}


@pytest.fixture(scope="module")
def college(tmp_path_factory):
    tables = {table: [] for table in DIRECTORY_TABLES}
    for index, (name, (overrides, _)) in enumerate(CASES.items()):
        id_ = f"{index:07d}"
        defaults = {
            "first_name": "Pat",
            "birth_date": T("1970-01-01"),
            "preferred_address": "A",
        }
        tables["person"].append({"id": id_, "last_name": name, **defaults, **overrides})
        tables["student_acad_cred"].append(
            (id_, id_, *overrides.get("course", ("W98/99", "C")))
        )
        tables["stc_statuses"] += [
            (id_, *entry) for entry in overrides.get("statuses", [(1, "N")])
        ]
        tables["person_addresses_view"] += [
            (id_, *row) for row in overrides.get("addresses", [])
        ]
        tables["perphone"] += [(id_, *row) for row in overrides.get("phones", [])]
        for code, start, end in overrides.get("programs", []):
            tables["student_programs"].append((id_ + code,))
            tables["stpr_dates"].append((id_ + code, 1, T(start), end and T(end)))
    tables.update(terms=TERMS, acad_programs=CATALOG, countries=COUNTRIES)
    return write_tables(tmp_path_factory.mktemp("college"), **tables)


@pytest.fixture(scope="module")
def released(spark, college):
    return plans.directory_extract(spark, college, REQUEST).collect()


@pytest.mark.parametrize("case", CASES)
def test_applies_directory_rule(released, case):
    expected = CASES[case][1]
    rows = [row for row in released if row.last_name == case]
    if expected is WITHHELD:
        assert rows == []
    else:
        assert [{name: row[name] for name in expected} for row in rows] == [expected]


def test_missing_program_sorts_before_blank_title(released):
    def sort_key(row):
        return row.program_code != "", row.program_title, row.last_name

    assert released == sorted(released, key=sort_key)


def test_trace_order_matches_release_order(spark, college, released):
    trace_rows = trace.release_order(spark, college, REQUEST).collect()
    assert [row.last_name for row in trace_rows] == [row.last_name for row in released]


def test_main_term_extract_excludes_only_noncredit_term_students(
    spark, college, released
):
    main_term_rows = plans.directory_extract_main_term_only(
        spark, college, REQUEST
    ).collect()
    assert main_term_rows == [
        row for row in released if "non-credit course" not in row.last_name
    ]


def test_later_as_of_date_includes_new_adults_and_programs(spark, college):
    later_df = plans.directory_extract(
        spark, college, replace(REQUEST, as_of=T("1999-09-01"))
    )
    programs = {row.last_name: row.program_code for row in later_df.collect()}
    assert "eighteen tomorrow" in programs
    assert programs["program starting later"] == "ART"


def test_unknown_term_returns_empty_cohort(spark, college):
    assert plans.active_cohort(
        spark, college, replace(REQUEST, term="W98/99X")
    ).isEmpty()


def test_rejects_duplicate_term(spark, college):
    records = Records.from_folder(spark, college)
    duplicate_term_records = records.replacing(
        terms=records["terms"].union(records["terms"])
    )
    with pytest.raises(ValueError, match="more than once"):
        plans.directory_extract(spark, duplicate_term_records, REQUEST)


def test_preferred_address_preserves_duplicate_rows(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        person=[
            {"id": "1", "preferred_address": "A"},
            {"id": "2", "preferred_address": "A"},
        ],
        person_addresses_view=[
            ("1", *make_address()),
            ("1", *make_address()),
            ("1", *make_address(line="2 Oak St")),
        ],
    )
    addresses_df = plans.preferred_address(spark, folder).select(
        "person_id", "address_line1"
    )
    assert to_multiset(addresses_df) == {
        ("1", "1 Elm St"): 2,
        ("1", "2 Oak St"): 1,
        ("2", ""): 1,
    }


def test_person_born_on_leap_day_turns_eighteen_on_march_first(spark):
    birth_date = timestamp_ntz_lit(T("2004-02-29"))
    ages = [
        age_years(birth_date, timestamp_ntz_lit(T(day)))
        for day in ("2022-02-28 23:59", "2022-03-01")
    ]
    assert spark.range(1).select(*ages, date_at_age(birth_date)).first() == (
        17,
        18,
        date(2022, 3, 1),
    )


flags = st.none() | st.text("NnDdUuLl \t", max_size=3)
births = st.none() | st.datetimes(T("2003-01-01"), T("2007-01-01"))


@given(
    people=st.lists(st.tuples(flags, flags, births), min_size=60, max_size=90),
    now=st.datetimes(T("2022-01-01"), T("2024-12-31")),
)
def test_is_releasable_iff_adult_without_opt_out_or_privacy_hold(spark, people, now):
    schema = "directory_flag string, privacy_flag string, birth_date timestamp_ntz"
    result_df = spark.createDataFrame(people, schema).select(
        F.col("*"), is_releasable(timestamp_ntz_lit(now))
    )
    for directory_flag, privacy_flag, birth_date, releasable in result_df.collect():
        opted_out = (directory_flag or "").rstrip(" ").upper() == "N"
        on_hold = (privacy_flag or "").rstrip(" ").upper() in ("DU", "L")
        is_adult = birth_date and (
            birth_date.year + 18,
            birth_date.month,
            birth_date.day,
        ) <= (now.year, now.month, now.day)
        assert releasable == bool(is_adult and not opted_out and not on_hold)

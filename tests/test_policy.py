"""Tests for how the clock and policy settings affect the directory. All data is synthetic."""

from dataclasses import fields
from datetime import datetime

import pytest

from rollbook import Policy, clock, plans, privacy, trace
from rollbook.cli import main
from tests.awkward import T
from tests.support import build_enrolment_tables, write_tables

DEFAULT_ROW = ("Adult", "home", "")


@pytest.fixture(scope="module")
def college(tmp_path_factory):
    adult_fields = {
        "directory_flag": "U",
        "privacy_flag": "X",
        "preferred_address": "1",
    }
    return write_tables(
        tmp_path_factory.mktemp("college"),
        **build_enrolment_tables("0000001", "0000002"),
        terms=[("W22/23", T("2023-01-09"), T("2023-04-28"))],
        person=[
            {
                "id": "0000001",
                "last_name": "Adult",
                "birth_date": T("2003-01-01"),
                **adult_fields,
            },
            {"id": "0000002", "last_name": "Young", "birth_date": T("2006-01-01")},
        ],
        person_addresses_view=[{"id": "0000001", "address_id": "1", "country": "USA"}],
        countries=[("USA", "Homeland")],
        perphone=[("0000001", 1, "CELL", "cell"), ("0000001", 2, "HOME", "home")],
        student_programs=[("0000001*A",)],
        stpr_dates=[("0000001*A", 1, T("2022-09-01"))],
    )


def collect_directory_rows(spark, source, **options):
    directory_df = plans.directory_extract(spark, source, **options)
    return directory_df.select("last_name", "phone", "country").collect()


def test_as_of_defaults_to_current_time(spark, college, monkeypatch):
    assert collect_directory_rows(spark, college) == [DEFAULT_ROW]
    monkeypatch.setattr(clock, "_fixed", None)
    start_time = datetime.now()
    assert collect_directory_rows(spark, college) == [DEFAULT_ROW, ("Young", "", "")]
    assert plans.releasable(spark, college).count() == 2
    open_program = trace.closed_program_periods(spark, college).first()
    assert start_time <= open_program.held_until <= datetime.now()


POLICY_OVERRIDES = {
    "levels": (("H",), []),
    "active_statuses": (("P",), []),
    "excluded_phone_types": (("HOME",), [("Adult", "cell", "")]),
    "ranked_phone_types": (("CELL", "HOME"), [("Adult", "cell", "")]),
    "domestic_countries": ((), [("Adult", "home", "Homeland")]),
    "directory_flags": (("u",), []),
    "privacy_flags": (("X",), []),
    "minimum_age": (17, [DEFAULT_ROW, ("Young", "", "")]),
}


@pytest.mark.parametrize("name", [field.name for field in fields(Policy)])
def test_each_policy_field_affects_directory(spark, college, name):
    value, expected = POLICY_OVERRIDES[name]
    assert (
        collect_directory_rows(spark, college, policy=Policy(**{name: value}))
        == expected
    )


def test_policy_impact_reports_old_and_new_versions_of_changed_rows(spark, college):
    def collect_impact(new_policy):
        impact_df = privacy.directory_policy_impact(
            spark, college, new_policy=new_policy
        )
        return sorted(
            impact_df.select("phone", "old_rows", "new_rows", "change_kind").collect()
        )

    assert collect_impact(Policy()) == []
    assert collect_impact(Policy(minimum_age=21)) == [("home", 1, 0, "removed")]
    assert collect_impact(
        Policy(minimum_age=17, ranked_phone_types=("CELL", "HOME"))
    ) == [
        ("", 0, 1, "added"),
        ("cell", 0, 1, "changed"),
        ("home", 1, 0, "changed"),
    ]


def test_cli_accepts_policy_options(spark, college, capsys):
    options = "--term W22/23 --minimum-age 17 --directory-flags N U"
    main(["directory_extract", college, *options.split()], spark)
    stdout = capsys.readouterr().out
    assert "Young" in stdout and "Adult" not in stdout

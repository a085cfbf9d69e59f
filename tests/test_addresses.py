"""Tests for address standardisation with hand-computed results. All addresses are synthetic."""

import pytest

from rollbook import quality
from tests.support import sql_rows, write_tables

DEFAULT_ADDRESS = {
    "address_line1": "1 Elm St",
    "city": "Town",
    "state": "QA",
    "zip": "01234",
}
LONG_NOTE = "ring twice, then wait " * 100

# Each case is (overrides for DEFAULT_ADDRESS, expected output fields).
CASES = [
    ({}, {"street": "1 ELM ST", "unit": "", "country_code": "US", "deliverable": True}),
    ({"address_line1": " 1  elm\tStreet. "}, {"street": "1 ELM ST"}),
    ({"address_line1": "12 North Street"}, {"street": "12 NORTH ST"}),
    (
        {"address_line1": "12 North Court Avenue Southwest"},
        {"street": "12 N COURT AVE SW"},
    ),
    ({"address_line1": "9 Broadway"}, {"street": "9 BROADWAY", "deliverable": True}),
    (
        {"address_line1": "5 Oak Road, Apartment 4b"},
        {"street": "5 OAK RD", "unit": "APT 4B"},
    ),
    ({"address_line1": "P.O. Box 17"}, {"street": "PO BOX 17", "deliverable": True}),
    ({"address_line2": "#12"}, {"unit": "# 12", "delivery_note": ""}),
    ({"address_line2": "suite #3"}, {"unit": "STE 3"}),
    ({"address_line2": "Upper floor"}, {"unit": "UPPR"}),
    (
        {"address_line2": "side door\r\nleft"},
        {"unit": "", "delivery_note": "side door left"},
    ),
    ({"address_line2": LONG_NOTE}, {"delivery_note": LONG_NOTE.strip()}),
    ({"zip": "012345678"}, {"postal_code": "01234-5678"}),
    ({"country": "usa "}, {"country_code": "US", "country": ""}),
    (
        {"country": "NA", "state": None, "zip": "q1 2xy"},
        {"country": "YÉNU", "deliverable": True},
    ),
    (
        {"city": None, "state": ""},
        {"city": "TOWN", "state": "QA", "completed": True, "problems": ""},
    ),
    ({"city": None, "zip": "99999"}, {"completed": False, "problems": "no_city"}),
    ({"state": "QB"}, {"problems": "zip_in_other_state", "deliverable": False}),
    ({"address_line1": "Elm St"}, {"problems": "no_house_number"}),
    ({"zip": "123"}, {"postal_code": "123", "problems": "bad_zip"}),
    ({"country": "ZZZ"}, {"problems": "unknown_country"}),
    (dict.fromkeys(DEFAULT_ADDRESS), {"problems": "no_street,no_city,no_state,no_zip"}),
]


@pytest.fixture(scope="module")
def standardised(spark, tmp_path_factory):
    rows = [
        {"id": str(i), **DEFAULT_ADDRESS, **overrides}
        for i, (overrides, _) in enumerate(CASES)
    ]
    folder = tmp_path_factory.mktemp("addresses")
    write_tables(folder, person_addresses_view=rows, countries=[("NA", "Yénu")])
    return {
        row.person_id: row
        for row in quality.address_standardisation(spark, folder).collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_standardises_address(standardised, number):
    expected = CASES[number][1]
    assert {name: standardised[str(number)][name] for name in expected} == expected


def test_preserves_row_count_and_only_address_id_is_nullable(spark, awkward):
    rows = quality.address_standardisation(spark, awkward).drop("address_id").collect()
    assert len(rows) == len(sql_rows(awkward, "FROM person_addresses_view"))
    assert all(None not in tuple(row) for row in rows)

"""A small synthetic college dataset with ties, duplicates, nulls and hot keys."""

import random
from datetime import datetime, timedelta

T = datetime.fromisoformat

BUSY_PERSON, BUSY_ENROLMENT = "0000000", "1000"

TERMS = [
    ("F21/22", T("2021-08-30"), T("2021-12-17")),
    ("W21/22", T("2022-01-10 08:30"), T("2022-04-29")),
    ("F22/23", T("2022-08-29"), T("2022-12-16")),
    ("W22/23", T("2023-01-09"), T("2023-04-28")),
    ("S22/23", T("2023-05-08"), T("2022-07-28")),
    ("N22/23", T("2022-07-01"), T("2023-06-30")),
    ("F23/24", T("2023-08-28"), None),
    ("XFER", None, None),
    ("", None, T("2023-01-01")),
    ("007", T("2020-01-01"), T("2024-01-01")),
]
CATALOG = [
    ("ART", "Art", T("2000-01-01"), None),
    ("ART2", "Art", T("2022-01-10 08:30"), T("9999-12-31")),
    ("B*X", 'Bio, "applied"', T("2000-01-01"), T("2022-12-16")),
    ("NOTITLE", None, T("2000-01-01"), None),
    ("007", "", T("2000-01-01"), None),
    ("NOSTART", "Never", None, None),
    ("", "Blank code", T("2000-01-01"), None),
]
REQUESTS = [
    (1, "Gazette", "W22/23", "N22/23", T("2023-02-28 12:00")),
    (2, "GAZETTE", "W22/23", "N22/23", T("2023-03-12 02:30")),
    (3, None, "F22/23", None, T("2023-06-01")),
    (4, "Gazette", "XFER", "N22/23", T("2023-06-01")),
    (5, "Gazette", "w22/23", "N22/23", T("2023-06-01")),
    (6, "Gazette", None, None, None),
    (7, "Gazette", "W22/23", "none", None),
    (8, "Gazette", "N22/23", "N22/23", T("2023-06-01")),
    (9, "Gazette", "F21/22", None, T("1901-01-01")),
]

# Timestamps at and around term boundaries, census times and the daylight saving time gap.
TIMES = [
    T(text)
    for text in (
        "2021-08-01",
        "2021-09-13",
        "2022-01-10 08:30",
        "2022-01-24 08:30",
        "2022-01-24 08:30:00.000001",
        "2022-03-13 01:45",
        "2022-03-13 02:15",
        "2022-03-13 03:00",
        "2022-08-20",
        "2022-12-16",
        "2023-01-01",
        "2023-01-08 23:30",
        "2023-01-09",
        "2023-01-09 00:30:00.000001",
        "2023-01-23",
        "2023-02-28 12:00",
        "2023-04-28",
        "2023-04-28 09:00",
    )
] + [None]
BIRTH_DATES = [
    T(text)
    for text in (
        "1900-01-01",
        "1900-01-01",
        "1990-05-05 10:00",
        "1998-03-01",
        "2004-02-29",
        "2005-02-28 23:59",
        "2005-03-01",
        "2008-02-29",
        "2040-07-01",
    )
] + [None]
NAMES = [
    "Ana",
    " ana ",
    "Anna",
    "Hanna",
    "Émil",
    "Émil",
    "𠀙𠄀",
    "ﾑｴ",
    "Null",
    "",
    None,
]
TEXTS = ["1 Elm St", "1  elm\tst ", 'a, "b"\\', "up\r\nstairs\n", "#2", " ", "", None]


def _generate_person_attributes(choice) -> tuple:
    return (
        choice(NAMES),
        choice(NAMES),
        choice([None, None, "Nick"]),
        choice([None, None, None, "", "Chosen"]),
        choice([None, "Jr"]),
        choice(BIRTH_DATES),
        choice(["1", "1", "2", "3", "", None]),
        choice([None] * 6 + ["N", "n ", " N", "Y", ""]),
        choice([None] * 8 + ["DU", "l", "X"]),
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all source tables. Keys are unique except for exact duplicate rows."""
    rng = random.Random(seed)
    choice = rng.choice
    ids = [f"{number:07d}" for number in range(90)]
    skewed_ids = [*ids, "9999999", ""] + [BUSY_PERSON] * 45

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 30
        return rng.sample(rows, len(rows))

    def sample_positions() -> list[int]:
        return choice(
            [[1], [1], [1], [1, 2], [1, 2, 3], [1, 4], [2, 3], [-1, 0, 1], []]
        )

    hot_key_person = (
        BUSY_PERSON,
        "Walk-In",
        "Registrant",
        None,
        None,
        None,
        BIRTH_DATES[0],
        "1",
        None,
        None,
    )
    term_codes = (
        [term[0] for term in TERMS] + ["W22/23", "N22/23"] * 3 + ["w22/23", None]
    )
    enrolments = [(BUSY_ENROLMENT, BUSY_PERSON, "N22/23", "N", T("2023-01-09"))] + [
        (
            str(n),
            choice([*skewed_ids, None]),
            choice(term_codes),
            choice([*"CCCNNc", None]),
            choice(TIMES),
        )
        for n in range(700)
    ]
    statuses = [*"NNNAAADWa", "", None]
    status_rows = [(BUSY_ENROLMENT, 1, "A", T("2023-02-28"))]
    status_rows += [
        (BUSY_ENROLMENT, n * 700, choice(statuses), choice(TIMES))
        for n in range(1, 300)
    ]
    status_rows += [
        (str(n), pos, choice(statuses), choice(TIMES))
        for n in range(720)
        for pos in sample_positions()
    ]
    program_codes = [program[0] for program in CATALOG] + ["art"]
    keys = {
        choice(skewed_ids) + choice("***-_") + choice(program_codes) for _ in range(300)
    } | {"*", "00001"}
    keys = sorted(
        keys | {BUSY_PERSON + sep + code for sep in "*-_+/: " for code in program_codes}
    )
    program_dates = [
        (key, pos, choice(TIMES), choice([*TIMES, None, None, None, T("9999-12-31")]))
        for key in [*keys, "0000001*GONE"]
        for pos in sample_positions()
    ]
    phone_numbers = [
        "555-010-0001",
        "(555) 010-0001",
        "000-000-0000",
        "123",
        "",
        " ",
        None,
    ]
    phone_numbers += [f"555-010-1{n:03d}" for n in range(60)]
    phone_types = ["HOME", "CELL", "CELL", "BUS", "FAX", "fax", "PAR", "", None]
    phones = [
        (BUSY_PERSON, n * 900, choice(phone_types), choice(phone_numbers))
        for n in range(80)
    ] + [
        (id_, pos, choice(phone_types), choice(phone_numbers))
        for id_ in [*ids[1:], "X"]
        for pos in sample_positions()
    ]
    addresses = [
        (BUSY_PERSON, "1", "1 Hall Loop", None, "Town", "QA", "01234", "US")
    ] + [
        (
            choice(skewed_ids),
            choice(["1", "2", "3", "", None]),
            choice(TEXTS),
            choice(TEXTS),
            choice(["Town", "TOWN", " ", None]),
            choice(["QA", None]),
            choice(["01234", "01234-5678", "Q1 2X", None]),
            choice([None, "US", "USA", "us", "NA", "QC", "ZZ"]),
        )
        for _ in range(320)
    ]
    changes = []
    for change_id in rng.sample(range(1000), 200):
        op = choice("UUUUIDD")
        changed_at = T("2023-03-11") + timedelta(minutes=30 * choice(range(90)))
        delay = choice(
            [timedelta(0), timedelta(days=1), timedelta(1, 0, 1), timedelta(days=40)]
        )
        change = (change_id, choice(skewed_ids), op, changed_at, changed_at + delay)
        if op == "D":
            changes.append((*change, choice([None, choice(ids), choice(ids[:9])])))
        else:
            changes.append((*change, None, *_generate_person_attributes(choice)))
    return {
        "terms": TERMS,
        "countries": [
            ("US", "Home"),
            ("USA", "Home"),
            ("NA", "Yénu, Isle of"),
            ("QC", None),
        ],
        "acad_programs": CATALOG,
        "directory_requests": REQUESTS,
        "person": [hot_key_person]
        + [(id_, *_generate_person_attributes(choice)) for id_ in [*ids[1:], ""]],
        "person_addresses_view": with_duplicates(addresses),
        "perphone": with_duplicates(phones),
        "person_changes": with_duplicates(changes),
        "student_acad_cred": with_duplicates(enrolments),
        "stc_statuses": with_duplicates(status_rows),
        "student_programs": [(key,) for key in keys],
        "stpr_dates": with_duplicates(program_dates),
    }

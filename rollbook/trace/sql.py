"""DuckDB SQL equivalents of the trace views."""

from rollbook.plans.sql import (
    ADULT,
    DIRECTORY,
    DIRECTORY_OPT_OUT,
    ENROLMENTS,
    NAME_COLUMNS,
    NOW,
    OPTED_OUT,
    PHONES,
    PRIVACY_HOLD,
    PROGRAM_RANKING,
    RANKED_PROGRAMS,
    build_age_expr,
)
from rollbook.sources.schemas import DIRECTORY_TABLES

_ENROLMENTS = """
SELECT student_acad_cred_id, stc_person_id AS person_id, stc_term AS term,
    stc_acad_level AS level, stc_start_date AS course_start
FROM student_acad_cred"""
_TERM_START = "(SELECT term_start_date FROM terms WHERE terms_id = 'W22/23')"
_STARTS_IN_TERM = """EXISTS (
    FROM terms
    WHERE terms_id = 'W22/23' AND stc_start_date BETWEEN term_start_date AND term_end_date)"""

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in DIRECTORY_TABLES
)
COMPLETE_ENROLMENTS = f"{_ENROLMENTS} WHERE person_id IS NOT NULL AND term IS NOT NULL"
COUNTED_LEVEL_ENROLMENTS = f"{_ENROLMENTS} WHERE level IN ('C', 'N')"
CURRENTLY_ACTIVE_ENROLMENTS = f"""{_ENROLMENTS}
WHERE student_acad_cred_id IN (
    SELECT student_acad_cred_id FROM stc_statuses WHERE pos = 1 AND stc_status IN ('N', 'A'))"""
ENROLMENTS_WITH_TERM_DATES = f"""
SELECT term, e.* EXCLUDE (term), term_start_date AS term_start, term_end_date AS term_end
FROM ({_ENROLMENTS}) e JOIN terms ON terms_id = term"""
NAMED_TERM_ENROLMENTS = f"""
SELECT *, term = 'W22/23' AS is_main_term FROM ({_ENROLMENTS}) WHERE term IN ('W22/23', 'N22/23')"""
COURSES_STARTING_IN_TERM = f"{_ENROLMENTS} WHERE {_STARTS_IN_TERM}"
ENROLMENTS_UNDER_REQUEST = f"""{_ENROLMENTS}
WHERE term = 'W22/23' OR (term = 'N22/23' AND {_STARTS_IN_TERM})"""
COURSE_START_OFFSETS = f"""
SELECT student_acad_cred_id, (stc_start_date::DATE - {_TERM_START}::DATE)::INT AS days_into_term
FROM student_acad_cred WHERE stc_term = 'W22/23'"""
EVER_ACTIVE_PEOPLE = f"WITH {ENROLMENTS} SELECT DISTINCT person_id FROM active"
COHORT_NAMES = f"""
WITH {DIRECTORY} SELECT person_id, {NAME_COLUMNS} FROM members JOIN person ON id = person_id"""

PRINTED_NAMES = f"SELECT id AS person_id, {NAME_COLUMNS} FROM person"
FIRST_NAME_SOURCES = """
SELECT id AS person_id, coalesce(person_chosen_first_name, nickname, p.first_name) AS first_name,
    CASE WHEN person_chosen_first_name IS NOT NULL THEN 'person_chosen_first_name'
        WHEN nickname IS NOT NULL THEN 'nickname'
        WHEN p.first_name IS NOT NULL THEN 'first_name' END AS taken_from
FROM person p"""
LABELLED_PEOPLE = f"""
SELECT * FROM (
    SELECT {NAME_COLUMNS}, birth_date::DATE, {build_age_expr(NOW)} FROM person WHERE {ADULT} AND NOT {OPTED_OUT}
) AS labelled("Last Name", "First Name", "Suffix", "Birthdate", "Age")"""
WITHOUT_DIRECTORY_OPT_OUT = f"""
SELECT id AS person_id, directory_flag FROM person WHERE NOT {DIRECTORY_OPT_OUT}"""
WITHOUT_PRIVACY_HOLD = (
    f"SELECT id AS person_id, privacy_flag FROM person WHERE NOT {PRIVACY_HOLD}"
)
KNOWN_ADULTS = f"SELECT id AS person_id, birth_date FROM person WHERE {ADULT}"
IMPLAUSIBLE_BIRTHS = f"""
SELECT id AS person_id, birth_date FROM person
WHERE birth_date < TIMESTAMP '1900-01-02' OR birth_date > {NOW}"""
AGES = f"SELECT id AS person_id, {build_age_expr(NOW)} AS age FROM person"
PEOPLE_PER_AGE = f"SELECT age, count(*) AS people FROM ({AGES}) GROUP BY age"
PEOPLE_PER_BIRTHDAY = """
SELECT birth_date::DATE AS birthdate, count(*) AS people FROM person GROUP BY birthdate"""
BIRTH_DATE_KEYS = """
SELECT id AS person_id, strftime(birth_date, '%Y%m%d')::INT AS birth_key FROM person"""
AGE_WORKINGS = (
    f"SELECT *, 20230228 - birth_key AS key_difference FROM ({BIRTH_DATE_KEYS})"
)

_FOREIGN = "LEFT JOIN countries ON countries_id = country AND countries_id NOT IN ('US', 'USA')"

ADDRESS_ROWS = "SELECT * FROM person_addresses_view"
BLANKED_ADDRESS_ROWS = """
SELECT id, address_id, coalesce(COLUMNS(* EXCLUDE (id, address_id)), '')
FROM person_addresses_view"""
ADDRESS_COUNTRY_LABELS = f"""
SELECT id, address_id, country, coalesce(ctry_desc, '') AS label
FROM person_addresses_view {_FOREIGN}"""
ADDRESSES_PER_COUNTRY_KIND = f"""
SELECT CASE WHEN ctry_desc IS NOT NULL THEN 'printed' WHEN country IN ('US', 'USA') THEN 'domestic'
        WHEN country IS NULL THEN 'no_code' ELSE 'no_name' END AS kind,
    count(*) AS row_count
FROM person_addresses_view {_FOREIGN} GROUP BY kind"""
PREFERRED_ADDRESS_MATCHES = """
SELECT p.id AS person_id, preferred_address, country, v.id IS NOT NULL AS found
FROM person p LEFT JOIN person_addresses_view v ON v.id = p.id AND address_id = preferred_address"""
PREFERRED_COUNTRIES = f"""
SELECT person_id, country, ctry_desc AS country_name
FROM ({PREFERRED_ADDRESS_MATCHES}) {_FOREIGN}"""
ELIGIBLE_PHONES = f"""
WITH {PHONES}
SELECT id AS person_id, p.* EXCLUDE (id)
FROM perphone p SEMI JOIN phones ON phones.person_id = id AND phones.pos = p.pos"""
PHONE_TYPE_PRIORITIES = f"""
WITH {PHONES}
SELECT personal_phone_type, priority, count(*) AS row_count
FROM perphone p JOIN phones ON person_id = id AND phones.pos = p.pos GROUP BY ALL"""
PHONE_RANKING = f"""
WITH {PHONES}
SELECT person_id, pos, phone_type AS personal_phone_type, phone AS personal_phone_number,
    row_number() OVER (PARTITION BY person_id ORDER BY priority, pos) AS phone_rank
FROM phones"""
FIRST_AND_SECOND_PHONES = f"""
WITH {PHONES}
SELECT person_id, numbers[1] AS phone, numbers[2] AS next_phone
FROM (SELECT person_id, list(phone ORDER BY priority, pos) AS numbers FROM phones GROUP BY ALL)"""
WINNING_PHONE_ROWS = (
    f"SELECT * EXCLUDE (phone_rank) FROM ({PHONE_RANKING}) WHERE phone_rank = 1"
)
PRINTED_PHONES = f"""
WITH {PHONES}
SELECT id AS person_id, coalesce(phone, '') AS phone
FROM person LEFT JOIN best_phones b ON b.person_id = id"""

_PROGRAMS = f"WITH {RANKED_PROGRAMS}"

PROGRAM_KEY_PARTS = f"{_PROGRAMS} SELECT * FROM program_keys"
KEYS_PER_LENGTH = """
SELECT length(rtrim(student_programs_id, ' '))::INT AS key_length, count(*) AS key_count
FROM student_programs GROUP BY ALL"""
KEYS_PER_PERSON = f"""{_PROGRAMS}
SELECT person_id, count(*) AS key_count FROM program_keys GROUP BY ALL"""
KEYS_PER_PROGRAM = f"""{_PROGRAMS}
SELECT program_code, count(*) AS key_count FROM program_keys GROUP BY ALL"""
CURRENT_PROGRAM_DATES = f"{_PROGRAMS} SELECT * FROM dated"
CLOSED_PROGRAM_PERIODS = f"""{_PROGRAMS}
SELECT student_programs_id, start_date, coalesce(end_date, {NOW}) AS held_until FROM dated"""
PROGRAM_DURATIONS = f"""
SELECT student_programs_id, (held_until::DATE - start_date::DATE)::INT AS days_held
FROM ({CLOSED_PROGRAM_PERIODS})"""
PROGRAMS_WITH_CATALOG_PERIODS = f"""{_PROGRAMS}
SELECT student_programs_id, start_date, catalog_start, catalog_end FROM valid"""
PROGRAMS_HELD_IN_TERM = f"""{_PROGRAMS}
SELECT student_programs_id, start_date, end_date FROM measured
WHERE start_date <= term_end_date AND held_until >= term_start_date"""
PROGRAM_START_GAPS = f"""{_PROGRAMS}
SELECT student_programs_id, abs(start_date::DATE - term_start_date::DATE)::INT AS gap_days
FROM measured"""
PROGRAM_DISTANCES = (
    f"{_PROGRAMS} SELECT student_programs_id, distance_days FROM measured"
)
UNPRINTED_PROGRAMS = f"{PROGRAM_RANKING} WHERE program_rank > 1"
FIRST_AND_SECOND_PROGRAMS = f"""{_PROGRAMS}
SELECT person_id, best.program_code, best.distance_days,
    runner_up.program_code AS next_program_code, runner_up.distance_days AS next_distance_days
FROM (FROM ranked WHERE program_rank = 1) best
LEFT JOIN (FROM ranked WHERE program_rank = 2) runner_up USING (person_id)"""
PRINTED_PROGRAMS = f"""{_PROGRAMS}
SELECT id AS person_id, program_code, program_title
FROM person LEFT JOIN (FROM ranked WHERE program_rank = 1) best ON best.person_id = id"""
COHORT_PROGRAMS = (
    f"WITH {DIRECTORY} SELECT person_id, program_code, program_title FROM placed"
)
RELEASE_ORDER = f"""
WITH {DIRECTORY} SELECT catalog_title, last_name, first_name, person_id FROM listed"""

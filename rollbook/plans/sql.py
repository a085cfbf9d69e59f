"""Reference DuckDB SQL for the directory queries with the default request.

The statements favour clarity over speed, and the tests use them as the expected results. The other
packages' `sql` modules build on the fragments defined here.
"""

NOW = "TIMESTAMP '2023-02-28 12:00:00'"

DIRECTORY_OPT_OUT = "coalesce(upper(rtrim(directory_flag, ' ')) = 'N', false)"
PRIVACY_HOLD = "coalesce(upper(rtrim(privacy_flag, ' ')) IN ('DU', 'L'), false)"
OPTED_OUT = f"({DIRECTORY_OPT_OUT} OR {PRIVACY_HOLD})"
ADULT = "coalesce(birth_date::DATE <= DATE '2005-02-28', false)"
MINOR = "coalesce(birth_date::DATE > DATE '2005-02-28', false)"

NAME_COLUMNS = """last_name, coalesce(person_chosen_first_name, nickname, first_name) AS first_name,
    coalesce(suffix, '') AS suffix"""
RELEASED_COLUMNS = """last_name, first_name, suffix, birthdate, age, address_line1, address_line2, city,
    state, zip, country, phone, program_code, program_title"""


def build_age_expr(as_of: str) -> str:
    """Build the SQL expression for age in completed years from `birth_date` to `as_of`."""
    return f"((strftime({as_of}, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000)"


ENROLMENTS = """
countable AS (
    SELECT DISTINCT student_acad_cred_id, stc_person_id AS person_id, stc_term AS term,
        stc_acad_level AS level, stc_start_date AS course_start
    FROM student_acad_cred SEMI JOIN terms ON terms_id = stc_term
    WHERE stc_person_id IS NOT NULL AND stc_acad_level IN ('C', 'N')
),
active AS (
    FROM countable
    SEMI JOIN (FROM stc_statuses WHERE pos = 1 AND stc_status IN ('N', 'A'))
    USING (student_acad_cred_id)
),
attendance AS (SELECT DISTINCT term, person_id FROM active)"""

PHONES = """
phones AS (
    SELECT DISTINCT id AS person_id, pos, personal_phone_type AS phone_type,
        personal_phone_number AS phone,
        coalesce(list_position(['HOME', 'CELL'], personal_phone_type), 0) AS priority
    FROM perphone
    WHERE personal_phone_number IS NOT NULL AND personal_phone_type NOT IN ('FAX', 'BUS')
),
best_phones AS (
    SELECT DISTINCT ON (person_id) * FROM phones ORDER BY person_id, priority, pos
)"""

PROGRAMS = f"""
program_keys AS (
    SELECT student_programs_id, student_programs_id[1:7] AS person_id,
        student_programs_id[9:] AS program_code
    FROM student_programs
),
dated AS (
    SELECT DISTINCT program_keys.*, stpr_start_date AS start_date, stpr_end_date AS end_date
    FROM program_keys JOIN stpr_dates USING (student_programs_id)
    WHERE pos = 1 AND length(student_programs_id) > 1
),
catalogued AS (
    SELECT dated.*, acpg_title AS program_title, acpg_start_date AS catalog_start,
        acpg_end_date AS catalog_end
    FROM dated JOIN acad_programs ON acad_programs_id = program_code
),
valid AS (
    SELECT *, coalesce(end_date, {NOW}) AS held_until FROM catalogued
    WHERE start_date BETWEEN catalog_start AND coalesce(catalog_end, {NOW})
)"""

_DISTANCE = """if(
    start_date <= term_end_date AND coalesce(end_date, as_of) >= term_start_date,
    0, abs(start_date::DATE - term_start_date::DATE))::INT"""

RANKED_PROGRAMS = f"""{PROGRAMS},
measured AS (
    SELECT *, {_DISTANCE} AS distance_days
    FROM (SELECT *, {NOW} AS as_of FROM valid) LEFT JOIN terms ON terms_id = 'W22/23'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY person_id
        ORDER BY distance_days, start_date, program_code, student_programs_id)::INT AS program_rank
    FROM measured
)"""

LATEST_CHANGES = """
latest_changes AS (
    SELECT DISTINCT ON (id) * FROM person_changes ORDER BY id, changed_at DESC, change_id DESC
)"""


def build_addresses_cte(person: str) -> str:
    """Build the `addresses` CTE with the directory addresses of everyone in the `person` table."""
    return f"""
addresses AS (
    SELECT p.id AS person_id,
        coalesce(address_line1, '') AS address_line1, coalesce(address_line2, '') AS address_line2,
        coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip,
        coalesce(ctry_desc, '') AS country
    FROM {person} p
    LEFT JOIN person_addresses_view v ON v.id = p.id AND address_id = preferred_address
    LEFT JOIN (FROM countries WHERE countries_id NOT IN ('US', 'USA')) ON countries_id = v.country
)"""


def build_request_query(
    term: str, nc_term: str | None, as_of: str = NOW, request_id: int = 1
) -> str:
    """Build a query that returns a single request row."""
    nc_term_literal = "NULL::VARCHAR" if nc_term is None else f"'{nc_term}'"
    return f"""SELECT {request_id} AS request_id, '{term}' AS term, {nc_term_literal} AS nc_term,
        {as_of} AS as_of"""


def build_directory_ctes(requests_query: str, person: str = "person") -> str:
    """Build the CTEs that derive `members`, `listed` and `printed` from `requests_query`."""
    return f"""{ENROLMENTS}, {build_addresses_cte(person)}, {PHONES}, {PROGRAMS},
members AS (
    SELECT DISTINCT request_id, person_id, as_of, term_start_date, term_end_date
    FROM ({requests_query}) r
    JOIN terms ON terms_id = r.term
    JOIN active ON active.term IN (r.term, r.nc_term)
    WHERE as_of IS NOT NULL
        AND (active.term = r.term OR course_start BETWEEN term_start_date AND term_end_date)
),
chosen AS (
    SELECT DISTINCT ON (request_id, person_id) request_id, person_id, program_code, program_title
    FROM members JOIN catalogued USING (person_id)
    WHERE start_date BETWEEN catalog_start AND coalesce(catalog_end, as_of)
    ORDER BY request_id, person_id, {_DISTANCE}, start_date, program_code
),
placed AS (
    SELECT members.*, coalesce(program_code, '') AS program_code,
        coalesce(chosen.program_title, '') AS program_title, chosen.program_title AS catalog_title
    FROM members LEFT JOIN chosen USING (request_id, person_id)
),
listed AS (
    SELECT placed.*, {NAME_COLUMNS}, birth_date::DATE AS birthdate, {build_age_expr("as_of")} AS age
    FROM placed JOIN {person} ON id = person_id
    WHERE NOT {OPTED_OUT} AND {build_age_expr("as_of")} >= 18
),
printed AS (
    SELECT listed.*, addresses.* EXCLUDE (person_id), coalesce(phone, '') AS phone
    FROM listed JOIN addresses USING (person_id) LEFT JOIN best_phones USING (person_id)
)"""


DEFAULT_REQUEST = build_request_query("W22/23", "N22/23")
ALL_TERM_REQUESTS = f"""
SELECT terms_id AS request_id, terms_id AS term, NULL::VARCHAR AS nc_term, {NOW} AS as_of
FROM terms"""

DIRECTORY = build_directory_ctes(DEFAULT_REQUEST)
LOGGED_DIRECTORIES = build_directory_ctes("FROM directory_requests")

DIRECTORY_EXTRACT = f"WITH {DIRECTORY} SELECT {RELEASED_COLUMNS} FROM printed"

DIRECTORY_EXTRACT_MAIN_TERM_ONLY = f"WITH {build_directory_ctes(build_request_query('W22/23', None))} SELECT {RELEASED_COLUMNS} FROM printed"

TERM_BOUNDS = """
SELECT request_id, term_start_date AS term_start, term_end_date AS term_end,
    CASE WHEN term IS NULL THEN 'no_term' WHEN terms_id IS NULL THEN 'unknown_term'
        WHEN as_of IS NULL THEN 'no_as_of' ELSE 'ok' END AS verdict,
    CASE WHEN nc_term IS NOT NULL THEN nc_term IN (SELECT terms_id FROM terms) END AS nc_term_listed
FROM directory_requests LEFT JOIN terms ON terms_id = term"""

CURRENT_ENTRY = """
SELECT DISTINCT student_acad_cred_id, stc_person_id AS person_id, stc_term AS term,
    stc_acad_level AS level, stc_status AS status
FROM student_acad_cred JOIN stc_statuses USING (student_acad_cred_id)
WHERE pos = 1"""

ACTIVE_COHORT = f"WITH {DIRECTORY} SELECT person_id FROM members"

DISPLAY_NAME_AND_AGE = f"""
SELECT id AS person_id, {NAME_COLUMNS}, birth_date::DATE AS birthdate, {build_age_expr(NOW)} AS age FROM person"""

RELEASABLE = f"""
SELECT id AS person_id, {build_age_expr(NOW)} AS age FROM person WHERE {ADULT} AND NOT {OPTED_OUT}"""

PREFERRED_ADDRESS = f"WITH {build_addresses_cte('person')} SELECT * FROM addresses"

BEST_PHONE = f"WITH {PHONES} SELECT person_id, phone, phone_type FROM best_phones"

VALID_PROGRAMS = f"""
WITH {PROGRAMS}
SELECT student_programs_id, person_id, program_code, program_title, start_date, end_date
FROM valid"""

PROGRAM_RANKING = f"""
WITH {RANKED_PROGRAMS}
SELECT student_programs_id, person_id, program_code, distance_days, program_rank FROM ranked"""

BEST_PROGRAM = f"""
WITH {RANKED_PROGRAMS}
SELECT person_id, program_code, program_title FROM ranked WHERE program_rank = 1"""

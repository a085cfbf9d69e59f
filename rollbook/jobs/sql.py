"""DuckDB SQL equivalents of the jobs that persist their results."""

from rollbook.plans.sql import (
    ADULT,
    DEFAULT_REQUEST,
    DIRECTORY,
    ENROLMENTS,
    ALL_TERM_REQUESTS,
    LATEST_CHANGES,
    LOGGED_DIRECTORIES,
    OPTED_OUT,
    PHONES,
    PROGRAMS,
    RELEASED_COLUMNS,
    build_directory_ctes,
)

NUMBERED_DIRECTORY = f"""
WITH {DIRECTORY}
SELECT row_number() OVER (
        ORDER BY catalog_title NULLS FIRST, last_name NULLS FIRST, first_name NULLS FIRST,
            person_id, address_line1, address_line2, city, state, zip, country) AS row_no,
    {RELEASED_COLUMNS}
FROM printed"""

DIRECTORY_REQUEST_BATCH = (
    f"WITH {LOGGED_DIRECTORIES} SELECT request_id, {RELEASED_COLUMNS} FROM printed"
)

DIRECTORY_TERM_BACKFILL = f"""
WITH {build_directory_ctes(ALL_TERM_REQUESTS)}
SELECT request_id AS term, person_id, {RELEASED_COLUMNS} FROM printed"""

_MERGED_PERSON = f"""{LATEST_CHANGES},
merged AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM person ANTI JOIN latest_changes USING (id)
    UNION ALL
    SELECT id, last_name, first_name, nickname, person_chosen_first_name, suffix, birth_date,
        preferred_address, directory_flag, privacy_flag, change_id
    FROM latest_changes WHERE op <> 'D'
)"""

PERSON_MERGE = f"WITH {_MERGED_PERSON} SELECT * FROM merged"

DIRECTORY_REFRESH = f"""
WITH {_MERGED_PERSON}, {build_directory_ctes(DEFAULT_REQUEST, person="merged")}
SELECT person_id, {RELEASED_COLUMNS} FROM printed"""

ENROLMENT_LOAD = """
SELECT DISTINCT *,
    CASE WHEN stc_person_id IS NULL THEN 'no_person'
        WHEN stc_term IS NULL THEN 'no_term'
        WHEN stc_term NOT IN (SELECT terms_id FROM terms) THEN 'unknown_term'
        WHEN stc_person_id NOT IN (SELECT id FROM person) THEN 'unknown_person'
        ELSE 'loaded' END AS verdict
FROM student_acad_cred"""

_IS_PURGED = {
    "person": "id IN (FROM gone)",
    "person_addresses_view": "id IN (FROM gone)",
    "perphone": "id IN (FROM gone)",
    "student_acad_cred": "stc_person_id IN (FROM gone)",
    "stc_statuses": """student_acad_cred_id IN (
        SELECT student_acad_cred_id FROM student_acad_cred WHERE stc_person_id IN (FROM gone))""",
    "student_programs": "student_programs_id[1:7] IN (FROM gone)",
    "stpr_dates": "student_programs_id[1:7] IN (FROM gone)",
}

DELETED_PERSON_PURGE = f"""
WITH {LATEST_CHANGES},
gone AS (SELECT id FROM latest_changes WHERE op = 'D' AND merged_into IS NULL)
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before,
        count(*) FILTER (purged) AS rows_removed, count(*) FILTER (purged IS NOT TRUE) AS rows_after
    FROM (SELECT {is_purged} AS purged FROM {table})"""
    for table, is_purged in _IS_PURGED.items()
)

STUDENT_RECORD_NESTED = f"""
WITH {ENROLMENTS}, {PHONES}, {PROGRAMS}
SELECT id AS person_id,
    coalesce((
        SELECT list({{'type': phone_type, 'number': phone}} ORDER BY priority, pos)
        FROM phones WHERE phones.person_id = id), []) AS phones,
    coalesce((
        SELECT list({{'code': program_code, 'title': program_title}}
            ORDER BY start_date, program_code)
        FROM valid WHERE valid.person_id = id), []) AS programs,
    coalesce((
        SELECT list(term ORDER BY term_start_date NULLS FIRST, term)
        FROM attendance JOIN terms ON terms_id = term WHERE attendance.person_id = id), [])
        AS active_terms
FROM person WHERE {ADULT} AND NOT {OPTED_OUT}"""

"""DuckDB reference queries for each streaming job's output once all input is processed."""

from rollbook.plans.sql import (
    DIRECTORY_OPT_OUT,
    ENROLMENTS,
    LATEST_CHANGES,
    LOGGED_DIRECTORIES,
    MINOR,
    OPTED_OUT,
    PRIVACY_HOLD,
)

COHORT_ENROLMENT_COUNTS = f"""
WITH {ENROLMENTS}
SELECT person_id, count(*) AS enrolments
FROM active JOIN terms ON terms_id = 'W22/23'
WHERE term = 'W22/23'
    OR (term = 'N22/23' AND course_start BETWEEN term_start_date AND term_end_date)
GROUP BY person_id"""

LATEST_STATUS = """
SELECT *, coalesce(stc_status IN ('N', 'A'), false) AS is_active
FROM stc_statuses
QUALIFY row_number() OVER (
    PARTITION BY student_acad_cred_id ORDER BY stc_status_date DESC NULLS LAST, pos) = 1"""

_DATED_ENTRIES = """
entries AS (
    SELECT DISTINCT * FROM stc_statuses JOIN student_acad_cred USING (student_acad_cred_id)
    WHERE stc_status_date IS NOT NULL
)"""

DAILY_STATUS_COUNTS = f"""
WITH {_DATED_ENTRIES}
SELECT stc_term AS term, stc_status_date::DATE AS day,
    count(*) FILTER (stc_status IN ('N', 'A')) AS active_entries,
    count(*) - active_entries AS other_entries
FROM entries WHERE stc_term IS NOT NULL GROUP BY term, day"""

REGISTRATION_SESSIONS = f"""
WITH {_DATED_ENTRIES},
starts AS (
    SELECT stc_person_id, stc_status_date AS session_start FROM entries
    QUALIFY coalesce(
        stc_status_date - INTERVAL 30 MINUTE
            > lag(stc_status_date) OVER (PARTITION BY stc_person_id ORDER BY stc_status_date),
        true)
)
SELECT e.stc_person_id AS person_id, session_start, max(stc_status_date) AS session_end,
    count(*) AS entries, count(DISTINCT student_acad_cred_id) AS enrolments
FROM entries e
ASOF JOIN starts s ON s.stc_person_id = e.stc_person_id AND e.stc_status_date >= s.session_start
GROUP BY ALL"""

SUPPRESSION_LIST = f"""
WITH {LATEST_CHANGES},
states AS (
    FROM latest_changes UNION ALL BY NAME FROM person ANTI JOIN latest_changes USING (id)
)
SELECT id AS person_id,
    CASE WHEN op = 'D' THEN 'deleted' WHEN {DIRECTORY_OPT_OUT} THEN 'directory_flag'
        WHEN {PRIVACY_HOLD} THEN 'privacy_flag' WHEN birth_date IS NULL THEN 'no_birth_date'
        WHEN {MINOR} THEN 'minor' END AS reason,
    change_id
FROM states WHERE reason IS NOT NULL"""

WEEKLY_CHANGE_LAG = f"""
WITH judged AS (
    SELECT changed_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS week_start,
        received_at > changed_at + INTERVAL 24 HOUR AS late, op <> 'D' AND {OPTED_OUT} AS opts_out
    FROM (SELECT DISTINCT * FROM person_changes)
)
SELECT week_start, count(*) AS changes, count(*) FILTER (late) AS late_changes,
    count(*) FILTER (late AND opts_out) AS late_opt_outs
FROM judged GROUP BY week_start"""

REQUEST_REGISTER = f"""
WITH {LOGGED_DIRECTORIES}
SELECT request_id,
    if(terms_id IS NULL OR r.as_of IS NULL, 'rejected', 'answered') AS outcome,
    count(person_id) AS row_count, count(DISTINCT person_id) AS people,
    count(*) FILTER (phone <> '') AS with_phone,
    count(*) FILTER (program_code <> '') AS with_program
FROM (SELECT DISTINCT * FROM directory_requests) r
LEFT JOIN terms ON terms_id = term LEFT JOIN printed USING (request_id)
GROUP BY request_id, outcome"""

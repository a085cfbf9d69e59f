"""DuckDB SQL reference queries for the exact analytics."""

from rollbook.plans.sql import (
    DEFAULT_REQUEST,
    DIRECTORY,
    ENROLMENTS,
    PROGRAMS,
    build_age_expr,
    build_directory_ctes,
    build_request_query,
)

TERM_HEADCOUNT = f"""
WITH {ENROLMENTS}
SELECT ['term_level', 'term', 'level', 'total'][grouping(a.term, a.level) + 1] AS grain,
    coalesce(a.term, '') AS term, coalesce(a.level, '') AS level,
    count(*) AS enrolments, count(DISTINCT person_id) AS people
FROM active a GROUP BY CUBE (a.term, a.level)"""

NONCREDIT_TERM_ATTRIBUTION = f"""
WITH {ENROLMENTS},
main_terms AS (FROM terms WHERE terms_id NOT LIKE 'N%'),
persons AS (
    SELECT terms_id, bool_or(term = terms_id) AS main, bool_or(term <> terms_id) AS noncredit
    FROM main_terms JOIN active ON term = terms_id
        OR (term = 'N' || terms_id[2:] AND course_start BETWEEN term_start_date AND term_end_date)
    GROUP BY terms_id, person_id
)
SELECT terms_id AS term, count(*) FILTER (NOT noncredit) AS main_only,
    count(*) FILTER (NOT main) AS noncredit_only, count(*) FILTER (main AND noncredit) AS in_both,
    count(main) AS cohort
FROM main_terms LEFT JOIN persons USING (terms_id) GROUP BY terms_id"""

TERM_AGE_PROFILE = f"""
WITH {ENROLMENTS},
ages AS (
    SELECT term, {build_age_expr("term_start_date")} AS age
    FROM attendance JOIN terms ON terms_id = term LEFT JOIN person ON id = person_id
    WHERE term_start_date IS NOT NULL
)
SELECT term, count(*) AS people, count(*) - count(age) AS unknown_age,
    count(*) FILTER (age < 18) AS minors, avg(age) AS mean_age, median(age)::DOUBLE AS median_age
FROM ages GROUP BY term"""

_REGULAR_ATTENDANCE = f"""{ENROLMENTS},
regular AS (
    SELECT terms_id AS term, row_number() OVER (ORDER BY term_start_date, terms_id) AS term_no
    FROM terms WHERE term_start_date IS NOT NULL AND terms_id[1] IN ('F', 'W')
),
attended AS (FROM attendance JOIN regular USING (term))"""

COHORT_RETENTION = f"""
WITH {_REGULAR_ATTENDANCE},
entered AS (SELECT person_id, arg_min(term, term_no) AS entry_term FROM attended GROUP BY ALL),
classes AS (SELECT entry_term, count(*) AS entrants FROM entered GROUP BY ALL)
SELECT entry_term, term, entrants, count(*) AS retained, count(*) / entrants AS retention
FROM attended JOIN entered USING (person_id) JOIN classes USING (entry_term)
GROUP BY entry_term, term, entrants"""

ENROLMENT_SPELLS = f"""
WITH {_REGULAR_ATTENDANCE},
spells AS (
    SELECT person_id, arg_min(term, term_no) AS first_term, arg_max(term, term_no) AS last_term,
        min(term_no) AS first_no, max(term_no) AS last_no
    FROM (SELECT *, term_no - rank() OVER (PARTITION BY person_id ORDER BY term_no) AS spell
        FROM attended)
    GROUP BY person_id, spell
)
SELECT person_id, first_term, last_term, (last_no - first_no + 1)::INT AS term_count,
    (first_no - 1 - lag(last_no) OVER (PARTITION BY person_id ORDER BY first_no))::INT
        AS terms_missed
FROM spells"""

CENSUS_COHORT = f"""
WITH {ENROLMENTS},
dated_terms AS (SELECT terms_id AS term, term_start_date + INTERVAL 14 DAY AS census
    FROM terms WHERE term_start_date IS NOT NULL),
at_census AS (
    SELECT DISTINCT ON (student_acad_cred_id) term, person_id, stc_status
    FROM countable JOIN dated_terms USING (term) JOIN stc_statuses USING (student_acad_cred_id)
    WHERE stc_status_date <= census
    ORDER BY student_acad_cred_id, stc_status_date DESC, pos
)
SELECT term, person_id, bool_or(past) AS active_at_census, bool_or(NOT past) AS active_now
FROM (
    SELECT term, person_id, true AS past FROM at_census WHERE stc_status IN ('N', 'A')
    UNION ALL SELECT term, person_id, false FROM attendance JOIN dated_terms USING (term)
)
GROUP BY term, person_id"""

DAILY_TERM_HEADCOUNT = f"""
WITH {ENROLMENTS},
day_ends AS (
    SELECT student_acad_cred_id, term, person_id, stc_status_date::DATE AS day,
        first(coalesce(stc_status IN ('N', 'A'), false) ORDER BY stc_status_date DESC, pos)::INT
            AS is_on
    FROM countable JOIN stc_statuses USING (student_acad_cred_id)
    WHERE stc_status_date IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, is_on - lag(is_on, 1, 0) OVER (PARTITION BY student_acad_cred_id ORDER BY day) AS step
    FROM day_ends
),
person_days AS (
    SELECT DISTINCT term, person_id, day,
        sum(step) OVER (PARTITION BY term, person_id ORDER BY day) > 0 AS counted
    FROM steps
),
turns AS (
    FROM person_days
    QUALIFY counted <> lag(counted, 1, false) OVER (PARTITION BY term, person_id ORDER BY day)
)
SELECT *, (sum(gained - lost) OVER (PARTITION BY term ORDER BY day))::BIGINT AS headcount
FROM (
    SELECT term, day, count(*) FILTER (counted) AS gained, count(*) FILTER (NOT counted) AS lost
    FROM turns GROUP BY ALL
)"""

STATUS_TRANSITIONS = """
WITH moves AS (
    SELECT student_acad_cred_id, lag(stc_status) OVER oldest_first AS from_status,
        stc_status AS to_status,
        stc_status_date::DATE - lag(stc_status_date::DATE) OVER oldest_first AS days
    FROM (SELECT DISTINCT * FROM stc_statuses)
    WINDOW oldest_first AS (PARTITION BY student_acad_cred_id ORDER BY pos DESC)
)
SELECT from_status, to_status, count(*) AS transitions,
    count(DISTINCT student_acad_cred_id) AS enrolments, avg(days) AS mean_days
FROM moves WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY ALL"""

PROGRAM_TERM_POPULATION = f"""
WITH {ENROLMENTS}, {PROGRAMS}
SELECT terms_id AS term, program_code, count(DISTINCT v.person_id) AS declared,
    count(DISTINCT a.person_id) AS enrolled
FROM valid v
JOIN terms ON start_date <= term_end_date AND held_until >= term_start_date
LEFT JOIN attendance a ON a.term = terms_id AND a.person_id = v.person_id
GROUP BY terms_id, program_code"""

PROGRAM_SWITCHES = f"""
WITH {PROGRAMS},
neighbours AS (
    SELECT program_code AS from_program, start_date, lead(program_code) OVER held AS to_program,
        lead(start_date) OVER held AS next_start
    FROM valid WINDOW held AS (PARTITION BY person_id ORDER BY start_date, program_code)
)
SELECT from_program, to_program, count(*) AS switches,
    median(next_start::DATE - start_date::DATE)::DOUBLE AS median_days
FROM neighbours WHERE from_program <> to_program AND next_start > start_date GROUP BY ALL"""

CONCURRENT_PROGRAMS = f"""
WITH {PROGRAMS}
SELECT person_id, a.student_programs_id AS key_a, b.student_programs_id AS key_b,
    greatest(a.start_date, b.start_date) AS overlap_start,
    least(a.held_until, b.held_until) AS overlap_end
FROM valid a JOIN valid b USING (person_id)
WHERE key_a < key_b AND overlap_start <= overlap_end"""

_AUTUMN_REQUEST = build_request_query(
    "F22/23", "N22/23", "TIMESTAMP '2022-10-03 09:30:00'", request_id=0
)

RELEASE_DIFF = f"""
WITH {build_directory_ctes(f"{_AUTUMN_REQUEST} UNION ALL {DEFAULT_REQUEST}")}
SELECT person_id,
    CASE WHEN a.request_id IS NULL THEN 'added' WHEN w.request_id IS NULL THEN 'removed'
        WHEN a.program_code <> w.program_code THEN 'program_changed' ELSE 'kept' END AS change_kind,
    a.program_code AS old_program, w.program_code AS new_program
FROM (FROM listed WHERE request_id = 0) a
FULL JOIN (FROM listed WHERE request_id = 1) w USING (person_id)"""

HOUSEHOLD_MAILING_LIST = rf"""
WITH {DIRECTORY},
labels AS (
    SELECT person_id, upper(trim(regexp_replace(
        COLUMNS(['address_line1', 'address_line2', 'city', 'state', 'zip', 'country']),
        '[ \t\r\n]+', ' ', 'g'), ' '))
    FROM printed
)
SELECT address_line1, address_line2, city, state, zip, country,
    count(DISTINCT person_id) AS people, min(person_id) AS addressee_id
FROM labels WHERE address_line1 <> '' GROUP BY ALL"""

DIRECTORY_GEOGRAPHY = f"""
WITH {DIRECTORY}
SELECT CASE grouping(country, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS grain,
    country, state, city, count(DISTINCT person_id) AS people
FROM printed GROUP BY ROLLUP (country, state, city)"""

# The exact lead times that `approx_registration_lead` summarises.
REGISTRATION_LEADS = f"""
WITH {ENROLMENTS},
leads AS (
    SELECT term, max(course_start::DATE - stc_status_date::DATE) AS days
    FROM active JOIN stc_statuses USING (student_acad_cred_id)
    GROUP BY student_acad_cred_id, term
)
SELECT term, list(days ORDER BY days) AS lead_days
FROM leads WHERE days IS NOT NULL GROUP BY term"""

FREQUENT_PHONES = """
SELECT regexp_replace(personal_phone_number, '[^0-9]', '', 'g') AS digits, count(*) AS row_estimate
FROM perphone WHERE digits <> '' GROUP BY digits
QUALIFY count(*) / sum(count(*)) OVER () >= 0.002"""

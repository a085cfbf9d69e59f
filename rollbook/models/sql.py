"""DuckDB SQL queries for the rows that the models score, excluding the predictions."""

from rollbook.analytics.sql import PROGRAM_TERM_POPULATION
from rollbook.plans.sql import ENROLMENTS

DROP_OUTCOMES = f"""
WITH {ENROLMENTS}
SELECT student_acad_cred_id,
    student_acad_cred_id NOT IN (SELECT student_acad_cred_id FROM active) AS dropped
FROM countable JOIN terms ON terms_id = term JOIN stc_statuses USING (student_acad_cred_id)
WHERE term = 'F22/23' AND stc_status_date < term_start_date
QUALIFY stc_status IN ('N', 'A') AND row_number() OVER (
    PARTITION BY student_acad_cred_id ORDER BY stc_status_date DESC, pos) = 1"""

RETURN_OUTCOMES = f"""
WITH {ENROLMENTS}
SELECT person_id, person_id IN (SELECT person_id FROM attendance WHERE term = 'W22/23') AS returned
FROM attendance WHERE term = 'F22/23'"""

WINTER_HEADCOUNTS = f"""
SELECT program_code, coalesce(max(enrolled) FILTER (term = 'W21/22'), 0) AS last_winter,
    coalesce(max(enrolled) FILTER (term = 'W22/23'), 0) AS actual
FROM ({PROGRAM_TERM_POPULATION}) GROUP BY program_code
HAVING max(enrolled) FILTER (term = 'F22/23') > 0"""

ATTENDANCE_FEATURES = f"""
WITH {ENROLMENTS}
SELECT person_id, count(*) AS enrolments, count(DISTINCT term) AS term_count,
    avg((level = 'N')::INT) AS noncredit_share
FROM active GROUP BY person_id"""

"""Reference DuckDB SQL for the privacy queries that have exact results."""

from rollbook.plans.sql import (
    ADULT,
    DIRECTORY,
    DIRECTORY_OPT_OUT,
    ALL_TERM_REQUESTS,
    LATEST_CHANGES,
    LOGGED_DIRECTORIES,
    MINOR,
    NOW,
    OPTED_OUT,
    PRIVACY_HOLD,
    RELEASED_COLUMNS,
    build_age_expr,
    build_directory_ctes,
)

SUPPRESSION_FUNNEL = f"""
WITH {DIRECTORY},
enrolled AS (
    SELECT stc_person_id AS person_id, stc_acad_level
    FROM student_acad_cred SEMI JOIN terms ON terms_id = stc_term
    WHERE stc_term = 'W22/23' OR (stc_term = 'N22/23' AND EXISTS (
        FROM terms
        WHERE terms_id = 'W22/23' AND stc_start_date BETWEEN term_start_date AND term_end_date))
),
known AS (FROM members JOIN person ON id = person_id)
SELECT 1 AS stage_no, 'enrolled' AS stage, count(DISTINCT person_id) AS people FROM enrolled
UNION ALL SELECT 2, 'level', count(DISTINCT person_id) FROM enrolled
    WHERE stc_acad_level IN ('C', 'N')
UNION ALL SELECT 3, 'active', count(*) FROM members
UNION ALL SELECT 4, 'known', count(*) FROM known
UNION ALL SELECT 5, 'directory_flag', count(*) FROM known WHERE NOT {DIRECTORY_OPT_OUT}
UNION ALL SELECT 6, 'privacy_flag', count(*) FROM known WHERE NOT {OPTED_OUT}
UNION ALL SELECT 7, 'adult', count(*) FROM known WHERE NOT {OPTED_OUT} AND {ADULT}"""

WITHHELD_LOG = f"""
WITH {DIRECTORY}
SELECT person_id, id IS NULL AS no_record, {DIRECTORY_OPT_OUT} AS directory_opt_out,
    {PRIVACY_HOLD} AS privacy_hold, id IS NOT NULL AND birth_date IS NULL AS no_birth_date,
    {MINOR} AS minor
FROM members ANTI JOIN listed USING (person_id) LEFT JOIN person ON id = person_id"""

COMING_OF_AGE = f"""
WITH {DIRECTORY}
SELECT person_id,
    (birth_date + INTERVAL 18 YEAR)::DATE + (strftime(birth_date, '%m%d') = '0229')::INT
        AS release_date,
    coalesce(release_date <= term_end_date::DATE, false) AS within_term
FROM members JOIN person ON id = person_id
WHERE {MINOR} AND NOT {OPTED_OUT}"""

DISCLOSURE_LOG = f"""
WITH {LOGGED_DIRECTORIES}
SELECT person_id, count(*) AS requests, count(DISTINCT requester) AS requesters,
    min(listed.as_of) AS first_as_of, max(listed.as_of) AS last_as_of
FROM listed JOIN directory_requests USING (request_id) GROUP BY person_id"""

OPT_OUT_PERIODS = f"""
WITH timeline AS (
    SELECT id, NULL::TIMESTAMP AS changed_at, {OPTED_OUT} AS is_out FROM person
    UNION ALL
    SELECT id, changed_at, arg_max(op <> 'D' AND {OPTED_OUT}, change_id)
    FROM person_changes GROUP BY id, changed_at
),
turns AS (
    FROM timeline
    QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id AS person_id, ((row_number() OVER in_order + 1) // 2)::INT AS period_no,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM turns WINDOW in_order AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
QUALIFY is_out"""

MISSED_OPT_OUTS = f"""
WITH {LOGGED_DIRECTORIES},
in_effect AS (
    SELECT DISTINCT ON (request_id, person_id) request_id, person_id, as_of, person_changes.*
    FROM listed JOIN person_changes ON id = person_id AND changed_at <= as_of
    ORDER BY request_id, person_id, changed_at DESC, change_id DESC
)
SELECT request_id, person_id, change_id, changed_at, received_at > as_of AS received_late
FROM in_effect WHERE op <> 'D' AND {OPTED_OUT}"""

RELEASE_RECALL = f"""
WITH {LOGGED_DIRECTORIES}, {LATEST_CHANGES}
SELECT request_id, requester, person_id, change_id, changed_at
FROM listed JOIN directory_requests USING (request_id) JOIN latest_changes ON id = person_id
WHERE op <> 'D' AND {OPTED_OUT}"""

SHARED_CONTACT_LEAKS = f"""
WITH {DIRECTORY},
protected AS (SELECT id FROM person WHERE {OPTED_OUT}),
numbers AS (
    SELECT person_id AS id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM phones
    WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
),
labelled AS (
    SELECT id, address_id, [
        upper(trim(regexp_replace(coalesce(part, ''), '[ \t\r\n]+', ' ', 'g'), ' '))
        FOR part IN [address_line1, address_line2, city, state, zip, ctry_desc]] AS label
    FROM person_addresses_view
    LEFT JOIN (FROM countries WHERE countries_id NOT IN ('US', 'USA')) ON countries_id = country
)
SELECT person_id, 'address' AS shared, count(DISTINCT theirs.id) AS opted_out_sharers
FROM listed JOIN person p ON p.id = person_id
JOIN labelled own ON own.id = person_id AND own.address_id = preferred_address
JOIN labelled theirs
    ON theirs.address_id = own.address_id OR (theirs.label = own.label AND own.label[1] <> '')
WHERE theirs.id IN (FROM protected) GROUP BY person_id
UNION ALL
SELECT person_id, 'phone', count(DISTINCT id)
FROM printed JOIN numbers ON digits = regexp_replace(phone, '[^0-9]', '', 'g')
WHERE id IN (FROM protected) GROUP BY person_id"""

PROGRAM_COUNTS_MASKED = f"""
WITH {DIRECTORY}
SELECT program_code,
    CASE WHEN {build_age_expr(NOW)} >= 25 THEN '25_and_over' WHEN {ADULT} THEN '18_to_24'
        WHEN {MINOR} THEN 'under_18' ELSE 'unknown' END AS age_band,
    CASE WHEN count(*) >= 5 THEN count(*) END AS people, count(*) < 5 AS masked
FROM placed LEFT JOIN person ON id = person_id GROUP BY program_code, age_band"""

# The people counted in each cell of `complementary_cell_suppression`.
HEADCOUNT_MEMBERS = f"""
WITH {build_directory_ctes(ALL_TERM_REQUESTS)},
aged AS (
    SELECT request_id AS term, program_code, person_id,
        {build_age_expr("coalesce(term_start_date, as_of)")} AS age
    FROM placed LEFT JOIN person ON id = person_id
)
SELECT term, program_code,
    CASE WHEN age >= 25 THEN '25_and_over' WHEN age >= 18 THEN '18_to_24'
        WHEN age < 18 THEN 'under_18' ELSE 'unknown' END AS age_band,
    person_id
FROM aged"""

REIDENTIFICATION_RISK = f"""
WITH {DIRECTORY},
sized AS (
    SELECT 'age' AS attributes, count(DISTINCT person_id) AS group_size FROM printed GROUP BY age
    UNION ALL SELECT 'age_zip', count(DISTINCT person_id) FROM printed GROUP BY age, zip[1:5]
    UNION ALL SELECT 'age_zip_program', count(DISTINCT person_id) FROM printed
        GROUP BY age, zip[1:5], program_code
)
SELECT *, sum(people) OVER (PARTITION BY attributes ORDER BY group_size)
    / sum(people) OVER (PARTITION BY attributes) AS cumulative_share
FROM (
    SELECT attributes, group_size, count(*) AS group_count, group_size * count(*) AS people
    FROM sized GROUP BY attributes, group_size
)"""

# The directory CTEs with the proposed code lists and minimum age substituted in.
_PROPOSED_DIRECTORY = (
    DIRECTORY.replace("('C', 'N')", "('C', 'N', 'H')")
    .replace("('N', 'A')", "('N', 'A', 'P')")
    .replace("('FAX', 'BUS')", "('FAX', 'BUS', 'PAR')")
    .replace("['HOME', 'CELL']", "['CELL', 'HOME']")
    .replace("('US', 'USA')", "('US')")
    .replace(")) = 'N'", ")) IN ('N', 'U')")
    .replace("('DU', 'L')", "('DU', 'L', 'X')")
    .replace(">= 18", ">= 21")
)

DIRECTORY_POLICY_IMPACT = f"""
WITH runs AS (
    (WITH {DIRECTORY} SELECT person_id, {RELEASED_COLUMNS}, false AS is_new FROM printed)
    UNION ALL
    (WITH {_PROPOSED_DIRECTORY} SELECT person_id, {RELEASED_COLUMNS}, true FROM printed)
),
lines AS (
    SELECT person_id, {RELEASED_COLUMNS},
        count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM runs GROUP BY ALL
)
SELECT *, CASE WHEN person_id NOT IN (SELECT person_id FROM runs WHERE NOT is_new) THEN 'added'
    WHEN person_id NOT IN (SELECT person_id FROM runs WHERE is_new) THEN 'removed'
    ELSE 'changed' END AS change_kind
FROM lines WHERE old_rows <> new_rows"""

DEIDENTIFIED_RELEASE = f"""
WITH {DIRECTORY},
loads AS (
    SELECT person_id, count(*) AS enrolments FROM active JOIN terms ON terms_id = 'W22/23'
    WHERE term = 'W22/23'
        OR (term = 'N22/23' AND course_start BETWEEN term_start_date AND term_end_date)
    GROUP BY person_id
),
traits AS (
    SELECT person_id, if(age < 25, '18_to_24', '25_and_over') AS age_band, age, program_code,
        enrolments, min(zip) AS zip
    FROM printed JOIN loads USING (person_id) GROUP BY ALL
),
l1 AS (SELECT *, count(*) OVER (PARTITION BY age, zip[1:5], program_code) >= 5 AS at1 FROM traits),
l2 AS (SELECT *, count(*) OVER (PARTITION BY age_band, zip[1:3], program_code) >= 5 AS at2
    FROM l1 WHERE NOT at1),
l3 AS (SELECT *, count(*) OVER (PARTITION BY age_band, program_code) >= 5 AS at3
    FROM l2 WHERE NOT at2),
l4 AS (SELECT *, count(*) OVER (PARTITION BY age_band) >= 5 AS at4 FROM l3 WHERE NOT at3)
SELECT 1 AS level, age_band, age, zip[1:5] AS zip, program_code, enrolments FROM l1 WHERE at1
UNION ALL SELECT 2, age_band, NULL, zip[1:3], program_code, enrolments FROM l2 WHERE at2
UNION ALL SELECT 3, age_band, NULL, NULL, program_code, enrolments FROM l3 WHERE at3
UNION ALL SELECT 4, age_band, NULL, NULL, NULL, enrolments FROM l4 WHERE at4"""

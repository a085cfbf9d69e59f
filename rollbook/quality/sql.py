"""Reference DuckDB SQL queries for the data quality checks."""

from rollbook.plans.sql import DIRECTORY, NOW, PHONES, PROGRAMS
from rollbook.quality.sources import CODE_COLUMNS, HISTORY_TABLES
from rollbook.sources.schemas import DIRECTORY_TABLES

SOURCE_KEY_CHECK = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM {table}) AS row_count,
        count(*) AS key_count,
        ((SELECT count(*) FROM {table}) - coalesce(sum(variants), 0))::BIGINT AS repeated_rows,
        count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT count(*) AS variants FROM (SELECT DISTINCT * FROM {table}) GROUP BY {", ".join(key_cols)}
    )""" for table, key_cols in DIRECTORY_TABLES.items())

# Maps each foreign key to (child table, key expression, SQL fragment for the parent lookup).
_FOREIGN_KEYS = {
    "enrolment_person": ("student_acad_cred", "stc_person_id", "person t WHERE t.id"),
    "enrolment_term": ("student_acad_cred", "stc_term", "terms WHERE terms_id"),
    "status_enrolment": (
        "stc_statuses",
        "student_acad_cred_id",
        "student_acad_cred t WHERE t.student_acad_cred_id",
    ),
    "person_address": (
        "person",
        "preferred_address",
        "person_addresses_view t WHERE t.id = r.id AND address_id",
    ),
    "address_country": (
        "person_addresses_view",
        "country",
        "countries WHERE countries_id",
    ),
    "phone_person": ("perphone", "id", "person t WHERE t.id"),
    "dates_program": (
        "stpr_dates",
        "student_programs_id",
        "student_programs t WHERE t.student_programs_id",
    ),
    "program_person": (
        "student_programs",
        "student_programs_id[1:7]",
        "person t WHERE t.id",
    ),
    "program_catalog": (
        "student_programs",
        "student_programs_id[9:]",
        "acad_programs WHERE acad_programs_id",
    ),
}

SOURCE_REFERENCE_CHECK = " UNION ALL ".join(f"""
    SELECT '{fk_name}' AS link, count(*) AS row_count, count(*) - count(wanted) AS null_rows,
        count(wanted) FILTER (NOT found) AS unmatched_rows,
        count(DISTINCT wanted) FILTER (NOT found) AS unmatched_values
    FROM (
        SELECT wanted, EXISTS (FROM {parent_lookup} = r.wanted) AS found
        FROM (SELECT *, {key_expr} AS wanted FROM {table}) r
    )""" for fk_name, (table, key_expr, parent_lookup) in _FOREIGN_KEYS.items())

CODE_VALUE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS value, count(*) AS row_count,
        CASE WHEN list_contains({list(codes)}, {column}) THEN 'exact'
            WHEN list_contains({list(codes)}, upper(trim({column}, ' '))) THEN 'near'
            ELSE 'other' END AS match_kind
    FROM {table} GROUP BY {column}""" for column, (table, codes) in CODE_COLUMNS.items()
)

HISTORY_LIST_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {parent_key} AS owner_id, count(DISTINCT pos) AS entries,
        NOT bool_or(pos = 1) AS no_current,
        max(pos)::BIGINT - min(pos) + 1 <> count(DISTINCT pos) AS has_gap,
        coalesce(max({date_col}) > max({date_col}) FILTER (pos = 1), false) AS stale_current
    FROM {table} GROUP BY {parent_key}
    HAVING no_current OR has_gap OR stale_current"""
    for table, (parent_key, date_col) in HISTORY_TABLES.items()
)

REJECTED_PROGRAMS = f"""
WITH {PROGRAMS}
SELECT k.*,
    CASE WHEN length(k.student_programs_id) < 9 THEN 'short_key'
        WHEN acad_programs_id IS NULL THEN 'unknown_program'
        WHEN dated.person_id IS NULL THEN 'no_current_dates'
        WHEN start_date IS NULL THEN 'no_start'
        WHEN acpg_start_date IS NULL THEN 'no_catalog_start'
        WHEN start_date < acpg_start_date THEN 'before_catalog'
        WHEN start_date > coalesce(acpg_end_date, {NOW}) THEN 'after_catalog' END AS reason
FROM program_keys k
LEFT JOIN acad_programs ON acad_programs_id = k.program_code
LEFT JOIN dated ON dated.student_programs_id = k.student_programs_id
WHERE reason IS NOT NULL"""

PHONE_PRIORITY_IMPACT = f"""
WITH {PHONES},
alternatives AS (
    SELECT DISTINCT ON (person_id) * FROM phones ORDER BY person_id, priority = 0, priority, pos
)
SELECT person_id, b.phone_type AS printed_type, b.phone AS printed_phone,
    a.phone_type AS alternative_type, a.phone AS alternative_phone
FROM best_phones b JOIN alternatives a USING (person_id)
WHERE a.phone <> b.phone"""

CONTACT_GAPS = f"""
WITH {DIRECTORY},
persons AS (
    SELECT program_code, count(*) AS copies,
        bool_or(trim(address_line1, ' ') <> '' AND trim(city, ' ') <> '') AS has_address,
        bool_or(trim(phone, ' ') <> '') AS has_phone
    FROM printed GROUP BY program_code, person_id
)
SELECT program_code, count(*) AS people, count(*) FILTER (NOT has_address) AS no_address,
    count(*) FILTER (NOT has_phone) AS no_phone,
    count(*) FILTER (NOT has_address AND NOT has_phone) AS unreachable,
    count(*) FILTER (copies > 1) AS printed_twice
FROM persons GROUP BY program_code"""

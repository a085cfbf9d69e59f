"""Data quality checks on the source tables, to run before a release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions.enrolments import is_current
from rollbook.functions.programs import extract_person_id, extract_program_code
from rollbook.functions.text import coalesce_false, coalesce_zero
from rollbook.operators.grouping import create_labels_df
from rollbook.operators.joins import union_all
from rollbook.operators.partitions import aggregate_per_key
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import DIRECTORY_TABLES

# Maps each code column used by the directory's rules to (table, recognised codes).
CODE_COLUMNS = {
    "stc_acad_level": ("student_acad_cred", policy.COUNTED_LEVELS),
    "stc_status": ("stc_statuses", policy.ACTIVE_STATUSES),
    "directory_flag": ("person", policy.DIRECTORY_OPT_OUT_FLAGS),
    "privacy_flag": ("person", policy.PRIVACY_HOLD_FLAGS),
    "personal_phone_type": (
        "perphone",
        policy.RANKED_PHONE_TYPES + policy.EXCLUDED_PHONE_TYPES,
    ),
    "country": ("person_addresses_view", policy.DOMESTIC_COUNTRIES),
}

# Maps each history table to (parent key column, entry date column).
HISTORY_TABLES = {
    "stc_statuses": ("student_acad_cred_id", "stc_status_date"),
    "stpr_dates": ("student_programs_id", "stpr_start_date"),
}


def _count_rows_per_key(records: Records, table: str) -> DataFrame:
    key_cols = DIRECTORY_TABLES[table]

    def count_rows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(*key_cols)
            .agg(F.sum("count").alias("rows"), F.count("*").alias("variants"))
            .select(F.lit(table).alias("table_name"), "rows", "variants")
        )

    return aggregate_per_key(records[table], key_cols, count_rows)


def source_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows and conflicting keys, which can cause join fan-out in a release.

    Returns one row per table. `repeated_rows` counts exact duplicates beyond the first copy, and
    `conflicting_keys` counts keys with more than one distinct row. Null is treated as a value.
    """
    records = open_records(spark, source)
    key_counts_df = union_all(
        _count_rows_per_key(records, table) for table in DIRECTORY_TABLES
    )
    return (
        key_counts_df.unionByName(
            create_labels_df(spark, "table_name", DIRECTORY_TABLES),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            coalesce_zero(F.sum("rows")).alias("row_count"),
            F.count("rows").alias("key_count"),
            coalesce_zero(F.sum(F.col("rows") - F.col("variants"))).alias(
                "repeated_rows"
            ),
            F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
        )
    )


def _get_foreign_keys(records: Records) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Return the (child, parent) key DataFrames for each foreign key.

    A `value` only matches within the same `scope`.
    """

    def select_keys(
        table: str, value_col: Column | str, scope_col: str | None = None
    ) -> DataFrame:
        return (
            records[table]
            .select(scope_col or F.lit(""), value_col)
            .toDF("scope", "value")
        )

    person_keys_df = select_keys("person", "id")
    enrolment_key = "student_acad_cred_id"
    program_key = "student_programs_id"
    return {
        "enrolment_person": (
            select_keys("student_acad_cred", "stc_person_id"),
            person_keys_df,
        ),
        "enrolment_term": (
            select_keys("student_acad_cred", "stc_term"),
            select_keys("terms", "terms_id"),
        ),
        "status_enrolment": (
            select_keys("stc_statuses", enrolment_key),
            select_keys("student_acad_cred", enrolment_key),
        ),
        "person_address": (
            select_keys("person", "preferred_address", scope_col="id"),
            select_keys("person_addresses_view", "address_id", scope_col="id"),
        ),
        "address_country": (
            select_keys("person_addresses_view", "country"),
            select_keys("countries", "countries_id"),
        ),
        "phone_person": (select_keys("perphone", "id"), person_keys_df),
        "dates_program": (
            select_keys("stpr_dates", program_key),
            select_keys("student_programs", program_key),
        ),
        "program_person": (
            select_keys("student_programs", extract_person_id()),
            person_keys_df,
        ),
        "program_catalog": (
            select_keys("student_programs", extract_program_code()),
            select_keys("acad_programs", "acad_programs_id"),
        ),
    }


def source_reference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned foreign keys, which cause silently dropped rows or blank values.

    Returns one row per foreign key, with counts of child rows, null references, unmatched rows
    and distinct unmatched values.

    Child and parent keys are matched in one aggregation instead of nine joins, so skewed values
    and duplicate parent keys add no extra cost.
    """
    foreign_keys = _get_foreign_keys(open_records(spark, source))
    all_keys_df = union_all(
        df.withColumns({"link": F.lit(fk_name), "is_target": F.lit(is_target)})
        for fk_name, key_dfs in foreign_keys.items()
        for df, is_target in zip(key_dfs, (False, True))
    )
    value_counts_df = all_keys_df.groupBy("link", "scope", "value").agg(
        F.count_if(~F.col("is_target")).alias("rows"),
        F.bool_or("is_target").alias("found"),
    )
    value, row_count = F.col("value"), F.col("rows")
    is_unmatched = value.isNotNull() & ~F.col("found")
    return (
        value_counts_df.unionByName(
            create_labels_df(spark, "link", foreign_keys), allowMissingColumns=True
        )
        .groupBy("link")
        .agg(
            coalesce_zero(F.sum(row_count)).alias("row_count"),
            coalesce_zero(F.sum(F.when(value.isNull(), row_count))).alias("null_rows"),
            coalesce_zero(F.sum(F.when(is_unmatched, row_count))).alias(
                "unmatched_rows"
            ),
            F.count_distinct(F.when(is_unmatched, value)).alias("unmatched_values"),
        )
    )


def code_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the values in `CODE_COLUMNS` and flag near matches to recognised codes.

    Returns the row count for each column and stored value, including null. `match_kind` is `exact`
    for a recognised code, `near` if it differs only in case or padding, and `other` otherwise.
    """
    records = open_records(spark, source)
    value = F.col("value")
    return union_all(
        records[table]
        .groupBy(F.col(column).alias("value"))
        .count()
        .select(
            F.lit(column).alias("column_name"),
            value,
            F.col("count").alias("row_count"),
            F.when(value.isin(*codes), "exact")
            .when(F.upper(F.trim(value)).isin(*codes), "near")
            .otherwise("other")
            .alias("match_kind"),
        )
        for column, (table, codes) in CODE_COLUMNS.items()
    )


def _find_history_errors(records: Records, table: str) -> DataFrame:
    parent_key, date_col = HISTORY_TABLES[table]
    entry_count = F.count("*")
    current_entry_date = F.max(F.when(is_current(), F.col(date_col)))

    def flag_errors(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(F.lit(table).alias("table_name"), "owner_id")
            .agg(
                entry_count.alias("entries"),
                (~F.bool_or(is_current())).alias("no_current"),
                (F.max("pos").cast("long") - F.min("pos") + 1 > entry_count).alias(
                    "has_gap"
                ),
                coalesce_false(F.max(date_col) > current_entry_date).alias(
                    "stale_current"
                ),
            )
        )

    history_df = records[table].select(
        F.col(parent_key).alias("owner_id"), "pos", date_col
    )
    return aggregate_per_key(history_df, ["owner_id"], flag_errors)


def history_list_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find history lists whose current entry is missing or not the latest, or with gaps in `pos`.

    Returns one row per invalid status or program date history, with its number of `entries` and
    the flags `no_current`, `has_gap` and `stale_current`.
    """
    records = open_records(spark, source)
    flags_df = union_all(
        _find_history_errors(records, table) for table in HISTORY_TABLES
    )
    return flags_df.where(
        F.col("no_current") | F.col("has_gap") | F.col("stale_current")
    )

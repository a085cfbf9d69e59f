"""Third-party enrolment verification, limited to what the directory discloses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import coalesce_false
from rollbook.operators.joins import lookup_join
from rollbook.plans.cohort import build_cohort
from rollbook.plans.people import get_releasable_members, people
from rollbook.plans.programs import with_program
from rollbook.plans.requests import DEFAULT_REQUEST, Request
from rollbook.sources.records import Records, Source, open_records

_JOIN_KEYS = ["last", "first", "born"]
_DISCLOSED_COLUMNS = ["program_code", "program_title"]


def _normalise_name(name: str) -> Column:
    return F.lower(F.trim(name))


def _select_join_keys(df: DataFrame, id_col: str, first_name: Column) -> DataFrame:
    keys = _normalise_name("last_name"), first_name, F.col("birth_date").cast("date")
    return df.select(id_col, *[key.alias(name) for key, name in zip(keys, _JOIN_KEYS)])


def _get_unambiguous_names(records: Records) -> DataFrame:
    """Return the name and birth date combinations that match exactly one person.

    Considers every first name variant, and includes people who are not in the directory.
    """
    first_names = F.array(
        *map(_normalise_name, ("first_name", "nickname", "person_chosen_first_name"))
    )
    names_df = _select_join_keys(
        people(records), "person_id", F.explode(F.array_distinct(first_names))
    ).dropna()
    unique_person_id = F.when(F.count("*") == 1, F.min("person_id")).alias("person_id")
    return names_df.groupBy(*_JOIN_KEYS).agg(unique_person_id).dropna()


def verify_enrolments(
    spark: SparkSession,
    source: Source,
    inquiries: DataFrame,
    request: Request = DEFAULT_REQUEST,
) -> DataFrame:
    """Verify enrolment for each row of `inquiries` (inquiry_id, last_name, first_name, birth_date).

    `answer` is `incomplete` if either name or the birth date is missing. It is `confirmed`, with
    the published program, if exactly one person matches and the directory lists them. Withheld,
    unenrolled, ambiguous and unknown people all get `no_information`, so the requester cannot
    distinguish these cases. Name matching ignores case and leading or trailing spaces.
    """
    records = open_records(spark, source)
    releasable_df = with_program(
        records, get_releasable_members(records, build_cohort(records, request))
    )
    verifiable_df = _get_unambiguous_names(records).join(releasable_df, "person_id")
    inquiry_keys_df = _select_join_keys(
        inquiries, "inquiry_id", _normalise_name("first_name")
    )
    is_complete = coalesce_false(
        (F.col("last") != "") & (F.col("first") != "") & F.col("born").isNotNull()
    )
    is_confirmed = is_complete & F.col("person_id").isNotNull()
    answer = F.when(is_confirmed, "confirmed").when(is_complete, "no_information")
    return lookup_join(inquiry_keys_df, verifiable_df, _JOIN_KEYS, "left").select(
        "inquiry_id",
        answer.otherwise("incomplete").alias("answer"),
        *[F.when(is_confirmed, F.col(name)).alias(name) for name in _DISCLOSED_COLUMNS],
    )

"""Statistics on program membership over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import clock
from rollbook.functions.dates import days_between, timestamp_ntz_lit
from rollbook.functions.programs import held_until
from rollbook.operators.joins import overlap_join
from rollbook.plans.cohort import get_attendance
from rollbook.plans.programs import PROGRAM_KEY, window_by_person, get_valid_programs
from rollbook.plans.requests import get_term_calendar
from rollbook.sources.records import Records, Source, open_records


def program_periods(records: Records, as_of: datetime) -> DataFrame:
    """Return valid programs, using `as_of` as the end date of open-ended periods."""
    programs = get_valid_programs(records, as_of).drop("program_title")
    return programs.withColumn("end_date", held_until(timestamp_ntz_lit(as_of)))


def program_term_population(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count declared and enrolled students per term and program.

    `declared` counts people with a valid program that overlaps the term, and `enrolled` the subset
    with an active enrolment in that term. Terms missing a start or end date are excluded.
    """
    as_of = as_of or clock.now()
    records = open_records(spark, source)
    program_terms = overlap_join(
        program_periods(records, as_of),
        ("start_date", "end_date"),
        get_term_calendar(records),
        ("term_start", "term_end"),
    )
    attendance = get_attendance(records).withColumn("attended", F.lit(True))
    return (
        program_terms.join(attendance, ["term", "person_id"], "left")
        .select("term", "person_id", "program_code", "attended")
        .distinct()
        .groupBy("term", "program_code")
        .agg(F.count("*").alias("declared"), F.count("attended").alias("enrolled"))
    )


def program_switches(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count switches between programs, with the median days between their start dates.

    A switch is a pair of a person's valid programs that are consecutive by start date and differ
    in both code and start date. Returns one row per pair of codes.
    """
    as_of = as_of or clock.now()
    records = open_records(spark, source)
    person_window = window_by_person(
        records, get_valid_programs(records, as_of), "start_date", "program_code"
    )
    program_pairs = person_window.with_previous(
        "earlier", F.struct("program_code", "start_date")
    ).rows
    start = F.col("start_date")
    previous_start = F.col("earlier.start_date")
    return (
        program_pairs.withColumn("from_program", F.col("earlier.program_code"))
        .withColumnRenamed("program_code", "to_program")
        .where(
            (F.col("from_program") != F.col("to_program")) & (start > previous_start)
        )
        # Pre-aggregate by days so that the median only buffers distinct values.
        .groupBy(
            "from_program",
            "to_program",
            days_between(previous_start, start).alias("days"),
        )
        .count()
        .groupBy("from_program", "to_program")
        .agg(
            F.sum("count").alias("switches"),
            F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        )
    )


def concurrent_programs(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Find each person's pairs of concurrent programs; the directory lists only one program.

    Returns one row per pair of valid programs that overlap or share an endpoint, with the overlap
    period.

    A sweep line over each person's start and end events numbers the programs and records how many
    have started by each end. A program is paired only with those numbered after it, up to that
    count, so non-overlapping pairs are never generated.
    """
    as_of = as_of or clock.now()
    records = open_records(spark, source)
    periods = program_periods(records, as_of).where(
        F.col("start_date") <= F.col("end_date")
    )
    boundary_events = F.posexplode(F.array("start_date", "end_date")).alias(
        "is_end", "time"
    )
    event_window = window_by_person(
        records, periods.select("*", boundary_events), "time", "is_end"
    )
    numbered_periods = (
        event_window.with_running_total("started", 1 - F.col("is_end"))
        .rows.groupBy(*periods.columns)
        .agg(F.min("started").alias("place"), F.max("started").alias("reach"))
    )
    earlier_periods = numbered_periods.where(F.col("reach") > F.col("place")).select(
        "person_id",
        F.explode(F.sequence(F.col("place") + 1, "reach")).alias("place"),
        F.col(PROGRAM_KEY).alias("earlier_key"),
        F.col("end_date").alias("earlier_end"),
    )
    return earlier_periods.join(numbered_periods, ["person_id", "place"]).select(
        "person_id",
        F.least("earlier_key", PROGRAM_KEY).alias("key_a"),
        F.greatest("earlier_key", PROGRAM_KEY).alias("key_b"),
        F.col("start_date").alias("overlap_start"),
        F.least("earlier_end", "end_date").alias("overlap_end"),
    )

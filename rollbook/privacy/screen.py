"""A compact do-not-release Bloom filter that other jobs can apply without reading `person`.

The filter contains no plaintext ids, but anyone with access can test a known id for membership,
so it must not be made public.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook import clock
from rollbook.functions.dates import timestamp_ntz_lit
from rollbook.functions.people import is_releasable
from rollbook.operators.bloom import BloomFilter
from rollbook.plans.cohort import get_enrolments
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import LONG, schema
from rollbook.sources.scratch import resolve_output_folder
from rollbook.sources.versions import VersionedFolder, publish_table


def save_screening_filter(person: DataFrame, out_dir: str, as_of: datetime) -> None:
    """Save a Bloom filter of everyone who is opted out or not known to be an adult."""
    bloom_filter = BloomFilter.of(
        person.where(~is_releasable(timestamp_ntz_lit(as_of))), "id"
    )
    publish_table(
        bloom_filter.words,
        out_dir,
        word_count=bloom_filter.word_count,
        as_of=as_of.isoformat(),
    )


def load_screening_filter(spark: SparkSession, folder: str) -> BloomFilter:
    """Load the most recently saved Bloom filter from `folder`."""
    current_version = VersionedFolder(spark, folder).current()
    if current_version is None:
        raise FileNotFoundError(f"no screen is stored in {folder}")
    words = spark.read.schema(schema(word=LONG, bits=LONG)).parquet(
        str(current_version.path)
    )
    return BloomFilter(words, current_version.notes["word_count"])


def approx_suppression_screen(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Save the do-not-release Bloom filter and test every enrolled id against it.

    The filter flags every protected person, with a false positive rate of about 0.4%.
    """
    as_of = as_of or clock.now()
    records = open_records(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    save_screening_filter(records["person"], folder, as_of)
    enrolled_ids = get_enrolments(records).select("person_id").dropna().distinct()
    return load_screening_filter(spark, folder).test(
        enrolled_ids, "person_id", "withhold"
    )

"""Load raw enrolments into a term-partitioned table, quarantining rows with invalid references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.joins import anti_join, lookup_join, union_all
from rollbook.plans.cohort import ENROLMENT_ID
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import SCHEMAS, TEXT, check_schema, schema
from rollbook.sources.scratch import resolve_output_folder
from rollbook.sources.tables import create_empty_df, write_partitioned
from rollbook.sources.versions import VersionedFolder

_RAW_SCHEMA = SCHEMAS["student_acad_cred"]
_STORED_SCHEMA = StructType([*_RAW_SCHEMA, *schema(verdict=TEXT, area=TEXT, term=TEXT)])


def validate_enrolments(records: Records, enrolments: DataFrame) -> DataFrame:
    """Check the person and term foreign keys, setting `verdict` to loaded or the first failure."""
    terms = (
        records["terms"].select("terms_id", F.lit(True)).toDF("stc_term", "term_known")
    )
    persons = (
        records["person"]
        .select("id", F.lit(True))
        .toDF("stc_person_id", "person_known")
    )
    verdict = (
        F.when(F.col("stc_person_id").isNull(), "no_person")
        .when(F.col("stc_term").isNull(), "no_term")
        .when(F.col("term_known").isNull(), "unknown_term")
        .when(F.col("person_known").isNull(), "unknown_person")
        .otherwise("loaded")
    )
    joined = lookup_join(
        lookup_join(enrolments, persons, ["stc_person_id"], "left"),
        terms,
        ["stc_term"],
        "left",
    )
    return joined.select(*_RAW_SCHEMA.names, verdict.alias("verdict"))


class EnrolmentStore:
    """Versioned storage in which each enrolment is either accepted or quarantined, never both.

    Each load writes one version: `area=accepted/term=<term>/` holds the newly accepted rows, and
    `area=quarantine/` holds a full snapshot of the quarantine after that load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def accepted(self, term: str | None = None) -> DataFrame:
        """Return the accepted enrolments, reading only the partitions for `term` if it is given."""
        df = self._read(self._versions.names(), "accepted")
        if term is not None:
            # Partition paths do not distinguish '' from null.
            df = df.where(F.col("term").eqNullSafe(term or None))
        return df.drop("term")

    def quarantined(self) -> DataFrame:
        """Return the quarantined enrolments, with the reason in `verdict`."""
        return self._read(self._versions.names()[-1:], "quarantine").drop("term")

    def load(self, records: Records, raw: DataFrame) -> None:
        """Incrementally load new enrolments and retry quarantined ones."""
        check_schema("student_acad_cred", raw.schema)
        pending = raw.select(*_RAW_SCHEMA.names)
        quarantined = self.quarantined()
        is_first_load = not self._versions.names()
        if not is_first_load:
            retries = anti_join(quarantined.drop("verdict"), pending, [ENROLMENT_ID])
            pending = anti_join(pending, self.accepted(), [ENROLMENT_ID]).unionByName(
                retries
            )
        validated = validate_enrolments(records, pending).distinct()
        if not is_first_load and validated.subtract(quarantined).isEmpty():
            return

        is_accepted = F.col("verdict") == "loaded"
        partition_cols = {
            "area": F.when(is_accepted, "accepted").otherwise("quarantine"),
            "term": F.when(is_accepted, F.col("stc_term")),
        }
        with self._versions.next_version() as version:
            write_partitioned(
                validated.withColumns(partition_cols),
                str(version.path),
                *partition_cols
            )

    def _read(self, versions: list[str], area: str) -> DataFrame:
        paths = [str(self._versions.path(version)) for version in versions]
        version_dfs = [
            self._spark.read.schema(_STORED_SCHEMA).parquet(path) for path in paths
        ]
        df = union_all([create_empty_df(self._spark, _STORED_SCHEMA), *version_dfs])
        return df.where(F.col("area") == area).drop("area")


def enrolment_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the raw enrolments, returning both accepted and quarantined rows.

    Returns one row per enrolment. `verdict` is loaded, or the quarantine reason: no_person,
    no_term, unknown_term or unknown_person. The load is idempotent.
    """
    records = open_records(spark, source, check_all=True)
    store = EnrolmentStore(spark, resolve_output_folder(spark, out_dir))
    store.load(records, records["student_acad_cred"])
    return store.accepted().unionByName(store.quarantined())

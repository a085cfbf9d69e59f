"""Detect likely duplicate person records with fuzzy name matching.

Two records match if they share a birth date and either the first or last name, and the other name
is within an edit distance of two. Records that match exactly on all three fields are deduplicated
into one *profile*, identified by its lowest id. Only profiles are compared, so exact duplicates
add no comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.people import is_opted_out
from rollbook.functions.text import coalesce_empty
from rollbook.operators.graph import with_component_totals
from rollbook.operators.joins import left_join_skewed, semi_join, lookup_join
from rollbook.operators.similarity import find_similar_pairs
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize


def normalise_people(records: Records) -> DataFrame:
    """Return each person's `id`, birth date (`born`) and normalised `first` and `last` names.

    Names are trimmed and lowercased; null names become ''.
    """

    def normalise_name(name_col: str) -> Column:
        return F.lower(F.trim(coalesce_empty(name_col)))

    return records["person"].select(
        "id",
        F.col("birth_date").cast("date").alias("born"),
        normalise_name("first_name").alias("first"),
        normalise_name("last_name").alias("last"),
    )


def match_names(
    df: DataFrame, blocking_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Fuzzy-match rows with `id`, `first` and `last` columns that share the same `blocking_keys`.

    Returns the members (`node`, `id`) of every profile with multiple records, and the profile
    pairs (`a`, `b`, `edits`) that match exactly on one name and approximately on the other.
    """
    profile_keys = [*blocking_keys, "first", "last"]
    profiles = materialize(
        df.groupBy("last", "first", *blocking_keys).agg(
            F.min("id").alias("node"), F.count("*").alias("records")
        )
    )
    members = lookup_join(
        df, profiles.where(F.col("records") > 1), profile_keys
    ).select("node", "id")
    stacked_names = F.stack(
        F.lit(2), F.lit(0), "first", "last", F.lit(1), "last", "first"
    )
    unpivoted = profiles.select(
        "node", *blocking_keys, stacked_names.alias("side", "common", "text")
    )
    candidates = unpivoted.where(F.col("common") != "")
    return members, find_similar_pairs(candidates, ["common", "side", *blocking_keys])


def expand_record_pairs(members: DataFrame, fuzzy_matches: DataFrame) -> DataFrame:
    """Expand `match_names` output into record pairs (`a`, `b`, `edits`), lower id first."""
    members = materialize(members.distinct())
    exact_matches = members.where(F.col("id") == F.col("node")).select(
        "node", "node", F.lit(0)
    )
    pairs = fuzzy_matches.unionByName(exact_matches.toDF("a", "b", "edits"))
    for id_col in "ab":
        pairs = left_join_skewed(pairs, members.toDF(id_col, "member"), [id_col])
        pairs = pairs.withColumn(id_col, F.coalesce("member", id_col)).drop("member")
    return pairs.where((F.col("edits") > 0) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "edits"
    )


def _match_by_name_and_birth_date(records: Records) -> tuple[DataFrame, DataFrame]:
    is_complete = (
        F.col("born").isNotNull() & (F.col("first") != "") & (F.col("last") != "")
    )
    return match_names(normalise_people(records).where(is_complete), ["born"])


def duplicate_person_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find all pairs of likely duplicate records, which could cause a person to be listed twice.

    Returns one row per pair, lower id first, with the edit distance between the names in `edits`.

    n identical records produce n(n-1)/2 pairs. Use `duplicate_person_clusters` if that is too many.
    """
    pairs = expand_record_pairs(
        *_match_by_name_and_birth_date(open_records(spark, source))
    )
    return pairs.toDF("person_id_a", "person_id_b", "edits")


def build_duplicate_edges(records: Records) -> DataFrame:
    """Build a sparse edge list (`a`, `b`) with the same connectivity as all matching pairs."""
    members, fuzzy_matches = _match_by_name_and_birth_date(records)
    return fuzzy_matches.drop("edits").unionByName(members.toDF("a", "b"))


def duplicate_person_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster likely duplicates so that an opt-out on one record can apply to all of them.

    Returns one row per matched record. Each cluster is a connected component of the match graph,
    identified by its lowest person id.
    """
    records = open_records(spark, source)
    edges = materialize(build_duplicate_edges(records))
    nodes = records["person"].select(
        F.col("id").alias("node"), is_opted_out().alias("out")
    )
    matched_nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    clusters = with_component_totals(
        semi_join(nodes, matched_nodes, ["node"]),
        edges,
        cluster_id=F.min("node"),
        cluster_size=F.count("*"),
        any_opted_out=F.bool_or("out"),
    )
    return clusters.withColumnRenamed("node", "person_id").drop("out")

"""Duplicate person detection, trained on the clerks' manual merges.

This is positive-unlabelled learning: merges are positive examples, but an unmerged pair may be an
undetected duplicate. The model therefore estimates the probability that a pair *has been merged*,
and divides it by the same probability among true duplicates (Elkan and Noto, 2008).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import coalesce_false
from rollbook.identity.contacts import contact_points
from rollbook.identity.duplicates import (
    normalise_people,
    match_names,
    expand_record_pairs,
)
from rollbook.identity.merges import get_merge_targets
from rollbook.models.logistic import fit_logistic_regression
from rollbook.operators.graph import connected_components, normalise_edges
from rollbook.operators.joins import left_join_skewed, lookup_join
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize

# Names at or above this edit distance are all treated as equally different.
EDIT_DISTANCE_THRESHOLD = 3

# Number of pairs at which a pattern's observed merge rate and the regression prior weigh equally.
PRIOR_PAIRS = 10


def _generate_candidate_pairs(
    people_df: DataFrame, contacts_df: DataFrame
) -> DataFrame:
    """Return the record pairs that pass the blocking rules.

    A pair must either share a birth date, address or phone and have similar names, or share a
    birth date, first name and contact point, which covers surname changes.
    """
    by_contact_df = materialize(
        lookup_join(contacts_df.drop("sharers"), people_df, ["id"])
    )
    by_birth_date_df = people_df.dropna(subset=["born"]).withColumn(
        "contact", F.xxhash64("born")
    )
    name_matches_df = expand_record_pairs(
        *match_names(by_contact_df.unionByName(by_birth_date_df), ["contact"])
    )
    join_keys = ["contact", "born", "first"]
    left_df, right_df = (
        by_contact_df.select(*join_keys, F.col("id").alias(side)) for side in "ab"
    )
    return normalise_edges(
        name_matches_df.drop("edits").union(
            lookup_join(left_df, right_df, join_keys).select("a", "b")
        )
    )


def _shared_contacts(records: Records) -> DataFrame:
    """Return `id` and `contact` for shared contact points, with the person count in `sharers`."""
    contact_hash = F.xxhash64("contact", "is_phone").alias("contact")
    contacts_df = materialize(
        contact_points(records).select("id", contact_hash).distinct()
    )
    counts_df = contacts_df.groupBy("contact").agg(F.count("*").alias("sharers"))
    return materialize(
        lookup_join(contacts_df, counts_df.where(F.col("sharers") > 1), ["contact"])
    )


def _with_rarest_common_contact(
    pairs_df: DataFrame, contacts_df: DataFrame
) -> DataFrame:
    contacts_a_df = contacts_df.withColumnRenamed("id", "a")
    contacts_b_df = contacts_df.select(F.col("id").alias("b"), "contact")
    common_df = lookup_join(
        left_join_skewed(pairs_df, contacts_b_df, ["b"]),
        contacts_a_df,
        ["a", "contact"],
        "left",
    )
    return common_df.groupBy("a", "b").agg(F.min("sharers").alias("sharers"))


def _comparison_columns() -> dict[str, Column]:
    def edit_distance(name: str) -> Column:
        return F.levenshtein(f"{name}_a", f"{name}_b")

    date_parts = (F.year, F.month, F.dayofmonth)
    return {
        "first_name_edits": edit_distance("first"),
        "last_name_edits": edit_distance("last"),
        "birth_parts_differing": sum(
            (part("born_a") != part("born_b")).cast("int") for part in date_parts
        ),
        "contact_sharers": F.col("sharers"),
    }


def _compare_candidates(records: Records) -> DataFrame:
    """Return candidate pairs with comparison columns, flagged `merged` if a merge chain links them."""
    people_df = normalise_people(records)
    contacts_df = _shared_contacts(records)
    candidates_df = materialize(_generate_candidate_pairs(people_df, contacts_df))
    pairs_df = materialize(_with_rarest_common_contact(candidates_df, contacts_df))
    # Connected components group records with the same surviving id, and also those in a merge cycle.
    components_df = connected_components(get_merge_targets(records).toDF("a", "b"))
    components_df = materialize(
        components_df.select(F.col("node").alias("id"), "leader")
    )
    attributes_df = people_df.join(components_df, "id", "left")
    for side in "ab":
        suffixed_df = attributes_df.toDF(
            side, *[f"{name}_{side}" for name in attributes_df.columns[1:]]
        )
        pairs_df = lookup_join(pairs_df, suffixed_df, [side])
    is_merged = F.col("leader_a") == F.col("leader_b")
    comparison_cols = [expr.alias(name) for name, expr in _comparison_columns().items()]
    return pairs_df.select(
        "a", "b", coalesce_false(is_merged).alias("merged"), *comparison_cols
    )


def _feature_columns() -> dict[str, Column]:
    first_name_edits = F.col("first_name_edits")
    last_name_edits = F.col("last_name_edits")
    birth_parts_differing = F.col("birth_parts_differing")
    return {
        "one_edit": first_name_edits + last_name_edits == 1,
        "two_edits": first_name_edits + last_name_edits == 2,
        "renamed": last_name_edits >= EDIT_DISTANCE_THRESHOLD,
        "birth_unknown": birth_parts_differing.isNull(),
        "birth_parts_differing": birth_parts_differing,
        "contact_closeness": 1 / F.ceil(F.log(8.0, "contact_sharers")),
    }


def duplicate_match_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score candidate pairs that are not yet linked by merges, for clerical review.

    The score is based on the merge rate of pairs with the same comparison pattern. Rates for rare
    patterns are smoothed towards a logistic regression fitted on all pairs. Each pair is returned
    with its comparison columns, `match_probability`, and `is_match` (probability >= 0.5).
    """
    features = _feature_columns()
    is_merged = F.col("merged")
    pattern = F.to_json(
        F.struct(*[expr.alias(name) for name, expr in features.items()])
    )
    pairs_df = _compare_candidates(open_records(spark, source))
    pairs_df = materialize(pairs_df.withColumn("pattern", pattern))

    prior = F.avg(fit_logistic_regression(pairs_df, features, is_merged))
    smoothed_rate = (F.count_if(is_merged) + PRIOR_PAIRS * prior) / (
        F.count("*") + PRIOR_PAIRS
    )
    rates_df = materialize(
        pairs_df.groupBy("pattern").agg(smoothed_rate.alias("merge_rate"))
    )
    scored_df = lookup_join(pairs_df, rates_df, ["pattern"])
    label_frequency = (
        scored_df.where(is_merged).agg(F.avg("merge_rate")).first()[0] or 1.0
    )
    probability = F.least(F.col("merge_rate") / label_frequency, F.lit(1.0))
    return scored_df.where(~is_merged).select(
        F.col("a").alias("person_id_a"),
        F.col("b").alias("person_id_b"),
        *_comparison_columns(),
        probability.alias("match_probability"),
        (probability >= 0.5).alias("is_match"),
    )

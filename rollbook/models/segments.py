"""K-means clustering of students by attendance pattern."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.plans.cohort import ENROLMENT_ID, aggregate_per_student
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize, materialized

# K-means can converge to a poor local optimum, so it is run with up to MAX_INITIALISATIONS seeds,
# stopping once the fraction of unexplained variance is at or below this threshold.
GOOD_FIT_THRESHOLD = 0.18
MAX_INITIALISATIONS = 4


def _build_attendance_features(active: DataFrame) -> DataFrame:
    return (
        active.select(ENROLMENT_ID, "person_id", "term", "level")
        .distinct()
        .groupBy("person_id")
        .agg(
            F.count("*").alias("enrolments"),
            F.count_distinct("term").alias("term_count"),
            F.avg((F.col("level") == policy.NONCREDIT_LEVEL).cast("int")).alias(
                "noncredit_share"
            ),
        )
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `df`, dropping constant features."""
    stats = df.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], segments: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by row count; return centroids in ascending order."""
    total_sum_of_squares = df.count() * len(features)
    weighted_df = df.groupBy(F.array(*features).alias("point")).count()
    fits = []
    with materialized(
        df.sparkSession, weighted_df.sortWithinPartitions("point")
    ) as points_df:
        vectors_df = points_df.select(
            array_to_vector("point").alias("features"), "count"
        )
        for seed in range(MAX_INITIALISATIONS):
            model = KMeans(k=segments, weightCol="count", maxIter=100, seed=seed).fit(
                vectors_df
            )
            centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
            fits.append((model.summary.trainingCost, centroids))
            if model.summary.trainingCost <= GOOD_FIT_THRESHOLD * total_sum_of_squares:
                break
    return min(fits)[1]


def attendance_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster students by enrolment count, term count and share of non-credit enrolments.

    Returns one row per person with an active enrolment, with the three features and a `segment`.

    Segments are numbered in ascending order of their centroid's enrolment count.
    """
    students_df = materialize(
        aggregate_per_student(open_records(spark, source), _build_attendance_features)
    )
    features = [F.log("enrolments"), F.log("term_count"), F.col("noncredit_share")]
    scaled_features = _standardise_features(students_df, features)
    if not scaled_features:
        return students_df.withColumn("segment", F.lit(0))
    squared_distances = F.array(
        *[
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(scaled_features, centroid)
            )
            for centroid in _fit_centroids(students_df, scaled_features, segments)
        ]
    )
    nearest_index = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return students_df.withColumn("segment", nearest_index.cast("int"))

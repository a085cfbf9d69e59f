"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import coalesce_zero
from rollbook.sources.scratch import materialized


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a model and return a column expression for the probability that `label` is true.

    The expression can score any DataFrame that has the features' input columns. Features may be
    boolean, and nulls are treated as 0. Identical examples are aggregated into one weighted row,
    so the solver iterates over far fewer rows than `train_df` has. If either class is missing,
    no model is fitted and the Laplace-smoothed base rate is returned.
    """
    feature_cols = {
        name: coalesce_zero(expr.cast("double")) for name, expr in features.items()
    }
    weighted_df = train_df.groupBy(
        label.cast("double").alias("label"),
        *[expr.alias(name) for name, expr in feature_cols.items()]
    ).count()
    with materialized(train_df.sparkSession, weighted_df) as examples_df:
        total_count, positive_count = examples_df.agg(
            coalesce_zero(F.sum("count")),
            coalesce_zero(F.sum(F.col("count") * F.col("label"))),
        ).first()
        if not 0 < positive_count < total_count:
            return F.lit((positive_count + 1) / (total_count + 2))
        vectors_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples_df)
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            vectors_df
        )

    linear_terms = [
        expr * float(coef)
        for expr, coef in zip(feature_cols.values(), model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(linear_terms, F.lit(model.intercept))))

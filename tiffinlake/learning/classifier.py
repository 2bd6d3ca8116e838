"""Logistic regression on column expressions, with target encoding for categorical features."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions.numbers import zero_if_null, total
from tiffinlake.operators.joins import lookup
from tiffinlake.storage.scratch import materialize

log = logging.getLogger(__name__)

_NUM_FOLDS = 5
_RIDGE_PENALTY = 1e-3
# Weights are rounded so that floating-point summation order cannot change a prediction.
_WEIGHT_DECIMALS = 6


def fit_predict_probability(
    df: DataFrame,
    label: Column,
    name: str,
    measures: Sequence[Column] = (),
    categories: Sequence[tuple[str, float]] = (),
    max_iterations: int = 100,
) -> DataFrame:
    """Train on rows with a 0/1 `label` and return the unlabelled rows with predicted probabilities.

    `measures` are finite numeric features; nulls are imputed as 0. `categories` pairs each
    categorical column with its smoothing strength: the sample count at which a category's own rate
    has the same weight as the prior. If the training data has fewer than two classes, every row
    gets the prior. Logs a warning if the fit has not converged after `max_iterations`. The first
    column must identify the row, as it is hashed to assign folds.
    """
    columns = df.columns
    fold = F.when(label.isNotNull(), F.pmod(F.xxhash64(columns[0]), F.lit(_NUM_FOLDS)))
    df = materialize(df.withColumns({"_label": label.cast("double"), "_fold": fold}))
    num_labelled, num_positive = df.select(F.count("_label"), total("_label")).first()
    prior = (num_positive + 1) / (num_labelled + 2)

    probability = F.lit(prior)
    encoded_df = df
    if 0 < num_positive < num_labelled:
        features = [zero_if_null(measure.cast("double")) for measure in measures]
        for category, smoothing in categories:
            encoded_df = _with_target_encoding(
                encoded_df, df, category, prior, smoothing
            )
            features.append(F.col(f"_{category}_odds"))
        probability = _fit(encoded_df.dropna(subset="_label"), features, max_iterations)
    unlabelled_df = encoded_df.where(F.isnull("_label"))
    return unlabelled_df.select(*columns, probability.alias(name))


def _with_target_encoding(
    df: DataFrame, source_df: DataFrame, category: str, prior: float, smoothing: float
) -> DataFrame:
    """Target-encode a column as smoothed log-odds, using out-of-fold counts for training rows.

    Leave-one-out encoding would shift each row's rate by its own label, causing target leakage.
    """
    fold_aggs = [
        F.count("_label").alias("_own_seen"),
        total("_label").alias("_own_hits"),
    ]
    fold_stats_df = materialize(
        source_df.dropna(subset="_label").groupBy(category, "_fold").agg(*fold_aggs)
    )
    total_aggs = [F.sum("_own_seen").alias("_seen"), F.sum("_own_hits").alias("_hits")]
    smoothed_positives = (
        zero_if_null("_hits") - zero_if_null("_own_hits") + smoothing * prior
    )
    smoothed_count = zero_if_null("_seen") - zero_if_null("_own_seen") + smoothing
    with_totals_df = lookup(
        df, fold_stats_df.groupBy(category).agg(*total_aggs), [category]
    )
    return (
        lookup(with_totals_df, fold_stats_df, [category, "_fold"])
        .withColumn(
            f"_{category}_odds",
            F.log(smoothed_positives / (smoothed_count - smoothed_positives)),
        )
        .drop("_seen", "_hits", "_own_seen", "_own_hits")
    )


def _fit(
    labelled_df: DataFrame, features: Sequence[Column], max_iterations: int
) -> Column:
    """Fit the model and return it as a column expression, so scoring runs in generated code."""
    materialized_df = materialize(
        labelled_df.select("_label", F.array(*features)).toDF("label", "features")
    )
    train_df = materialized_df.withColumn("features", array_to_vector("features"))
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, maxIter=max_iterations, tol=1e-5
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "the regression has not converged after %d iterations", max_iterations
        )
    logit = F.lit(round(model.intercept, _WEIGHT_DECIMALS))
    for feature, weight in zip(features, model.coefficients.toArray().tolist()):
        logit += feature * round(weight, _WEIGHT_DECIMALS)
    return 1 / (1 + F.exp(-logit))

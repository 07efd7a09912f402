"""Tests for feature preprocessing and individual models, using NumPy references and holdout data."""

import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, floor, format_string, lit, sin, when

from reelcast.config import HOLDOUT
from reelcast.features.inputs import CATEGORICAL_FEATURES, PRODUCTION_FEATURES
from reelcast.functions.revenue import BUDGET, PREDICTED, REVENUE
from reelcast.modeling.candidates import (
    CLASSIFIERS,
    REGRESSORS,
    get_feature_vector_size,
)
from reelcast.modeling.folds import prepare_folds
from reelcast.modeling.preparation import compute_category_encoding
from reelcast.modeling.splits import evaluate_median_baseline
from reelcast.modeling.tasks import BLOCKBUSTER_TASK, PROFITABILITY_TASK
from reelcast.operators.integrity import DataError
from reelcast.session import run_concurrently
from tests import brute_force
from tests.support import make_film, make_films_df

SMALL_FOREST = REGRESSORS["random_forest"].with_settings(numTrees=10)


@pytest.fixture(scope="module")
def odd_features(features):
    """Edge-case features: one all-null in training, one constant, and an unseen language in 2024."""
    is_2024 = col("release_year") == 2024
    return features.withColumns(
        {
            "runtime_minutes": when(is_2024, col("runtime_minutes")),
            "original_language": when(is_2024, "new").otherwise(
                col("original_language")
            ),
        }
    )


@pytest.fixture(scope="module")
def fold(odd_features):
    return prepare_folds(odd_features, [HOLDOUT])[0]


def preprocess_with_pandas(features):
    films_pdf = features.orderBy("film_id").toPandas()
    train_mask = (films_pdf["release_year"] <= HOLDOUT.train_end).to_numpy()
    numeric_pdf = films_pdf[
        [n for n in PRODUCTION_FEATURES if n not in CATEGORICAL_FEATURES]
    ].astype(float)
    numeric_pdf = numeric_pdf.fillna(numeric_pdf[train_mask].median().fillna(0))
    columns = [
        (numeric_pdf - numeric_pdf[train_mask].mean())
        / numeric_pdf[train_mask].std(ddof=0).replace(0, 1)
    ]
    for name in CATEGORICAL_FEATURES:
        imputed = films_pdf[name].fillna(films_pdf[name][train_mask].mode()[0])
        columns += [
            imputed == category for category in sorted(set(imputed[train_mask]))
        ]
    return films_pdf, train_mask, pd.concat(columns, axis=1).to_numpy(float)


def column(df, name):
    return np.array([row[0] for row in df.orderBy("film_id").select(name).collect()])


def test_feature_without_training_values_has_only_unseen_categories(spark):
    films = [
        make_film(1, "2021-01-01"),
        make_film(2, "2022-01-01", original_language="en"),
    ]
    films = make_films_df(spark, *films, make_film(3, "2022-01-01"))
    encoding_df = compute_category_encoding(films, inputs=["original_language"])
    assert encoding_df.collect() == [
        (2021, "original_language", "en", 0, 1, False, None)
    ]


def test_ridge_matches_closed_form_solution(odd_features, fold):
    films_pdf, train_mask, feature_matrix = preprocess_with_pandas(odd_features)
    non_constant_features = feature_matrix[
        :, np.ptp(feature_matrix[train_mask], axis=0) > 0
    ]
    assert column(fold.validation, "features") == pytest.approx(
        non_constant_features[~train_mask], abs=1e-9
    )

    weights = brute_force.fit_ridge(
        feature_matrix[train_mask], np.log1p(films_pdf[REVENUE][train_mask]), penalty=10
    )
    expected_log = brute_force.add_intercept(feature_matrix[~train_mask]) @ weights
    forecast_df = fold.forecast(fold.fit(REGRESSORS["ridge"]))
    assert column(forecast_df, "log_prediction") == pytest.approx(
        expected_log, abs=1e-8
    )
    expected_usd = np.expm1(expected_log).clip(
        0, 2 * films_pdf[REVENUE][train_mask].max()
    )
    assert column(forecast_df, PREDICTED) == pytest.approx(expected_usd, rel=1e-8)


def test_concurrent_logistic_fits_run_pca_serially(spark, fold, monkeypatch):
    original_fit, lock = PCA.fit, threading.Lock()

    def fit_exclusively(pca, df):
        assert lock.acquire(blocking=False)
        model = original_fit(pca, df)
        lock.release()
        return model

    monkeypatch.setattr(PCA, "fit", fit_exclusively)
    candidate = CLASSIFIERS["logistic_regression"].with_settings(maxIter=1)
    run_concurrently(spark, [lambda: fold.fit(candidate, BLOCKBUSTER_TASK)] * 3)


def test_forest_is_independent_of_row_order_future_films_and_parallelism(
    odd_features, many_partitions, monkeypatch
):
    monkeypatch.setattr("reelcast.modeling.folds.PARTITION_COST_ROWS", 50)
    (fold,) = prepare_folds(odd_features, [HOLDOUT])
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    perturbed_df = odd_features.where("release_year != 2024").repartition(5, "title")
    (perturbed_fold,) = prepare_folds(perturbed_df, [HOLDOUT])
    first, second = (
        column(perturbed_fold.forecast(f.fit(SMALL_FOREST)), PREDICTED)
        for f in (fold, perturbed_fold)
    )
    assert first == pytest.approx(second, rel=1e-9)


def make_step_function_df(spark, *levels):
    """Build 40 rows per label level, with a single feature that identifies the level."""
    step = floor(col("id") / 40).cast("int")
    return spark.range(40 * len(levels)).select(
        array_to_vector(array(step)).alias("features"),
        lit(list(levels))[step].alias("label"),
    )


def predictions(model, df):
    return sorted({row.prediction for row in model.transform(df).collect()})


@pytest.mark.parametrize("size", [900, 30_000])
def test_forest_depth_is_independent_of_row_count(spark, size):
    df = spark.range(size).select(
        array_to_vector(array("id")).alias("features"), sin("id").alias("label")
    )
    assert SMALL_FOREST.with_settings(numTrees=1).fit(df, size).getMaxDepth() == 5


def test_high_cardinality_feature_produces_sparse_vectors(spark):
    films_df = spark.range(7_000).select(
        col("id").alias("film_id"),
        expr("make_date(if(id < 6000, 2020, 2023), 1, 1)").alias("release_date"),
        format_string("language %d", col("id") % 5_000).alias("original_language"),
        (col("id") % 97 + 1.0).alias(BUDGET),
        (col("id") % 97 * 3 + 1.0).alias(REVENUE),
        (col("id") % 97 > 50).cast("int").alias("profitable"),
    )
    (wide_fold,) = prepare_folds(films_df, [HOLDOUT], [BUDGET, "original_language"])
    vector = wide_fold.training.first().features
    assert (vector.size, len(vector.indices)) == (5_001, 2)
    forecast_df = wide_fold.forecast(
        wide_fold.fit(SMALL_FOREST.with_settings(numTrees=2))
    )
    assert forecast_df.corr(PREDICTED, REVENUE) > 0.8
    logistic_model = wide_fold.fit(
        CLASSIFIERS["logistic_regression"].with_settings(maxIter=5), PROFITABILITY_TASK
    )
    assert get_feature_vector_size(logistic_model) == 5_001


def test_class_balancing_requires_both_classes(spark):
    with pytest.raises(DataError, match="both classes"):
        CLASSIFIERS["logistic_regression"].fit(
            make_step_function_df(spark, 1.0, 1.0), 80
        )

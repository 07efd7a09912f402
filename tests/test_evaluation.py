"""Tests for classifier metrics, calibration, thresholds and delivery validation."""

import json
from pathlib import Path

import numpy as np
import pytest
from reelcast.evaluation.delivery import reconcile_forecasts, validate_delivery
from reelcast.functions.revenue import LOWER, PREDICTED, REVENUE, UPPER
from reelcast.operators.integrity import DataError
from reelcast.operators.lineage import create_local_table
from reelcast.sources.schemas import FORECASTS_SCHEMA
from tests.support import make_film, make_films_df, make_df

SCORES_SCHEMA = (
    "task string, model_name string, train_end int, actual int, probability double"
)
NAN = float("nan")


def make_scores_df(spark, models, *extra_rows):
    rows = [
        ("task", name, 2015, int(label), float(score))
        for name, (labels, scores) in models.items()
        for label, score in zip(labels, scores)
    ]
    return make_df(spark, SCORES_SCHEMA, [*rows, *extra_rows])


@pytest.fixture(scope="module")
def models():
    rng = np.random.default_rng(3)
    uniform_scores = rng.random(4000)
    labels = (rng.random(4000) < uniform_scores).astype(int)
    return {
        "smooth": (labels, uniform_scores),
        "tied": (labels, uniform_scores.round(1)),
        "reversed": (1 - labels, uniform_scores),
        "separable": ((uniform_scores > 0.5).astype(int), uniform_scores),
        "rare": (
            (rng.random(4000) < uniform_scores**8 / 20).astype(int),
            uniform_scores**60,
        ),
        "crowded": (labels, 0.5 + uniform_scores * 1e-7),
        "constant": (np.array([0, 0, 1]), np.full(3, 0.3)),
    }


def forecast(version, **changed):
    defaults = {
        "film_id": 1,
        "title": "A",
        "release_year": 2022,
        "blockbuster_probability": 0.1,
    }
    amounts = {REVENUE: 120.0, PREDICTED: 100.0, LOWER: 0.0, UPPER: 200.0}
    return {"model_version": version, **defaults, **amounts, **changed}


def test_each_invalid_forecast_fails_the_corresponding_check(spark):
    shared_overrides = {
        "sound": {},
        "interval": {LOWER: 150.0},
        "probability": {"blockbuster_probability": 1.2},
        "test_years": {"release_year": 2021},
        "finite": {PREDICTED: NAN},
    }
    saved = [
        forecast(version, **overrides)
        for version, overrides in shared_overrides.items()
    ]
    published = [
        *saved,
        forecast("values", **{PREDICTED: 101.0}),
        forecast("forecast_keys"),
    ]
    published += [
        forecast("published_titles", title="a"),
        forecast("cent", **{UPPER: 200.01}),
    ]
    saved += map(
        forecast,
        ["values", "forecast_keys", "forecast_keys", "published_titles", "cent"],
    )
    saved.append(forecast("population"))
    saved, published = (
        create_local_table(spark, rows, FORECASTS_SCHEMA) for rows in (saved, published)
    )

    report = validate_delivery(
        make_films_df(spark, make_film(1, title="A")), saved, published
    ).collect()
    invalid_versions = {row.model_version for row in report} - {"sound", "cent"}
    assert {
        (row.model_version, row.check_name) for row in report if not row.passed
    } == {
        *zip(invalid_versions, invalid_versions),
        ("population", "published_keys"),
    }
    assert {
        (row.model_version, row.issue)
        for row in reconcile_forecasts(saved, published).collect()
    } == {
        ("finite", PREDICTED),
        ("values", PREDICTED),
        ("forecast_keys", "repeated_key"),
        ("published_titles", "title"),
        ("population", "not_published"),
    }


def test_validation_error_names_failed_check_or_missing_column(spark):
    films_df = make_films_df(spark, make_film(1, title="A"))
    bad_interval_df = create_local_table(
        spark, [forecast("v1", **{LOWER: 150.0})], FORECASTS_SCHEMA
    )
    with pytest.raises(DataError, match="Check interval failed"):
        validate_delivery(films_df, bad_interval_df, bad_interval_df, gate=True)
    with pytest.raises(DataError, match="lacks required columns: title"):
        validate_delivery(films_df, bad_interval_df, bad_interval_df.drop("title"))


@pytest.mark.parametrize(
    "features, check",
    [
        ([make_film(1), make_film(1)], "feature_keys"),
        ([make_film(1), make_film(2)], "feature_population"),
        ([make_film(1, title="B")], "feature_titles"),
    ],
)
def test_feature_table_must_match_the_films(spark, features, check):
    valid_df = create_local_table(spark, [forecast("v1")], FORECASTS_SCHEMA)
    with pytest.raises(DataError, match=check):
        validate_delivery(
            make_films_df(spark, make_film(1)),
            valid_df,
            valid_df,
            make_films_df(spark, *features),
        )

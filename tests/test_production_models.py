"""Holdout accuracy of the model queries with production settings on the supplied tables."""

from pathlib import Path

import numpy as np
import pytest

from reelcast.functions.revenue import PREDICTED, REVENUE
from reelcast.modeling import queries
from reelcast.plans.full_analysis import full_analysis_run

slow = pytest.mark.slow


@pytest.fixture(scope="module")
def baseline(spark, data_dir):
    """Return the holdout MAE and mean validation-fold MAE of the training-median baseline."""
    backtest_rows = (
        queries.median_baseline_backtest(spark, data_dir).orderBy("train_end").collect()
    )
    return {
        "holdout": backtest_rows[-1].mae_usd,
        "folds": np.mean([row.mae_usd for row in backtest_rows[:-1]]),
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.forest_revenue_model,
        queries.boosted_revenue_model,
    ],
)
def test_revenue_models_outperform_median_baseline(spark, data_dir, baseline, query):
    predictions = query(spark, data_dir).toPandas()
    assert (
        predictions[PREDICTED] - predictions[REVENUE]
    ).abs().mean() < 0.9 * baseline["holdout"]
    assert (
        np.corrcoef(np.log1p(predictions[PREDICTED]), np.log1p(predictions[REVENUE]))[
            0, 1
        ]
        > 0.45
    )


@slow
@pytest.mark.parametrize(
    "query, name, models",
    [
        (queries.feature_ablation, "experiment", 46),
        (queries.feature_stability, "model_name", 2),
    ],
)
def test_feature_study_models_outperform_median_baseline(
    spark, data_dir, baseline, query, name, models
):
    mean_mae = query(spark, data_dir).toPandas().groupby(name)["mae_usd"].mean()
    assert len(mean_mae) == models and (mean_mae < baseline["folds"]).all()


@slow
def test_full_analysis_selects_model_with_lowest_validation_mae(spark, data_dir):
    results = full_analysis_run(spark, data_dir).toPandas()
    mean_mae = (
        results.query("candidate != 'selected'").groupby("candidate")["mae_usd"].mean()
    )
    selected = results.query("candidate == 'selected' and task == 'Regression'")[
        "model_name"
    ]
    assert (len(results), selected.item()) == (12, mean_mae.idxmin())

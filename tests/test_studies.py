"""Feature ablation, stability and comparison studies, run with small models."""

import statistics

import pytest
from pyspark.sql.functions import col, when
from reelcast.functions.revenue import REVENUE
from reelcast.modeling.feature_studies import (
    ALL_EXPERIMENTS,
    GROUP_EXPERIMENTS,
    STUDY_FOREST,
    run_ablation,
    run_stability,
)
from tests.support import assert_same_rows, index_by_key, read_csv_rows

SMALL_FOREST = STUDY_FOREST.with_settings(numTrees=8)


def test_experiments_cover_every_feature_group_and_feature():
    assert len(ALL_EXPERIMENTS) == 46
    assert list(map(len, GROUP_EXPERIMENTS.values())) == [
        38,
        35,
        13,
        30,
        33,
        34,
        33,
        14,
    ]


def test_ablation_identifies_important_features(features, folder):
    experiments = {
        "calendar_only": ["release_month", "release_season"],
        "without_is_sequel": ALL_EXPERIMENTS["without_is_sequel"],
    }
    summary = index_by_key(
        run_ablation(features, folder, experiments, SMALL_FOREST), "experiment"
    )
    mae_change = {name: row.mae_change_usd for name, row in summary.items()}
    assert mae_change["full_model"] == 0
    assert mae_change["calendar_only"] > abs(mae_change["without_is_sequel"])

    fold_results = read_csv_rows(f"{folder}/feature_ablation_results")
    validation_count = features.filter("release_year BETWEEN 2016 AND 2021").count()
    for name, row in summary.items():
        fold_maes = [
            float(fold["mae_usd"])
            for fold in fold_results
            if fold["experiment"] == name
        ]
        assert (len(fold_maes), row.validation_rows) == (3, validation_count)
        assert row.mae_usd == pytest.approx(statistics.fmean(fold_maes))
    single_feature_results = read_csv_rows(f"{folder}/single_feature_ablation")
    assert [row["experiment"] for row in single_feature_results] == [
        "without_is_sequel"
    ]


def test_stability_has_no_leakage_from_test_years(features, folder):
    corrupted_revenue = when(col("release_year") > 2021, 1e15).otherwise(col(REVENUE))
    results = run_stability(
        features.withColumn(REVENUE, corrupted_revenue), folder, SMALL_FOREST
    ).collect()
    expected_df = run_stability(
        features.filter("release_year <= 2021"), folder, SMALL_FOREST
    )
    assert len(results) == len(read_csv_rows(folder)) == 6
    assert_same_rows(results, expected_df.collect())

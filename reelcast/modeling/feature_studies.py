"""Feature ablation and stability studies using a fixed random forest on development years only."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from reelcast.config import ROLLING_FOLDS, Split
from reelcast.features.inputs import (
    ALL_FEATURES,
    PRODUCTION_FEATURES,
    ROLES,
    history_feature_name,
    history_feature_names,
)
from reelcast.modeling.backtest import Trial, backtest
from reelcast.modeling.candidates import REGRESSORS, Candidate
from reelcast.modeling.folds import prepare_folds
from reelcast.operators.lineage import checkpoint
from reelcast.sources.text_formats import REPORT_DECIMALS, write_csv

STUDY_FOREST = REGRESSORS["random_forest"].with_settings(numTrees=120)
FULL_MODEL = "full_model"


def _inputs_excluding(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in ALL_FEATURES if name not in excluded)


GROUP_EXPERIMENTS = {
    FULL_MODEL: ALL_FEATURES,
    "recommended_reduced_model": PRODUCTION_FEATURES,
    "basic_features_only": ALL_FEATURES[: ALL_FEATURES.index("is_sequel")],
    "without_franchise_history": _inputs_excluding(*history_feature_names("franchise")),
    "without_director_history": _inputs_excluding(*history_feature_names("director")),
    "without_company_history": _inputs_excluding(
        *history_feature_names("production_company")
    ),
    "without_cast_history": _inputs_excluding(*history_feature_names("cast")),
    "budget_and_history": (
        "budget_usd",
        "log_budget_usd",
        *(
            history_feature_name(role, metric)
            for role in ROLES
            for metric in ("movie_count", "avg_revenue", "success_rate")
        ),
    ),
}
LEAVE_ONE_OUT_EXPERIMENTS = {
    f"without_{name}": _inputs_excluding(name) for name in ALL_FEATURES
}
ALL_EXPERIMENTS = {**GROUP_EXPERIMENTS, **LEAVE_ONE_OUT_EXPERIMENTS}


def compare_input_sets(
    features: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    candidate: Candidate = STUDY_FOREST,
    splits: Sequence[Split] = ROLLING_FOLDS,
) -> DataFrame:
    """Return a candidate's error metrics per feature set and split, using uncapped predictions."""
    folds = prepare_folds(features, splits, ALL_FEATURES)
    trials = [
        Trial(name, candidate, feature_cols)
        for name, feature_cols in feature_sets.items()
    ]
    return backtest(trials, [replace(fold, cap_usd=None) for fold in folds])


def run_ablation(
    features: DataFrame,
    output_dir: str,
    experiments: Mapping[str, Sequence[str]] = ALL_EXPERIMENTS,
    candidate: Candidate = STUDY_FOREST,
) -> DataFrame:
    """Write and return each experiment's mean metrics and MAE change relative to the full model."""
    fold_metrics_df = compare_input_sets(
        features, {FULL_MODEL: ALL_FEATURES, **experiments}, candidate
    )
    fold_metrics_df = fold_metrics_df.withColumnRenamed("model_name", "experiment")
    mean_metrics_df = fold_metrics_df.groupBy("experiment", "feature_count").agg(
        F.sum("validation_rows").alias("validation_rows"),
        *[avg(name).alias(name) for name in ("mae_usd", "rmse_usd", "r2")],
    )
    # Checkpoint because recomputing a floating-point mean could change its last bit.
    mean_metrics_df = checkpoint(mean_metrics_df)
    baseline_mae = (
        mean_metrics_df.filter(col("experiment") == FULL_MODEL).first().mae_usd
    )
    summary_df = mean_metrics_df.withColumn(
        "mae_change_usd", col("mae_usd") - baseline_mae
    )
    leave_one_out_df = summary_df.filter(
        col("experiment").isin(*LEAVE_ONE_OUT_EXPERIMENTS)
    )

    reports = {
        "feature_ablation_results": fold_metrics_df.orderBy("mae_usd"),
        "feature_ablation_summary": summary_df.orderBy("experiment"),
        "single_feature_ablation": leave_one_out_df.orderBy(desc("mae_change_usd")),
    }
    for name, report_df in reports.items():
        write_csv(report_df, f"{output_dir}/{name}", REPORT_DECIMALS)
    return summary_df


def run_stability(
    features: DataFrame, output_path: str, candidate: Candidate = STUDY_FOREST
) -> DataFrame:
    """Write and return per-fold error metrics for the full and production feature sets."""
    feature_sets = {FULL_MODEL: ALL_FEATURES, "reduced_model": PRODUCTION_FEATURES}
    results_df = compare_input_sets(features, feature_sets, candidate)
    results_df = results_df.select(
        "split", *results_df.drop("split", "feature_count").columns
    )
    write_csv(
        results_df.orderBy("train_end_year", "model_name"), output_path, REPORT_DECIMALS
    )
    return results_df

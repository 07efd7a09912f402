"""Modeling jobs that run on the films table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.config import HOLDOUT
from reelcast.features.inputs import ALL_FEATURES
from reelcast.features.static import with_static_features
from reelcast.features.table import with_model_inputs
from reelcast.functions.revenue import BUDGET, PREDICTED, REVENUE
from reelcast.modeling import feature_studies, preparation, splits
from reelcast.modeling.candidates import CLASSIFIERS, REGRESSORS
from reelcast.modeling.folds import prepare_folds
from reelcast.modeling.tasks import BLOCKBUSTER_TASK, PROFITABILITY_TASK, REVENUE_TASK
from reelcast.session import new_work_dir
from reelcast.sources.tables import load, table_path, write_table


def materialize_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and write it to storage, since training scans it many times."""
    films_df = with_model_inputs(load(spark, data_dir, "films")).select(
        "film_id",
        "title",
        "release_date",
        "genres",
        REVENUE,
        "profitable",
        *ALL_FEATURES
    )
    return write_table(films_df, new_work_dir(spark, "model_inputs"))


def rolling_fold_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and labels in the training and validation sets of each temporal split."""
    return splits.summarize_splits(load(spark, data_dir, "films"))


def median_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the training-median baseline on each split."""
    return splits.evaluate_median_baseline(load(spark, data_dir, "films"))


def fold_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's median imputation and scaling parameters for numeric features."""
    return preparation.compute_numeric_scaling(
        materialize_model_inputs(spark, data_dir)
    ).drop("varies")


def fold_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's categorical imputation and one-hot encoding, including unseen categories."""
    return preparation.compute_category_encoding(
        with_static_features(load(spark, data_dir, "films"))
    )


def _forecast_holdout(
    spark: SparkSession, data_dir: str, regressor_name: str, *extra_cols: str
) -> DataFrame:
    (fold,) = prepare_folds(materialize_model_inputs(spark, data_dir), [HOLDOUT])
    forecast_df = fold.forecast(fold.fit(REGRESSORS[regressor_name]))
    return forecast_df.select("film_id", REVENUE, PREDICTED, *extra_cols)


def ridge_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts from ridge regression on log revenue."""
    return _forecast_holdout(spark, data_dir, "ridge", "log_prediction")


def forest_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts from a random forest on log revenue."""
    return _forecast_holdout(spark, data_dir, "random_forest")


def boosted_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts from gradient boosting on log revenue with an outlier-robust loss."""
    return _forecast_holdout(spark, data_dir, "gradient_boosting")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in validation error from dropping each feature group and each feature."""
    features_df = materialize_model_inputs(spark, data_dir)
    return feature_studies.run_ablation(features_df, new_work_dir(spark, "ablation"))


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full and production feature sets on each development fold."""
    features_df = materialize_model_inputs(spark, data_dir)
    return feature_studies.run_stability(features_df, new_work_dir(spark, "stability"))

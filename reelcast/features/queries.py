"""Feature jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from reelcast.features.drift import compute_psi
from reelcast.features.history import franchise_records, with_track_records
from reelcast.features.inputs import (
    ALL_FEATURES,
    STATIC_FEATURE_COLUMNS,
    PRODUCTION_FEATURES,
    history_feature_names,
)
from reelcast.features.parity import check_parity
from reelcast.features.static import with_budget_category, with_static_features
from reelcast.features.table import (
    run_feature_build,
    run_feature_refresh,
    with_model_inputs,
)
from reelcast.functions.revenue import REVENUE
from reelcast.operators.lineage import checkpoint
from reelcast.session import run_concurrently, new_work_dir
from reelcast.sources.tables import compact_table, load, write_table

MEDIAN_RELATIVE_ERROR = 0.01


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's calendar, genre, list-size, franchise and budget features."""
    feature_cols = [name for name in STATIC_FEATURE_COLUMNS if name != "is_sequel"]
    films = with_static_features(load(spark, data_dir, "films"))
    return films.select("film_id", *feature_cols, "roi_simple")


def budget_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's exact budget quartile."""
    return with_budget_category(load(spark, data_dir, "films")).select(
        "film_id",
        "band_index",
        col("band_low").alias("band_low_usd"),
        col("band_high").alias("band_high_usd"),
        "budget_category",
    )


def _select_role_history(
    spark: SparkSession, data_dir: str, role: str, *extra_cols: str
) -> DataFrame:
    films = with_track_records(load(spark, data_dir, "films"), roles=[role])
    return films.select("film_id", *history_feature_names(role), *extra_cols)


def director_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's director history features, using strictly earlier releases."""
    return _select_role_history(spark, data_dir, "director")


def franchise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's franchise history and sequel flag, using strictly earlier releases."""
    return _select_role_history(spark, data_dir, "franchise", "is_sequel")


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history features aggregated over each film's production companies."""
    return _select_role_history(spark, data_dir, "production_company")


def cast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history features aggregated over each film's top-billed cast."""
    return _select_role_history(spark, data_dir, "cast")


def approx_franchise_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each film's prior franchise median from revenues rounded to within 1%."""
    films = load(spark, data_dir, "films")
    franchise_features = franchise_records(films, median_error=MEDIAN_RELATIVE_ERROR)
    return films.join(franchise_features, "film_id", "left").select(
        "film_id",
        zeroifnull("franchise_previous_movie_count").alias(
            "franchise_previous_movie_count"
        ),
        col("franchise_previous_median_revenue").alias("median_revenue_estimate"),
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return each film's features, outcomes and budget category."""
    features = run_feature_build(
        load(spark, data_dir, "films"), new_work_dir(spark, "features")
    )
    return features.select(
        "film_id", *ALL_FEATURES, REVENUE, "profitable", "roi_simple", "budget_category"
    )


def feature_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and serving values of each feature across all films."""
    return check_parity(load(spark, data_dir, "films"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index per feature and year after the development period."""
    features = with_model_inputs(load(spark, data_dir, "films"))
    return compute_psi(
        checkpoint(features.select("release_date", *PRODUCTION_FEATURES))
    )

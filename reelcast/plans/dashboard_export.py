"""Export all dashboard tables in a single run so that the dashboard's pages are consistent."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelcast.analysis import dashboard, overview, summaries
from reelcast.config import BLOCKBUSTER_THRESHOLD_USD, HOLDOUT, Split
from reelcast.evaluation.errors import VERSION
from reelcast.evaluation.scorecards import revenue_scorecard
from reelcast.operators.lineage import checkpoint
from reelcast.session import run_concurrently, new_work_dir
from reelcast.sources.tables import load, write_table
from reelcast.sources.text_formats import write_csv


def build_headline_metrics(
    films: DataFrame, forecasts: DataFrame, holdout: Split = HOLDOUT
) -> DataFrame:
    """Return one row of dashboard header metrics for the latest model version."""
    return revenue_scorecard(
        dashboard.filter_latest_model_version(forecasts), films, holdout
    ).select(
        VERSION,
        films.agg(count("*")).scalar().alias("film_count"),
        lit(holdout.validation_years).alias("test_period"),
        col("movie_count").alias("test_film_count"),
        col("mae_usd").alias("test_mae_usd"),
        "baseline_mae_usd",
        "mae_improvement_pct",
        "interval_coverage",
        lit(BLOCKBUSTER_THRESHOLD_USD).alias("blockbuster_threshold_usd"),
    )


def run_dashboard_export(
    films: DataFrame, forecasts: DataFrame, output_dir: str
) -> DataFrame:
    """Write per-film tables as Parquet and chart tables as CSV, and return the headline metrics.

    The headline table is written last, so it serves as the export's completion marker.
    """

    def build_film_details() -> DataFrame:
        titles = dashboard.with_display_title(films).select("film_id", "display_title")
        return dashboard.build_film_explorer(films, forecasts).join(titles, "film_id")

    def export_table(
        name: str, write_fn: Callable, build_fn: Callable[[], DataFrame]
    ) -> None:
        write_fn(build_fn(), f"{output_dir}/{name}")

    table_specs = [
        ("films", write_table, build_film_details),
        ("film_genres", write_table, partial(dashboard.genre_links, films)),
        ("film_peers", write_table, partial(dashboard.peer_comparison, films)),
        (
            "financial_overview",
            write_csv,
            partial(overview.financial_indicators, films),
        ),
        (
            "budget_revenue_density",
            write_csv,
            partial(overview.budget_revenue_grid, films),
        ),
        ("roi_box_stats", write_csv, partial(summaries.return_boxes, films)),
    ]
    run_concurrently(
        films.sparkSession, [partial(export_table, *spec) for spec in table_specs]
    )
    headline_metrics = checkpoint(build_headline_metrics(films, forecasts))
    write_csv(headline_metrics, f"{output_dir}/headline")
    return headline_metrics


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard tables for a data directory and return the headline metrics."""
    films = load(spark, data_dir, "films")
    forecasts = load(spark, data_dir, "forecasts")
    return run_dashboard_export(films, forecasts, new_work_dir(spark, "dashboard"))

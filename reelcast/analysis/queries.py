"""Entry points that run the descriptive analysis jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.analysis import dashboard, estimates, overview, quality, summaries
from reelcast.analysis.findings import run_descriptive_report
from reelcast.features.history import with_track_records
from reelcast.session import new_work_dir
from reelcast.sources.schemas import FILM_COLUMNS, FILMS_SCHEMA
from reelcast.sources.tables import load
from reelcast.sources.text_formats import read_csv, write_csv


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the films table's data quality profile as JSON and return it as a single row."""
    films = load(spark, data_dir, "films")
    return quality.run_quality_report(films, new_work_dir(spark, "quality_report"))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of null or empty values for each column of the films table."""
    return quality.count_missing_by_column(load(spark, data_dir, "films"))


def films_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the films table to CSV and read it back as the downstream stage would."""
    path = new_work_dir(spark, "films_csv")
    write_csv(load(spark, data_dir, "films").select(*FILM_COLUMNS), path)
    return read_csv(spark, path, FILMS_SCHEMA)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all summary tables and return the headline findings on seasons and genres."""
    return run_descriptive_report(
        load(spark, data_dir, "films"), new_work_dir(spark, "summaries")
    )


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, ROI and profitability by release season."""
    return summaries.by_season(load(spark, data_dir, "films"))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres with at least 20 films by median revenue."""
    return summaries.by_genre(load(spark, data_dir, "films"))


def budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, ROI and profitability by budget quartile."""
    return summaries.by_budget(load(spark, data_dir, "films"))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median revenue by audience-rating quartile."""
    return summaries.by_rating(load(spark, data_dir, "films"))


def director_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank directors with at least three films by median revenue."""
    return summaries.by_director(load(spark, data_dir, "films"))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations between the numeric film metrics."""
    return summaries.correlations(load(spark, data_dir, "films"))


def roi_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for ROI by budget quartile."""
    return summaries.return_boxes(load(spark, data_dir, "films"))


def budget_revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale 2D histogram of budget and revenue for each release season."""
    return overview.budget_revenue_grid(load(spark, data_dir, "films"))


def financial_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, budget, ROI and profitability per release year and overall."""
    return overview.financial_indicators(load(spark, data_dir, "films"))


def track_record_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of the franchise, director, company and cast history features by year."""
    return overview.compute_history_coverage(
        with_track_records(load(spark, data_dir, "films"))
    )


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film-to-genre bridge table used by dashboard filters."""
    return dashboard.genre_links(load(spark, data_dir, "films"))


def display_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display title for each film that disambiguates duplicate titles."""
    films = dashboard.with_display_title(load(spark, data_dir, "films"))
    return films.select("film_id", "title", "release_year", "display_title")


def film_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each film's actuals to its saved forecast from the latest model version."""
    return dashboard.build_film_explorer(
        load(spark, data_dir, "films"), load(spark, data_dir, "forecasts")
    )


def film_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each film with all films in the same primary genre and budget quartile."""
    return dashboard.peer_comparison(load(spark, data_dir, "films"))


def approx_financial_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate budget and revenue quantiles, per release year and overall."""
    return estimates.estimate_financial_quantiles(load(spark, data_dir, "films"))


def approx_genre_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median revenue and ROI per genre."""
    return estimates.estimate_genre_medians(load(spark, data_dir, "films"))

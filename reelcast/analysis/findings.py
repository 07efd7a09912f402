"""Descriptive report containing all summary tables and their headline findings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from reelcast.analysis import summaries
from reelcast.functions.revenue import BUDGET
from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import checkpoint
from reelcast.session import run_concurrently
from reelcast.sources.text_formats import write_csv, write_json

SUMMARY_TABLES = {
    "season_summary": summaries.by_season,
    "genre_summary": summaries.by_genre,
    "budget_summary": summaries.by_budget,
    "rating_summary": summaries.by_rating,
    "director_summary": summaries.by_director,
    "spearman_matrix": summaries.correlations,
}


def compute_headline_findings(
    films: DataFrame, seasons: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return one row with the top season by revenue and by ROI, and the top genre by revenue."""
    findings = films.agg(
        count("*").alias("film_count"), count(BUDGET).alias("financial_film_count")
    )
    top_rows = [
        _get_top_row(seasons, "release_season", "median_revenue_usd").toDF(
            "revenue_season", "revenue_season_median_usd", "revenue_season_films"
        ),
        _get_top_row(seasons, "release_season", "median_roi").toDF(
            "roi_season", "roi_season_median", "roi_season_films"
        ),
        _get_top_row(genres, "genre", "median_revenue_usd").toDF(
            "best_genre", "best_genre_median_usd", "best_genre_films"
        ),
    ]
    for top_row in top_rows:
        findings = join_null_safe(findings, top_row, by=[])
    return findings


def _get_top_row(summary: DataFrame, key_col: str, metric_col: str) -> DataFrame:
    candidates = summary.filter(col(metric_col).isNotNull()).select(
        key_col, metric_col, "movie_count"
    )
    return candidates.orderBy(desc(metric_col), key_col).limit(1)


def run_descriptive_report(films: DataFrame, output_dir: str) -> DataFrame:
    """Write every summary table as CSV and the findings as JSON; return the findings."""

    def write_summary(name: str) -> DataFrame:
        table = checkpoint(SUMMARY_TABLES[name](films))
        write_csv(table, f"{output_dir}/{name}")
        return table

    results = run_concurrently(
        films.sparkSession, [partial(write_summary, n) for n in SUMMARY_TABLES]
    )
    tables = dict(zip(SUMMARY_TABLES, results))
    findings = checkpoint(
        compute_headline_findings(
            films, tables["season_summary"], tables["genre_summary"]
        )
    )
    write_json(findings, f"{output_dir}/findings")
    return findings

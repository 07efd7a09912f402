"""Small aggregate tables over all films, for a dashboard's overview page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    log10,
    year,
)

from reelcast.analysis.summaries import ROI
from reelcast.features.inputs import ROLES, history_feature_name
from reelcast.features.static import with_static_features
from reelcast.functions.numbers import to_indicator
from reelcast.functions.revenue import BUDGET, REVENUE, is_blockbuster
from reelcast.operators.quantiles import median, summarize

BINS_PER_LOG10 = 8


def financial_indicators(films: DataFrame) -> DataFrame:
    """Compute totals, medians and rates per release year and overall (``release_period`` "all").

    Films with a null budget are excluded from the budget, ROI and profitability metrics.
    """
    period = explode(array(lit("all"), col("release_year").cast("string")))
    aggregates = {
        "movie_count": count("*"),
        "budgeted_movie_count": count(BUDGET),
        "blockbuster_count": count_if(is_blockbuster()),
        "total_revenue_usd": F.sum(REVENUE),
        "total_budget_usd": F.sum(BUDGET),
        "median_revenue_usd": median(REVENUE),
        "median_budget_usd": median(BUDGET),
        "median_roi": median(ROI),
        "profitability_rate": avg("profitable"),
    }
    films_with_period = with_static_features(films).withColumn("release_period", period)
    return summarize(films_with_period, ["release_period"], aggregates)


def budget_revenue_grid(
    films: DataFrame, cells_per_tenfold: int = BINS_PER_LOG10
) -> DataFrame:
    """Compute a log-scale 2D histogram of budget and revenue for each release season.

    Plotting one point per film does not scale to large tables, so every film with a budget is
    counted in a bin instead. Lower bin edges are inclusive.
    """

    def bin_index(column: str) -> Column:
        return floor(log10(column) * cells_per_tenfold)

    def bin_edges(name: str) -> list[Column]:
        return [
            F.pow(10, (col(name) + offset) / cells_per_tenfold).alias(
                f"{name}_{edge}_usd"
            )
            for offset, edge in enumerate(("from", "to"))
        ]

    return (
        with_static_features(films.filter(isnotnull(BUDGET)))
        .groupBy(
            "release_season",
            bin_index(BUDGET).alias("budget"),
            bin_index(REVENUE).alias("revenue"),
        )
        .agg(count("*").alias("movie_count"))
        .select(
            "release_season", *bin_edges("budget"), *bin_edges("revenue"), "movie_count"
        )
    )


def compute_history_coverage(features: DataFrame) -> DataFrame:
    """Compute history feature coverage and the mean prior film count per release year and role.

    Releases before the dataset's first year are missing, so the earliest films appear to have no
    history. Use this to find the year from which the history features are reliable.
    """
    role_by_column = {history_feature_name(role, "movie_count"): role for role in ROLES}
    has_history = col("earlier_films") > 0
    return (
        features.select(year("release_date").alias("release_year"), *role_by_column)
        .withColumnsRenamed(role_by_column)
        .unpivot("release_year", list(ROLES), "role", "earlier_films")
        .groupBy("release_year", "role")
        .agg(
            count("*").alias("movie_count"),
            count_if(has_history).alias("with_record_count"),
            avg(to_indicator(has_history)).alias("with_record_rate"),
            avg("earlier_films").alias("mean_earlier_films"),
        )
    )

"""Approximate quantiles computed in a single pass using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from reelcast.analysis.summaries import MIN_GENRE_FILMS, ROI, explode_genres
from reelcast.functions.revenue import BUDGET, REVENUE

PERCENTILES = [1, 25, 50, 75, 99]

# The rank error of an estimate is at most value_count / accuracy.
QUANTILE_ACCURACY = 5_000
MEDIAN_ACCURACY = 1_000


def estimate_financial_quantiles(
    films: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the ``PERCENTILES`` of budget and revenue, per release year and overall."""
    period = explode(array(lit("all"), year("release_date").cast("string")))
    amounts = (
        films.select(period.alias("release_period"), BUDGET, REVENUE)
        .unpivot("release_period", [BUDGET, REVENUE], "measure", "amount")
        .filter(col("amount").isNotNull())
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = amounts.groupBy("measure", "release_period").agg(
        count("*").alias("value_count"),
        percentile_approx("amount", probabilities, accuracy).alias("estimates"),
    )
    percentile_map = map_from_arrays(lit(PERCENTILES), "estimates")
    return quantiles.select(
        "*", explode(percentile_map).alias("percent_point", "estimate_usd")
    ).select(
        "measure", "release_period", "percent_point", "value_count", "estimate_usd"
    )


def estimate_genre_medians(
    films: DataFrame, accuracy: int = MEDIAN_ACCURACY, min_films: int = MIN_GENRE_FILMS
) -> DataFrame:
    """Estimate median revenue and ROI for genres with at least ``min_films`` films.

    Film counts and profitability rates are exact.
    """
    return (
        explode_genres(films)
        .groupBy("genre")
        .agg(
            count_if("is_first_mention").alias("movie_count"),
            avg("profitable").alias("profitability_rate"),
            percentile_approx(REVENUE, 0.5, accuracy).alias("median_revenue_usd"),
            percentile_approx(ROI, 0.5, accuracy).alias("median_roi"),
        )
        .filter(col("movie_count") >= min_films)
    )

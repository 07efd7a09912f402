"""Film-level dashboard tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    try_divide,
    when,
    year,
)

from reelcast.analysis.summaries import ROI, explode_genres
from reelcast.features.static import with_budget_category, with_static_features
from reelcast.functions.numbers import is_finite
from reelcast.functions.revenue import (
    BUDGET,
    PREDICTED,
    REVENUE,
    is_blockbuster,
    compute_roi,
)
from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import materialize_lookup_table
from reelcast.operators.ordering import with_preceding_sums
from reelcast.operators.quantiles import median, summarize

PEER_GROUP = ["primary_genre", "budget_category"]


def with_display_title(films: DataFrame) -> DataFrame:
    """Add ``display_title``, disambiguating duplicate titles by year and, if needed, film id.

    Title counts are partially aggregated before the shuffle, and only duplicates are joined back.
    """
    films_with_year = films.withColumn("release_year", year("release_date"))
    duplicate_titles = (
        films_with_year.filter(col("title").isNotNull())
        .groupBy("title", "release_year")
        .agg(count("*").alias("in_year"))
        .withColumn("in_all_years", F.sum("in_year").over(Window.partitionBy("title")))
        .filter(col("in_all_years") > 1)
    )
    display_title = (
        when(isnull("in_year"), col("title"))
        .when(col("in_year") == 1, format_string("%s (%d)", "title", "release_year"))
        .otherwise(format_string("%s (%d, %d)", "title", "release_year", "film_id"))
    )
    return join_null_safe(
        films_with_year, duplicate_titles, ["title", "release_year"], "left"
    ).select(*films_with_year.columns, display_title.alias("display_title"))


def genre_links(films: DataFrame) -> DataFrame:
    """Return a bridge table with one row per film and listed genre, for filtering by genre."""
    return explode_genres(films).select(
        "film_id", "genre_no", "genre", "release_year", REVENUE
    )


def filter_latest_model_version(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with the lexicographically greatest ``model_version``."""
    return forecasts.filter(
        col("model_version") == forecasts.agg(F.max("model_version")).scalar()
    )


def build_film_explorer(films: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each film's actuals to the latest model version's forecast, which is null if unscored."""
    predictions = (
        filter_latest_model_version(forecasts)
        .filter(is_finite(PREDICTED))
        .groupBy("film_id")
        .agg(F.min(PREDICTED).alias(PREDICTED))
    )
    return films.join(predictions, "film_id", "left").select(
        "film_id",
        "title",
        year("release_date").alias("release_year"),
        BUDGET,
        REVENUE,
        "profitable",
        compute_roi().alias("net_return_multiple"),
        is_blockbuster().alias("is_blockbuster"),
        isnotnull(PREDICTED).alias("is_scored"),
        PREDICTED,
        (col(PREDICTED) - col(REVENUE)).alias("signed_error_usd"),
    )


def peer_comparison(films: DataFrame) -> DataFrame:
    """Compare each film with all films in the same primary genre and budget quartile.

    The peer group includes the film itself, and films with a null budget form a separate group per
    genre. The percentile is the percentage of peers with lower revenue, with ties counted as half.
    Peers include later releases, so using this output as model features would cause data leakage.
    """
    film_metrics = with_budget_category(with_static_features(films)).select(
        "film_id",
        "title",
        "release_year",
        *PEER_GROUP,
        REVENUE,
        ROI,
        "vote_average",
        "profitable"
    )
    aggregates = {
        "peer_count": count("*"),
        "peer_median_revenue_usd": median(REVENUE),
        "peer_median_roi": median(ROI),
        "peer_avg_rating": avg("vote_average"),
        "peer_profitability_rate": avg("profitable"),
    }
    peer_stats = materialize_lookup_table(
        summarize(film_metrics, PEER_GROUP, aggregates)
    )
    tie_counts = film_metrics.groupBy(*PEER_GROUP, REVENUE).agg(
        count("*").alias("ties")
    )
    ranks = with_preceding_sums(
        tie_counts, PEER_GROUP, [REVENUE], {"below": col("ties")}
    )

    joined = join_null_safe(
        join_null_safe(film_metrics, ranks, [*PEER_GROUP, REVENUE]),
        peer_stats,
        PEER_GROUP,
    )
    return joined.withColumns(
        {
            "revenue_percentile": 100
            * (col("below") + col("ties") / 2)
            / col("peer_count"),
            "revenue_to_peer_median": try_divide(REVENUE, "peer_median_revenue_usd"),
            "roi_above_peers": col(ROI) - col("peer_median_roi"),
            "rating_above_peers": col("vote_average") - col("peer_avg_rating"),
        }
    ).drop("ties", "below")

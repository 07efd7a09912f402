"""Revenue, ROI and profitability summaries by season, genre, budget, rating and director."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    first,
    posexplode,
    when,
    zeroifnull,
)

from reelcast.features.static import with_budget_category, with_static_features
from reelcast.functions.lists import split_genres
from reelcast.functions.revenue import BUDGET, REVENUE
from reelcast.operators.bands import list_bands, compute_quantile_edges, with_band
from reelcast.operators.correlation import compute_spearman
from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import materialize_lookup_table
from reelcast.operators.ordering import rank_small_table, with_rank
from reelcast.operators.quantiles import Quantile, median, summarize

MIN_GENRE_FILMS = 20
MIN_DIRECTOR_FILMS = 3
WHISKER_IQR_MULTIPLIER = 1.5
ROI = "roi_simple"
CORRELATION_COLUMNS = (BUDGET, REVENUE, "vote_average", "vote_count", "popularity", ROI)


def _common_aggregates() -> dict[str, Quantile | Column]:
    """Return the shared aggregates. Null labels are ignored rather than counted as unprofitable."""
    return {
        "median_revenue_usd": median(REVENUE),
        "median_roi": median(ROI),
        "profitability_rate": avg("profitable"),
    }


def explode_genres(films: DataFrame) -> DataFrame:
    """Return one row per film and listed genre; ``is_first_mention`` is false for duplicates."""
    films_with_genres = with_static_features(films).withColumn(
        "genre_list", split_genres(col("genres"))
    )
    first_position = array_position("genre_list", col("genre")) - 1
    return films_with_genres.select(
        "*", posexplode("genre_list").alias("genre_no", "genre")
    ).withColumn("is_first_mention", col("genre_no") == first_position)


def by_season(films: DataFrame) -> DataFrame:
    """Summarize films by release season and rank the seasons by median revenue."""
    aggregates = {
        "movie_count": count("*"),
        "median_revenue_usd": median(REVENUE),
        "mean_revenue_usd": avg(REVENUE),
        **_common_aggregates(),
    }
    seasons = summarize(with_static_features(films), ["release_season"], aggregates)
    rank = rank_small_table(desc("median_revenue_usd"), "release_season")
    return seasons.withColumn("revenue_rank", rank)


def by_genre(films: DataFrame, min_films: int = MIN_GENRE_FILMS) -> DataFrame:
    """Summarize genres with at least ``min_films`` films and rank them by median revenue.

    A film counts toward each of its genres.
    """
    aggregates = {"movie_count": count_if("is_first_mention"), **_common_aggregates()}
    genres = summarize(explode_genres(films), ["genre"], aggregates)
    ranked = _rank_by_revenue(genres, "genre", min_films)
    return ranked.withColumn("revenue_rank", col("revenue_rank").cast("int"))


def by_director(films: DataFrame, min_films: int = MIN_DIRECTOR_FILMS) -> DataFrame:
    """Summarize directors with at least ``min_films`` films and rank them by median revenue.

    Directors are grouped by exact name, without normalization.
    """
    films_with_director = with_static_features(films).filter(col("director") != "")
    directors = summarize(
        films_with_director,
        ["director"],
        {"movie_count": count("*"), **_common_aggregates()},
    )
    return _rank_by_revenue(directors, "director", min_films)


def _rank_by_revenue(summary: DataFrame, key_col: str, min_films: int) -> DataFrame:
    eligible = summary.filter(col("movie_count") >= min_films)
    return with_rank(eligible, "revenue_rank", [desc("median_revenue_usd"), key_col])


def _assign_budget_bins(films: DataFrame) -> DataFrame:
    binned = with_budget_category(with_static_features(films))
    return binned.filter(col("band_index").isNotNull())


def by_budget(films: DataFrame) -> DataFrame:
    """Summarize films by budget quartile, omitting empty bins."""
    aggregates = {
        "movie_count": count("*"),
        "median_budget_usd": median(BUDGET),
        **_common_aggregates(),
    }
    return summarize(
        _assign_budget_bins(films), ["band_index", "budget_category"], aggregates
    )


def by_rating(films: DataFrame) -> DataFrame:
    """Summarize films by audience-rating quartile, including empty bins."""
    rated = films.filter(col("vote_average").isNotNull())
    edges = compute_quantile_edges(rated, "vote_average")
    aggregates = {"movie_count": count("*"), "median_revenue_usd": median(REVENUE)}
    bin_stats = summarize(
        with_band(rated, "vote_average", edges), ["band_index"], aggregates
    )
    return (
        list_bands(edges)
        .join(bin_stats, "band_index", "left")
        .select(
            "band_index",
            col("band_low").alias("rating_low"),
            col("band_high").alias("rating_high"),
            zeroifnull("movie_count").alias("movie_count"),
            "median_revenue_usd",
        )
    )


def correlations(films: DataFrame) -> DataFrame:
    """Compute Spearman correlations among budget, revenue, rating, votes, popularity and ROI."""
    return compute_spearman(with_static_features(films), "film_id", CORRELATION_COLUMNS)


def return_boxes(films: DataFrame) -> DataFrame:
    """Compute ROI box plot statistics per budget quartile, plus the plot's axis range."""
    film_rois = _assign_budget_bins(films).select("budget_category", ROI)
    quartile_aggs = {
        "roi_q1": Quantile(ROI, 0.25),
        "roi_median": median(ROI),
        "roi_q3": Quantile(ROI, 0.75),
    }
    quartiles = materialize_lookup_table(
        summarize(film_rois, ["budget_category"], quartile_aggs)
    )

    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("roi_q3") - col("roi_q1"))
    is_inlier = col(ROI).between(
        col("roi_q1") - max_whisker_length, col("roi_q3") + max_whisker_length
    )
    box_stats = (
        join_null_safe(film_rois, quartiles, ["budget_category"])
        .groupBy("budget_category")
        .agg(
            count("*").alias("movie_count"),
            *[first(name).alias(name) for name in quartile_aggs],
            F.min(when(is_inlier, col(ROI))).alias("whisker_low"),
            F.max(when(is_inlier, col(ROI))).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )
    axis_aggs = {"axis_low": Quantile(ROI, 0.01), "axis_high": Quantile(ROI, 0.99)}
    return join_null_safe(box_stats, summarize(film_rois, [], axis_aggs), by=[])

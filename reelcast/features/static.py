"""Row-level film features and budget quartile binning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, lit, log1p, year

from reelcast.functions.dates import HOLIDAY_MONTHS, SEASON_MONTHS, season
from reelcast.functions.lists import count_list_entries, primary_genre
from reelcast.functions.numbers import to_indicator
from reelcast.functions.revenue import BUDGET, REVENUE, compute_roi
from reelcast.operators.bands import compute_quantile_edges, with_band

# Budget quartile labels, in ascending order.
BUDGET_CATEGORIES = ("Low", "Mid", "High", "Very high")


def with_static_features(films: DataFrame) -> DataFrame:
    """Add or replace the calendar, genre, list-size, franchise and budget features.

    ``roi_simple`` is an outcome, not a model feature. It is added only if the revenue column exists.
    """
    month = F.month("release_date")
    features = {
        "log_budget_usd": log1p(BUDGET),
        "release_year": year("release_date"),
        "release_month": month,
        "release_season": season("release_date"),
        "primary_genre": primary_genre(col("genres")),
        "genre_count": count_list_entries(col("genres")),
        "country_count": count_list_entries(col("production_countries")),
        "company_count": count_list_entries(col("production_companies")),
        "cast_size_top10": count_list_entries(col("cast_top10")),
        "is_franchise": to_indicator(isnotnull("collection_id")),
        "is_summer_release": to_indicator(month.isin(*SEASON_MONTHS["Summer"])),
        "is_holiday_release": to_indicator(month.isin(*HOLIDAY_MONTHS)),
    }
    if REVENUE in films.columns:
        features["roi_simple"] = compute_roi()
    return films.withColumns(features)


def budget_edges(films: DataFrame) -> DataFrame:
    """Compute the bin edges of the films' budget quartiles."""
    return compute_quantile_edges(films, BUDGET)


def with_budget_category(films: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Add the bin columns and ``budget_category``. Edges default to the quartiles of ``films``."""
    binned = with_band(films, BUDGET, budget_edges(films) if edges is None else edges)
    return binned.withColumn(
        "budget_category", get(lit(list(BUDGET_CATEGORIES)), "band_index")
    )

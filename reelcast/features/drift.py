"""Feature drift relative to the development (training) years, used as a retraining signal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelcast.config import HOLDOUT, Split
from reelcast.features.inputs import CATEGORICAL_FEATURES, PRODUCTION_FEATURES
from reelcast.functions.columns import alias_columns
from reelcast.functions.numbers import RELATIVE_TOLERANCE, to_indicator, is_true
from reelcast.operators.lineage import create_local_table
from reelcast.operators.quantiles import Quantile, summarize

# Floor on bin proportions, which keeps the log ratio finite when a bin is empty in one period.
MIN_BIN_PROPORTION = 0.0001


def compute_psi(
    features: DataFrame,
    feature_names: Sequence[str] = PRODUCTION_FEATURES,
    holdout: Split = HOLDOUT,
) -> DataFrame:
    """Compute the population stability index (PSI) and null rates per feature and release year.

    Each year after the development period is compared with that period as the baseline. PSI is the
    sum of (y - d) ln(y / d) over bins, where y and d are the bin's proportions of the year's films
    and the baseline films. Numeric features are binned by baseline decile and categorical features
    by value, with a separate bin for nulls. The result is empty if there are no baseline films.
    ``features`` is scanned multiple times.
    """
    year = F.year("release_date")
    period = when(~holdout.trains_on(year), year).alias("period")
    period_counts = dict(features.groupBy(period).count().collect())
    baseline_count = period_counts.pop(None, 0)
    year_rows = [
        {"release_year": y, "year_films": n}
        for y, n in period_counts.items()
        if baseline_count
    ]

    # Count each baseline bin once, then replicate the count across the few comparison years.
    comparison_years = coalesce(
        when(isnotnull("period"), array("period")), lit([0, *period_counts])
    )
    bin_counts = (
        _cells(features.select(period, *feature_names), feature_names)
        .groupBy("period", "feature", "cell")
        .count()
        .withColumn("release_year", explode(comparison_years))
        .groupBy("release_year", "feature", "cell")
        .agg(
            zeroifnull(F.sum(when(isnull("period"), col("count")))).alias("before"),
            zeroifnull(F.sum(when(isnotnull("period"), col("count")))).alias("after"),
        )
    )
    baseline_share = try_divide("before", "development_films")
    year_share = try_divide("after", "year_films")
    floored_baseline_share, floored_year_share = (
        greatest(s, lit(MIN_BIN_PROPORTION)) for s in (baseline_share, year_share)
    )
    metrics = {
        "development_null_rate": F.sum(
            when(isnull("cell"), baseline_share).otherwise(0.0)
        ),
        "year_null_rate": F.sum(when(isnull("cell"), year_share).otherwise(0.0)),
        "stability_index": F.sum(
            (floored_year_share - floored_baseline_share)
            * log(floored_year_share / floored_baseline_share)
        ),
    }
    year_counts = create_local_table(
        features.sparkSession, year_rows, "release_year int, year_films long"
    )
    return (
        bin_counts.join(broadcast(year_counts), "release_year")
        .withColumn("development_films", lit(baseline_count).cast("long"))
        .groupBy("release_year", "feature", "development_films", "year_films")
        .agg(*alias_columns(metrics))
    )


def _cells(films: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Unpivot to one row per film and feature, and assign each value to a bin.

    The bin is stored as a string in ``cell``: the category, the decile index or null.
    """

    def build_feature_struct(name: str) -> Column:
        value, null_value = col(name), lit(None)
        number, category = (
            (null_value, value) if name in CATEGORICAL_FEATURES else (value, null_value)
        )
        fields = {"number": number.cast("double"), "category": category.cast("string")}
        return struct(lit(name).alias("feature"), *alias_columns(fields))

    unpivoted = films.select(
        "period", inline(array(*map(build_feature_struct, feature_names)))
    )
    deciles = {f"decile_{n}": Quantile("number", n / 10) for n in range(1, 10)}
    baseline_values = unpivoted.filter("period IS NULL AND number IS NOT NULL")
    bin_edges = summarize(baseline_values, ["feature"], deciles)

    def exceeds_edge(edge: Column) -> Column:
        return col("number") - edge > RELATIVE_TOLERANCE * greatest(
            lit(1.0), F.abs(edge)
        )

    num_edges_exceeded = sum(
        to_indicator(is_true(exceeds_edge(col(name)))) for name in deciles
    )
    decile = when(isnotnull("number"), num_edges_exceeded)
    return unpivoted.join(broadcast(bin_edges), "feature", "left").withColumn(
        "cell", coalesce("category", decile.cast("string"))
    )

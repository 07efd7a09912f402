"""Expressions for revenue labels, bands and predictions, in US dollars."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

from reelcast.config import BLOCKBUSTER_THRESHOLD_USD
from reelcast.functions.numbers import is_finite, is_true

REVENUE = "worldwide_revenue_usd"
BUDGET = "budget_usd"
PREDICTED = "predicted_revenue_usd"
LOWER = "prediction_lower_usd"
UPPER = "prediction_upper_usd"

# Predictions are capped at this multiple of the maximum revenue in the training data.
CAP_FACTOR = 2

# Report labels mapped to their bounds in USD: lower exclusive, upper inclusive.
REVENUE_BANDS = {
    "Regular (<$250M)": (-1.0, 250e6),
    "High Grossing ($250M-$400M)": (250e6, 400e6),
    "Blockbuster (>$400M)": (400e6, float("inf")),
}


def compute_roi() -> Column:
    """Compute (revenue - budget) / budget, or null if the budget is null or zero."""
    return try_divide(col(REVENUE) - col(BUDGET), col(BUDGET))


def is_blockbuster() -> Column:
    """Check whether a film's revenue is strictly above the blockbuster threshold."""
    return col(REVENUE) > BLOCKBUSTER_THRESHOLD_USD


def revenue_band(revenue: Column) -> Column:
    """Return the band label for a finite revenue, or null if it is below the lowest band."""
    return coalesce(
        *[
            when((revenue > low) & (revenue <= high), label)
            for label, (low, high) in REVENUE_BANDS.items()
        ]
    )


def log_revenue_to_usd(
    log_revenue: Column, cap_usd: Column | float | None = None
) -> Column:
    """Invert ln(1 + revenue), clipping the result between 0 and the optional cap."""
    cap = lit(cap_usd).cast("double")
    revenue_usd = least(expm1(greatest(log_revenue, lit(0.0))), cap)
    return when(log_revenue.isNotNull(), revenue_usd)


def interval_bounds(
    prediction: Column, half_width_usd: Column | float
) -> dict[str, Column]:
    """Return symmetric interval bounds keyed by column name, with the lower bound floored at 0."""
    return {
        LOWER: greatest(prediction - half_width_usd, lit(0.0)),
        UPPER: prediction + half_width_usd,
    }


def is_within_interval() -> Column:
    """Check that revenue is finite and in its prediction interval. False for null or NaN bounds."""
    in_bounds = col(REVENUE).between(col(LOWER), col(UPPER)) & ~isnan(UPPER)
    return is_finite(REVENUE) & is_true(in_bounds)

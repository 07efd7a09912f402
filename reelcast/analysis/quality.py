"""Data quality profiling for the films table. Issues are reported without dropping any rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    year,
)

from reelcast.functions.lists import null_if_empty
from reelcast.functions.revenue import BUDGET, REVENUE
from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import checkpoint
from reelcast.operators.quantiles import Quantile, summarize
from reelcast.sources.text_formats import write_json

AMOUNT_COLUMNS = {"budget": BUDGET, "revenue": REVENUE}
SMALL_AMOUNT_THRESHOLDS_USD = {"1k": 1_000, "100k": 100_000}
PROFILE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
ENTITY_COLUMNS = {
    "director": "director",
    "companies": "production_companies",
    "cast": "cast_top10",
}
SMALL_AMOUNT_POLICY = (
    "Tiny amounts are flagged, not removed: any cut-off would be arbitrary. "
    "An amount counts as missing only when it is absent, zero or negative."
)


def _missing_count_exprs(df: DataFrame) -> dict[str, Column]:
    """Map each column name to an aggregate expression that counts nulls and empty strings."""
    return {
        name: count_if(isnull(null_if_empty(col(name)) if dtype == "string" else name))
        for name, dtype in df.dtypes
    }


def count_missing_by_column(df: DataFrame) -> DataFrame:
    """Compute the missing count and rate for each column of any DataFrame in a single pass."""
    counts = [count.alias(name) for name, count in _missing_count_exprs(df).items()]
    return (
        df.agg(F.count("*").alias("_rows"), *counts)
        .unpivot("_rows", df.columns, "column_name", "missing_count")
        .withColumn("missing_rate", try_divide("missing_count", "_rows"))
        .drop("_rows")
    )


def profile_films(films: DataFrame) -> DataFrame:
    """Return a single-row data quality profile.

    Covers key uniqueness, year range, labels, small amounts, quantiles and a per-column
    ``missing_rates`` struct.
    """
    missing_counts = _missing_count_exprs(films)
    row_count = F.count("*")
    rates = [
        try_divide(count, row_count).alias(name)
        for name, count in missing_counts.items()
    ]
    aggregates = {
        "year_min": year(F.min("release_date")),
        "year_max": year(F.max("release_date")),
        "valid_profitability_rows": F.count("profitable"),
        "missing_profitability_rows": missing_counts["profitable"],
        "profitability_rate": avg("profitable"),
        "runtime_missing": missing_counts["runtime_minutes"],
        **{
            f"{prefix}_below_{label}": count_if(
                (col(column) > 0) & (col(column) < threshold)
            )
            for prefix, column in AMOUNT_COLUMNS.items()
            for label, threshold in SMALL_AMOUNT_THRESHOLDS_USD.items()
        },
        **{
            f"{prefix}_{label}": Quantile(column, probability)
            for prefix, column in AMOUNT_COLUMNS.items()
            for label, probability in PROFILE_QUANTILES.items()
        },
        **{
            f"missing_{label}": missing_counts[column]
            for label, column in ENTITY_COLUMNS.items()
        },
        "missing_rates": struct(*rates),
    }
    # Compute the distinct count separately to avoid shuffling every other aggregate per film_id.
    distinct_count = count_distinct("film_id")
    key_stats = films.agg(
        row_count.alias("row_count"),
        distinct_count.alias("unique_ids"),
        (row_count - distinct_count).alias("duplicate_ids"),
    )
    return join_null_safe(key_stats, summarize(films, [], aggregates), by=[])


def run_quality_report(films: DataFrame, report_path: str) -> DataFrame:
    """Write the profile as one JSON document and return its scalar metrics."""
    report = checkpoint(profile_films(films))
    write_json(report.withColumn("policy", lit(SMALL_AMOUNT_POLICY)), report_path)
    return report.drop("missing_rates")

"""Pre-delivery validation and reconciliation of saved and published forecasts.

Both tables are aggregated to one row per model version and film before they are compared, so
duplicate keys on both sides never cause join fan-out.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from reelcast.config import HOLDOUT, Split
from reelcast.evaluation.errors import VERSION
from reelcast.functions.columns import alias_columns
from reelcast.functions.numbers import (
    is_within_tolerance,
    finite_or_null,
    is_finite,
    is_true,
)
from reelcast.functions.revenue import LOWER, PREDICTED, REVENUE, UPPER
from reelcast.operators.integrity import DataError, require_columns, require_unique_key
from reelcast.operators.lineage import checkpoint

PROBABILITY = "blockbuster_probability"
NUMERIC_COLUMNS = (REVENUE, PREDICTED, LOWER, UPPER, PROBABILITY)
FORECAST_KEY = [VERSION, "film_id"]


def validate_delivery(
    films: DataFrame,
    forecasts: DataFrame,
    published: DataFrame,
    features: DataFrame | None = None,
    gate: bool = False,
    holdout: Split = HOLDOUT,
) -> DataFrame:
    """Run the ten delivery checks and return their violation counts per model version.

    Always raises ``DataError`` if required columns are missing or the feature table does not match
    the film table. If ``gate`` is set, also raises on any violation.
    """
    common_columns = [*FORECAST_KEY, "title", *NUMERIC_COLUMNS]
    require_columns(films, ["film_id", "title"], "The film table")
    require_columns(forecasts, [*common_columns, "release_year"], "The forecast table")
    require_columns(published, common_columns, "The published table")
    if features is not None:
        require_same_films(features, films)

    combined = forecasts.select(
        *common_columns, "release_year", lit(True).alias("is_saved")
    ).unionByName(
        published.select(*common_columns, lit(False).alias("is_saved")),
        allowMissingColumns=True,
    )
    counts = _count_title_violations(combined, films).join(
        _count_film_violations(combined, holdout), VERSION
    )
    report = counts.unpivot(VERSION, None, "check_name", "violations").withColumn(
        "passed", col("violations") == 0
    )
    if gate:
        report = checkpoint(report)
        failure = report.filter(~col("passed")).orderBy(VERSION, "check_name").first()
        if failure:
            raise DataError(
                f"Check {failure.check_name} failed for model version {failure[VERSION]}: "
                f"{failure.violations} violations"
            )
    return report


def require_same_films(features: DataFrame, films: DataFrame) -> None:
    """Raise ``DataError`` unless both tables have the same unique film IDs and matching titles."""
    require_columns(features, ["film_id", "title"], "The feature table")
    require_unique_key(films, "film_id", "Check film_keys failed: the film table")
    require_unique_key(
        features, "film_id", "Check feature_keys failed: the feature table"
    )
    joined = films.select("film_id", struct("title").alias("film")).join(
        features.select("film_id", struct("title").alias("feature")), "film_id", "full"
    )
    violations = joined.agg(
        count_if(isnull("film") | isnull("feature")).alias("feature_population"),
        count_if(col("film") != col("feature")).alias("feature_titles"),
    )
    for check, count in violations.first().asDict().items():
        if count:
            raise DataError(f"Check {check} failed: {count} violations")


def _count_title_violations(combined: DataFrame, films: DataFrame) -> DataFrame:
    title_counts = combined.groupBy(*FORECAST_KEY, "title", "is_saved").count()
    canonical_titles = films.select("film_id", struct("title").alias("film"))
    is_mismatch = ~struct("title").eqNullSafe(col("film"))
    is_saved = col("is_saved")
    return (
        title_counts.join(canonical_titles, "film_id", "left")
        .groupBy(VERSION)
        .agg(
            _sum_if(is_mismatch & is_saved, "count").alias("forecast_titles"),
            _sum_if(is_mismatch & ~is_saved, "count").alias("published_titles"),
        )
    )


def _count_film_violations(combined: DataFrame, holdout: Split) -> DataFrame:
    is_saved = col("is_saved")
    is_saved_finite = is_saved & reduce(and_, map(is_finite, NUMERIC_COLUMNS))
    is_valid_interval = (col(LOWER) >= 0) & col(PREDICTED).between(
        col(LOWER), col(UPPER)
    )
    violation_conditions = {
        "finite": is_saved & ~is_saved_finite,
        "test_years": is_saved & ~is_true(holdout.validates_on(col("release_year"))),
        "interval": is_saved_finite & ~is_valid_interval,
        "probability": is_saved_finite & ~col(PROBABILITY).between(0, 1),
    }
    is_comparable = bool_or(is_saved_finite) & bool_or(~is_saved)
    values_match = reduce(
        and_,
        (
            _all_pairs_within_tolerance(name, is_saved_finite, ~is_saved)
            for name in NUMERIC_COLUMNS
        ),
    )
    per_film = combined.groupBy(*FORECAST_KEY).agg(
        count_if(is_saved).alias("saved_rows"),
        count_if(~is_saved).alias("published_rows"),
        *[
            count_if(condition).alias(check)
            for check, condition in violation_conditions.items()
        ],
        (is_comparable & ~values_match).alias("differs"),
    )

    has_id = col("film_id").isNotNull()
    is_unmatched = least("saved_rows", "published_rows") == 0

    def count_key_violations(count_column: str) -> Column:
        duplicate_or_null_keys = F.sum(count_column) - count_if(
            has_id & (col(count_column) > 0)
        )
        return when(F.sum(count_column) == 0, 1).otherwise(duplicate_or_null_keys)

    return per_film.groupBy(VERSION).agg(
        count_key_violations("saved_rows").alias("forecast_keys"),
        count_key_violations("published_rows").alias("published_keys"),
        count_if(has_id & is_unmatched).alias("population"),
        *[F.sum(check).alias(check) for check in violation_conditions],
        count_if(has_id & col("differs")).alias("values"),
    )


def _all_pairs_within_tolerance(
    column: str, is_saved: Column, is_published: Column
) -> Column:
    """Build an aggregate that checks every saved value is within tolerance of every published one.

    Comparing each side's minimum with the other side's maximum covers all pairs.
    """
    saved = when(is_saved, col(column))
    published = when(is_published, coalesce(column, lit(float("nan"))))
    return is_within_tolerance(F.min(saved), F.max(published)) & is_within_tolerance(
        F.max(saved), F.min(published)
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def reconcile_forecasts(forecasts: DataFrame, published: DataFrame) -> DataFrame:
    """Compare saved and published forecasts, returning a row per model version, film and issue."""
    joined = (
        _aggregate_per_film(forecasts, "saved")
        .join(_aggregate_per_film(published, "published"), FORECAST_KEY, "full")
        .fillna(0, ["saved_rows", "published_rows"])
    )
    key_issue = (
        when(col("published_rows") == 0, "not_published")
        .when(col("saved_rows") == 0, "not_saved")
        .when(greatest("saved_rows", "published_rows") > 1, "repeated_key")
    )
    titles_match = col("saved.title").eqNullSafe(col("published.title"))
    column_issues = [_build_issue_struct(when(~titles_match, "title"))]
    for name in NUMERIC_COLUMNS:
        saved_value = col("saved")[name]
        published_value = col("published")[name]
        value_issue = when(~is_within_tolerance(saved_value, published_value), name)
        column_issues.append(
            _build_issue_struct(
                value_issue,
                finite_or_null(saved_value),
                finite_or_null(published_value),
            )
        )

    issues = when(key_issue.isNull(), array(*column_issues)).otherwise(
        array(_build_issue_struct(key_issue))
    )
    return (
        joined.select("*", inline(issues))
        .filter(isnotnull("issue"))
        .select(
            *FORECAST_KEY,
            "issue",
            "saved_rows",
            "published_rows",
            "saved_value",
            "published_value",
        )
    )


def _aggregate_per_film(df: DataFrame, side: str) -> DataFrame:
    """Return each key's row count and first row of values, used only if the key is unique."""
    aggregates = {
        f"{side}_rows": F.count("*"),
        side: first(struct("title", *NUMERIC_COLUMNS)),
    }
    return (
        df.filter(isnotnull("film_id"))
        .groupBy(*FORECAST_KEY)
        .agg(*alias_columns(aggregates))
    )


def _build_issue_struct(
    issue: Column, saved: Column | None = None, published: Column | None = None
) -> Column:
    return struct(
        issue.alias("issue"),
        lit(saved).cast("double").alias("saved_value"),
        lit(published).cast("double").alias("published_value"),
    )

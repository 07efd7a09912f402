"""Model feature names and their order. Saved models are validated against these definitions."""

# Features that describe the film itself.
STATIC_FEATURE_COLUMNS = (
    "budget_usd",
    "log_budget_usd",
    "runtime_minutes",
    "release_year",
    "release_month",
    "release_season",
    "primary_genre",
    "original_language",
    "genre_count",
    "country_count",
    "company_count",
    "cast_size_top10",
    "is_franchise",
    "is_sequel",
    "is_summer_release",
    "is_holiday_release",
)

# Historical metrics per role. Each becomes a feature named <role>_previous_<metric>.
ROLE_METRICS = {
    "franchise": (
        "movie_count",
        "avg_revenue",
        "last_revenue",
        "max_revenue",
        "median_revenue",
        "success_rate",
        "latest_success",
        "avg_rating",
    ),
    "director": (
        "movie_count",
        "avg_revenue",
        "max_revenue",
        "success_rate",
        "avg_rating",
    ),
    "production_company": ("movie_count", "avg_revenue", "max_revenue", "success_rate"),
    "cast": ("movie_count", "avg_revenue", "max_revenue", "success_rate", "avg_rating"),
}
ROLES = tuple(ROLE_METRICS)

CATEGORICAL_FEATURES = ("release_season", "primary_genre", "original_language")
DEPRECATED_FEATURES = (
    "log_budget_usd",
    "company_count",
    "production_company_previous_max_revenue",
)


def history_feature_name(role: str, metric: str) -> str:
    """Return the feature name for a role's historical metric."""
    return f"{role}_previous_{metric}"


def history_feature_names(*roles: str) -> tuple[str, ...]:
    """Return the names of all history features for the given roles."""
    return tuple(
        history_feature_name(role, metric)
        for role in roles
        for metric in ROLE_METRICS[role]
    )


def input_type(name: str) -> str:
    """Return "category" for a categorical feature and "number" otherwise."""
    return "category" if name in CATEGORICAL_FEATURES else "number"


ALL_FEATURES = (*STATIC_FEATURE_COLUMNS, *history_feature_names(*ROLES))
PRODUCTION_FEATURES = tuple(
    name for name in ALL_FEATURES if name not in DEPRECATED_FEATURES
)

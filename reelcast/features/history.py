"""Point-in-time history features for a film's franchise, director, companies and cast.

Contributors (directors, companies and cast) share one long-format table of (film, entity) links.
The number of shuffles is therefore independent of how many of these roles are requested: one
partitions the links by entity, and one repartitions them by film.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from reelcast.features.inputs import (
    ROLE_METRICS,
    ROLES,
    history_feature_name,
    history_feature_names,
)
from reelcast.functions.lists import split_list, null_if_empty
from reelcast.functions.numbers import to_indicator
from reelcast.functions.revenue import REVENUE
from reelcast.operators.as_of import aggregate_as_of
from reelcast.operators.lineage import checkpoint
from reelcast.operators.running_median import RunningMedian
from reelcast.operators.running_totals import (
    RunningAggregate,
    running_count,
    running_last,
    running_max,
    running_sum,
    union_events_and_probes,
)
from reelcast.operators.skew import prefilter_by_keys
from reelcast.session import run_concurrently

ENTITY_KEY_COLUMNS = ["entity_key", "entity_type"]

# These metrics are averaged (unweighted) across a film's entities. All others use the maximum.
_AVERAGED_METRICS = ("avg_revenue", "success_rate", "avg_rating")


def _entity_keys() -> dict[str, dict[str, Column]]:
    """Map each role to its entity types, and each type to an array column of the film's keys.

    The director's name is a fallback for a missing ID. It has its own entity type, so a name never
    matches an ID.
    """
    director_name = when(isnull("director_id"), null_if_empty(col("director")))
    return {
        "franchise": {"franchise": array(col("collection_id").cast("string"))},
        "director": {
            "director": array(col("director_id").cast("string")),
            "director_name": array(director_name),
        },
        "production_company": {"company": split_list(col("production_company_ids"))},
        "cast": {"cast": split_list(col("cast_ids_top10"))},
    }


def explode_entities(films: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Explode to one row per film and entity, adding ``entity_type`` and ``entity_key``.

    An entity listed twice produces two rows. Null keys are dropped, so films with a missing entity
    are never grouped together.
    """
    keys_by_role = _entity_keys()
    entity_structs = [
        struct(lit(entity_type).alias("entity_type"), key_array.alias("entity_keys"))
        for role in roles
        for entity_type, key_array in keys_by_role[role].items()
    ]
    return (
        films.select("*", inline(array(*entity_structs)))
        .select(
            *films.columns, "entity_type", explode("entity_keys").alias("entity_key")
        )
        .filter(col("entity_key").isNotNull())
    )


def with_track_records(
    films: DataFrame,
    history: DataFrame | None = None,
    key: str = "film_id",
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Add or replace the history features for ``roles``, using only strictly earlier releases.

    By default the history comes from ``films`` itself. If ``history`` is given, the outcome columns
    of ``films`` are never read and its rows do not contribute to each other's features. ``key``
    must be unique.
    """
    contributor_roles = [role for role in roles if role != "franchise"]
    builders = (
        [partial(_compute_contributor_history, films, history, key, contributor_roles)]
        if contributor_roles
        else []
    )
    if "franchise" in roles:
        builders.append(partial(franchise_records, films, history, key))
    return join_history_features(
        films, run_concurrently(films.sparkSession, builders), key, roles
    )


def join_history_features(
    films: DataFrame, feature_dfs: Sequence[DataFrame], key: str, roles: Sequence[str]
) -> DataFrame:
    """Left join history features to ``films``. Unmatched films get a prior movie count of zero."""
    result = films.drop(*history_feature_names(*roles))
    for feature_df in feature_dfs:
        result = result.join(feature_df, key, "left")
    result = result.fillna(
        0, [history_feature_name(role, "movie_count") for role in roles]
    )
    if "franchise" in roles:
        result = result.withColumn(
            "is_sequel", to_indicator(col("franchise_previous_movie_count") > 0)
        )
    return result


def franchise_records(
    films: DataFrame,
    history: DataFrame | None = None,
    key: str = "film_id",
    median_error: float = 0.0,
) -> DataFrame:
    """Return franchise features by ``key`` for films whose franchise has earlier releases.

    ``median_error`` is the relative error allowed in the median.
    """
    franchise_metrics = _compute_franchise_history(films, history, key, median_error)
    return franchise_metrics.select(key, *ROLE_METRICS["franchise"]).toDF(
        key, *history_feature_names("franchise")
    )


def compute_daily_entity_snapshots(films: DataFrame) -> DataFrame:
    """Compute end-of-day metrics for each franchise and contributor on each release ``day``."""

    def build_next_day_probes(
        links: DataFrame, entity_columns: Sequence[str]
    ) -> DataFrame:
        next_days = links.select(
            *entity_columns, date_add("release_date", 1).alias("release_date")
        ).distinct()
        return next_days.withColumn("probe", xxhash64(*next_days.columns))

    links = explode_entities(films, [role for role in ROLES if role != "franchise"])
    timeline = _build_timeline(
        build_next_day_probes(links, ENTITY_KEY_COLUMNS),
        links,
        ENTITY_KEY_COLUMNS,
        "probe",
    )
    contributor_metrics = _compute_point_in_time_metrics(
        timeline, ENTITY_KEY_COLUMNS, "probe"
    )
    franchise_metrics = _compute_franchise_history(
        build_next_day_probes(films, ["collection_id"]), films, "probe"
    )
    snapshots = explode_entities(franchise_metrics, ["franchise"]).unionByName(
        contributor_metrics, allowMissingColumns=True
    )
    return snapshots.withColumn("day", date_sub("day", 1))


def aggregate_by_role(
    entity_metrics: DataFrame, key: str, roles: Sequence[str]
) -> DataFrame:
    """Aggregate entity-level metrics into per-role features, with one row per ``key``."""
    aggregates, keys_by_role = [], _entity_keys()
    for role in roles:
        matches_role = col("entity_type").isin(*keys_by_role[role])
        for metric in ROLE_METRICS[role]:
            agg_func = avg if metric in _AVERAGED_METRICS else F.max
            value = when(matches_role, col(metric))
            aggregates.append(agg_func(value).alias(history_feature_name(role, metric)))
    # Repartition first: a film's links are spread across partitions, so map-side partial
    # aggregation would only widen the shuffled rows.
    return entity_metrics.repartition(key).groupBy(key).agg(*aggregates)


def _compute_franchise_history(
    films: DataFrame, history: DataFrame | None, key: str, median_error: float = 0.0
) -> DataFrame:
    def filter_franchise_films(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else df.filter(isnotnull("collection_id"))

    entity_columns = ["collection_id"]
    targets = filter_franchise_films(films)
    if history is not None:
        # Checkpoint the targets, which are reused: to check their size, to prefilter the history
        # and finally as the as-of probes.
        targets = checkpoint(targets.select(key, *entity_columns, "release_date"))
    # Few films have a franchise and none has two, so this is cheap to checkpoint for all passes.
    timeline = checkpoint(
        _build_timeline(targets, filter_franchise_films(history), entity_columns, key)
    )
    return _compute_point_in_time_metrics(
        timeline,
        entity_columns,
        key,
        last_revenue=running_last(REVENUE),
        latest_success=running_last("profitable"),
        median_revenue=RunningMedian(REVENUE, median_error),
    )


def _compute_contributor_history(
    films: DataFrame, history: DataFrame | None, key: str, roles: Sequence[str]
) -> DataFrame:
    """Return per-role features by ``key`` for films with a contributor who has earlier releases."""
    history_links = None if history is None else explode_entities(history, roles)
    timeline = _build_timeline(
        explode_entities(films, roles), history_links, ENTITY_KEY_COLUMNS, key
    )
    return aggregate_by_role(
        _compute_point_in_time_metrics(timeline, ENTITY_KEY_COLUMNS, key), key, roles
    )


def _build_timeline(
    links: DataFrame,
    history_links: DataFrame | None,
    entity_columns: Sequence[str],
    key: str,
) -> DataFrame:
    """Build an as-of timeline with ``links`` as probes and historical outcomes as events."""
    timeline_columns = [*entity_columns, col("release_date").alias("day")]
    # Films with null revenue are excluded from the history, even if they have other outcomes.
    has_revenue = isnotnull(REVENUE)
    outcome_columns = [
        REVENUE,
        when(has_revenue, col("film_id")).alias("event_id"),
        *[
            when(has_revenue, col(name)).alias(name)
            for name in ("profitable", "vote_average")
        ],
    ]
    if history_links is None:
        return links.select(key, *timeline_columns, *outcome_columns).withColumns(
            {"is_event": has_revenue, "is_probe": lit(True)}
        )
    filtered_history = prefilter_by_keys(
        history_links.filter(has_revenue), links, entity_columns
    )
    return union_events_and_probes(
        filtered_history.select(*timeline_columns, *outcome_columns),
        links.select(key, *timeline_columns),
    )


def _compute_point_in_time_metrics(
    timeline: DataFrame,
    entity_columns: Sequence[str],
    key: str,
    **extra_aggregates: RunningAggregate | RunningMedian
) -> DataFrame:
    """Compute metrics over the earlier releases of each probe's entity, omitting probes with none."""
    base_aggregates = {
        "revenue_sum": running_sum(REVENUE),
        "max_revenue": running_max(REVENUE),
        "successes": running_sum("profitable"),
        "labels": running_count("profitable"),
        "rating_sum": running_sum("vote_average"),
        "ratings": running_count("vote_average"),
    }
    return aggregate_as_of(
        timeline, entity_columns, {**base_aggregates, **extra_aggregates}, key
    ).withColumns(
        {
            "movie_count": col("event_count"),
            "avg_revenue": try_divide("revenue_sum", "event_count"),
            "success_rate": try_divide("successes", "labels"),
            "avg_rating": try_divide("rating_sum", "ratings"),
        }
    )


def compute_current_entity_stats(films: DataFrame) -> DataFrame:
    """Aggregate each entity's metrics over all its films. Accepts batch or streaming input."""
    # Pack date and ID into one number: ordering by a struct would force a sort aggregate instead
    # of a hash aggregate.
    recency = unix_date("release_date") * lit(Decimal(2**64)) + col("film_id")
    return (
        explode_entities(films.withColumn("recency", recency))
        .groupBy("entity_type", "entity_key")
        .agg(
            count("*").alias("movie_count"),
            avg(REVENUE).alias("avg_revenue"),
            F.max(REVENUE).alias("max_revenue"),
            avg("profitable").alias("success_rate"),
            avg("vote_average").alias("avg_rating"),
            F.max("release_date").alias("last_release_date"),
            max_by(REVENUE, "recency").alias("last_revenue"),
            max_by("profitable", "recency").alias("latest_success"),
        )
    )

"""As-of (point-in-time) aggregation of an entity's events before a given day.

Most entities have few events, so a window computes the aggregates for all their probe (lookup) rows
in a single shuffle. Hot keys are never processed in a single task: their events are pre-aggregated
by day, and the results are joined back to the probe rows on entity and day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import checkpoint
from reelcast.operators.running_median import (
    RunningMedian,
    compute_medians_as_of,
    with_expanding_median,
)
from reelcast.operators.running_totals import (
    RunningAggregate,
    prior_days_window,
    compute_totals_as_of,
)
from reelcast.operators.skew import split_hot_keys

MAX_WINDOW_ROWS = 5_000

Aggregates = Mapping[str, RunningAggregate | RunningMedian]


def aggregate_as_of(
    rows: DataFrame,
    entity_cols: Sequence[str],
    aggregates: Aggregates,
    probe_id_col: str,
) -> DataFrame:
    """Return probe rows with ``event_count`` and aggregates over their entity's prior-day events.

    Probes with no events on an earlier ``day`` are dropped. Each row is flagged ``is_event``,
    ``is_probe`` or both. Only events have an ``event_id`` and values to aggregate, and probes have
    the column named by ``probe_id_col``. The entity columns and ``day`` must not be null.
    """
    regular_df, hot_df = split_hot_keys(
        rows, entity_cols, MAX_WINDOW_ROWS, origin=["event_id", probe_id_col]
    )
    windowed_df = _aggregate_with_window(regular_df, entity_cols, aggregates)
    if hot_df is None:
        return windowed_df
    # Checkpoint so the totals, medians and probes do not each rescan the full input for hot keys.
    return windowed_df.unionByName(
        _aggregate_by_day(checkpoint(hot_df), entity_cols, aggregates)
    )


def _aggregate_with_window(
    rows: DataFrame, entity_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    window = prior_days_window(entity_cols)
    totals = {
        n: spec.whole.over(window)
        for n, spec in _filter_aggregates_by_type(aggregates, RunningAggregate).items()
    }
    rows = rows.repartition(*entity_cols)
    rows = rows.withColumns(
        {"event_count": count_if("is_event").over(window), **totals}
    )
    for name, spec in _filter_aggregates_by_type(aggregates, RunningMedian).items():
        rows = with_expanding_median(rows, entity_cols, spec, name)
    return rows.filter("is_probe AND event_count > 0")


def _aggregate_by_day(
    rows: DataFrame, entity_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    join_keys = [*entity_cols, "day"]
    as_of_df = compute_totals_as_of(
        rows, entity_cols, _filter_aggregates_by_type(aggregates, RunningAggregate)
    )
    for name, spec in _filter_aggregates_by_type(aggregates, RunningMedian).items():
        medians_df = compute_medians_as_of(rows, entity_cols, spec).withColumnRenamed(
            "median", name
        )
        as_of_df = as_of_df.join(medians_df, join_keys)
    return join_null_safe(rows.filter("is_probe"), as_of_df, join_keys)


def _filter_aggregates_by_type(aggregates: Aggregates, kind: type) -> dict:
    return {name: spec for name, spec in aggregates.items() if isinstance(spec, kind)}

"""Running aggregates over an entity's strictly earlier days, built from daily pre-aggregates."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)


class RunningAggregate(NamedTuple):
    """An aggregate in two equivalent forms: directly over all events, or merged from daily values.

    ``combine`` receives the ``daily`` aggregate and its day, which is null for days without events.
    """

    whole: Column
    daily: Column
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    """Return an aggregate for the sum of prior values."""
    sum_expr = F.sum(column)
    return RunningAggregate(sum_expr, sum_expr, lambda daily_sum, day: F.sum(daily_sum))


def running_count(column: str) -> RunningAggregate:
    """Return an aggregate for the count of prior non-null values."""
    count_expr = count(column)
    return RunningAggregate(
        count_expr, count_expr, lambda daily_count, day: F.sum(daily_count)
    )


def running_max(column: str) -> RunningAggregate:
    """Return an aggregate for the maximum prior value."""
    max_expr = F.max(column)
    return RunningAggregate(max_expr, max_expr, lambda daily_max, day: F.max(daily_max))


def running_last(column: str) -> RunningAggregate:
    """Return an aggregate for the latest prior value by day and ``event_id``, even if null."""
    order_key = when(isnotnull("event_id"), struct("day", "event_id"))
    return RunningAggregate(
        max_by(column, order_key), max_by(column, "event_id"), max_by
    )


def prior_days_window(entity_key: Sequence[str]) -> WindowSpec:
    """Return a window over the entity's rows with an earlier ``day``, excluding same-day rows."""
    return (
        Window.partitionBy(*entity_key)
        .orderBy(unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def union_events_and_probes(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Union events and probes, flagging each row with ``is_event`` and ``is_probe``."""
    true_lit, false_lit = lit(True), lit(False)
    return events.withColumns(
        {"is_event": true_lit, "is_probe": false_lit}
    ).unionByName(
        probes.withColumns({"is_event": false_lit, "is_probe": true_lit}),
        allowMissingColumns=True,
    )


def compute_totals_as_of(
    df: DataFrame, entity_key: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return ``event_count`` and the aggregates of prior events per entity and probe day.

    Probe days without prior events are omitted. Rows are pre-aggregated per entity and day, so
    the window size is bounded by the number of days regardless of how many events an entity has.
    """
    daily_df = df.groupBy(*entity_key, "day").agg(
        count_if("is_event").alias("events"),
        bool_or("is_probe").alias("is_probe"),
        *[spec.daily.alias(name) for name, spec in aggregates.items()],
    )
    window = prior_days_window(entity_key)
    event_day = when(col("events") > 0, col("day"))
    running_aggs = [
        spec.combine(col(name), event_day).over(window).alias(name)
        for name, spec in aggregates.items()
    ]
    event_count = F.sum("events").over(window).alias("event_count")
    return (
        daily_df.select(*entity_key, "day", "is_probe", event_count, *running_aggs)
        .filter("is_probe AND event_count > 0")
        .drop("is_probe")
    )

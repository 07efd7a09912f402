"""Running median of an entity's values over strictly earlier days.

Entities with few events use a single expanding-window pass. Hot entities must be spread across
tasks, and a median cannot be merged from daily aggregates. Their events are therefore bucketed
into slots by ascending value, and each day runs a top-down search for the slots of its two middle
values: every step splits the slot range ``FAN_OUT`` ways and selects a subrange using cumulative
daily counts.

The exact median uses blocks of ``BLOCK_SIZE`` ranked events as slots and finishes by sorting one
block. The approximate median uses logarithmic bins, which require neither ranking nor sorting.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.api.indexers import BaseIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    rint,
    size,
    sort_array,
    when,
    zeroifnull,
)

from reelcast.functions.numbers import integer_divide
from reelcast.operators.lineage import checkpoint
from reelcast.operators.ordering import with_preceding_sums
from reelcast.operators.running_totals import (
    prior_days_window,
    running_sum,
    union_events_and_probes,
    compute_totals_as_of,
)
from reelcast.operators.skew import prefilter_by_keys
from reelcast.shipping import ship_package

BLOCK_SIZE = 1024
FAN_OUT = 32


class RunningMedian(NamedTuple):
    """Spec for the median of a column's prior values, which must not be null.

    If ``relative_error`` is above zero, values are first rounded to a logarithmic grid of that
    precision, for regular and hot entities alike. The values must then be positive.
    """

    column: str
    relative_error: float = 0.0


def with_expanding_median(
    rows: DataFrame, entity_key: Sequence[str], spec: RunningMedian, name: str
) -> DataFrame:
    """Add the running median for entities with few events in a single sorted pass.

    The input must already be partitioned by entity. A task keeps one Arrow batch in memory, plus
    the preceding rows of that batch's first entity.
    """
    entity_day_key = [*entity_key, "day"]
    value = col(spec.column).cast("double")
    if spec.relative_error:
        value = _from_grid_slot(
            _to_grid_slot(value, spec.relative_error), spec.relative_error
        )

    def compute_partition_medians(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            table = pa.Table.from_batches(
                [*carryover, batch.select([*entity_day_key, name])]
            )
            bounds = _WindowBoundsIndexer(
                start=_find_run_starts(table, entity_key),
                end=_find_run_starts(table, entity_day_key),
            )
            medians = table[name].to_pandas().rolling(bounds, min_periods=1).median()
            carryover = table.slice(bounds.start[-1]).to_batches()
            batch_medians = pa.array(medians.iloc[-len(batch) :], pa.float64())
            yield batch.set_column(
                batch.schema.get_field_index(name), name, batch_medians
            )

    ship_package(rows.sparkSession)
    events = rows.withColumn(name, when(col("is_event"), value))
    sorted_df = events.sortWithinPartitions(*entity_day_key)
    return sorted_df.mapInArrow(compute_partition_medians, sorted_df.schema)


class _WindowBoundsIndexer(BaseIndexer):
    """A pandas window indexer with precomputed ``start`` and ``end`` arrays."""

    def get_window_bounds(self, num_values, min_periods, center, closed, step):
        return self.start, self.end


def _find_run_starts(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return, for each row, the start index of its run of consecutive rows with equal keys."""
    key_changes = [
        np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1])) for name in columns
    ]
    return np.maximum.accumulate(
        np.arange(len(rows)) * np.append(True, np.any(key_changes, axis=0))
    )


def _to_grid_slot(value: Column, relative_error: float) -> Column:
    return rint(log(value) / (2 * math.log1p(relative_error))).cast("long")


def _from_grid_slot(slot: Column, relative_error: float) -> Column:
    return exp(slot * (2 * math.log1p(relative_error)))


def compute_medians_as_of(
    rows: DataFrame, entity_key: Sequence[str], spec: RunningMedian
) -> DataFrame:
    """Return the ``median`` of prior events for each entity and probe day that has any."""
    value = col(spec.column).alias("value")
    events = rows.where("is_event").select(*entity_key, "day", "event_id", value)
    probes = rows.where("is_probe").select(*entity_key, "day")
    if spec.relative_error:
        middle_values = _find_approx_middle_values(
            events, probes, entity_key, spec.relative_error
        )
    else:
        middle_values = _find_exact_middle_values(events, probes, entity_key)
    return middle_values.groupBy(*entity_key, "day").agg(avg("value").alias("median"))


def _find_exact_middle_values(
    events: DataFrame, probes: DataFrame, entity_key: Sequence[str]
) -> DataFrame:
    ranked = with_preceding_sums(
        events, entity_key, ["value", "event_id"], {"below": lit(1)}
    )
    slot = integer_divide(col("below"), BLOCK_SIZE).alias("slot")
    bucketed = checkpoint(ranked.select(*entity_key, "day", "value", slot))
    middle_slots = _locate_middle_slots(bucketed, probes, entity_key)
    block_key = [*entity_key, "slot"]
    return (
        middle_slots.unionByName(
            prefilter_by_keys(bucketed, middle_slots, block_key),
            allowMissingColumns=True,
        )
        .withColumn("earlier", collect_list("value").over(prior_days_window(block_key)))
        .where(isnotnull("position"))
        .withColumn("value", sort_array("earlier")[col("position")])
    )


def _find_approx_middle_values(
    events: DataFrame,
    probes: DataFrame,
    entity_key: Sequence[str],
    relative_error: float,
) -> DataFrame:
    bucketed = events.withColumn("slot", _to_grid_slot(col("value"), relative_error))
    middle_slots = _locate_middle_slots(bucketed, probes, entity_key)
    return middle_slots.withColumn(
        "value", _from_grid_slot(col("slot"), relative_error)
    )


def _locate_middle_slots(
    bucketed: DataFrame, probes: DataFrame, entity_key: Sequence[str]
) -> DataFrame:
    """Return two rows per entity and probe day, one for each middle value.

    Each row has the value's ``slot`` and its ``position`` among that slot's prior events.
    """
    counts = checkpoint(bucketed.groupBy(*entity_key, "day", "slot").count())
    min_slot, max_slot = counts.agg(F.min("slot"), F.max("slot")).fillna(0).first()
    widths = [1]
    while widths[0] * FAN_OUT <= max_slot - min_slot:
        widths.insert(0, widths[0] * FAN_OUT)

    total = col("total")
    middle_ranks = array(integer_divide(total - 1, 2), integer_divide(total, 2))
    searches = compute_totals_as_of(
        union_events_and_probes(counts, probes),
        entity_key,
        {"total": running_sum("count")},
    ).select(
        *entity_key,
        "day",
        lit(0).cast("long").alias("slot"),
        explode(middle_ranks).alias("position"),
    )
    for width in widths:
        subrange = integer_divide(col("slot") - min_slot, width)
        subrange_counts = counts.withColumns(
            {"slot": integer_divide(subrange, FAN_OUT), "part": subrange % FAN_OUT}
        )
        if width != widths[0]:
            # Running medians cluster, so most slots have no active search and can be pruned.
            subrange_counts = prefilter_by_keys(
                subrange_counts, searches, [*entity_key, "slot"]
            )
        searches = checkpoint(_narrow_searches(searches, subrange_counts, entity_key))
    return searches.withColumn("slot", col("slot") + min_slot)


def _narrow_searches(
    searches: DataFrame, subrange_counts: DataFrame, entity_key: Sequence[str]
) -> DataFrame:
    """Narrow each search to the subrange of its slot that contains its target position."""
    cumulative_cols = [f"through_{i}" for i in range(FAN_OUT - 1)]
    daily_counts = subrange_counts.groupBy(*entity_key, "slot", "day").agg(
        *[
            expr(f"sum(if(part <= {i}, count, 0)) AS {name}")
            for i, name in enumerate(cumulative_cols)
        ]
    )
    window = prior_days_window([*entity_key, "slot"])
    skipped_counts = F.filter("through", lambda count: count <= col("position"))
    return (
        searches.unionByName(daily_counts, allowMissingColumns=True)
        .withColumn(
            "through", array(*[F.sum(name).over(window) for name in cumulative_cols])
        )
        .where(isnotnull("position"))
        .withColumns(
            {
                "slot": col("slot") * FAN_OUT + size(skipped_counts),
                "position": col("position") - zeroifnull(array_max(skipped_counts)),
            }
        )
        .select(*searches.columns)
    )

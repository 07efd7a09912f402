"""Exact quantiles per group, with a bounded number of values in any task.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. Here only
groups of up to about ``MAX_SORTED_VALUES`` rows are fully sorted. The rows of larger groups are
never shuffled: a coarse histogram identifies the bins that contain the target ranks, and only
those bins are refined until each contains a single distinct value.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    nanvl,
    posexplode,
    when,
    zeroifnull,
)

from reelcast.functions.columns import alias_columns
from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import materialize_lookup_table
from reelcast.operators.skew import prefilter_by_keys, split_hot_keys

MAX_SORTED_VALUES = 100_000

# Bin precision in significant bits for each histogram pass. A double has 53.
_CELL_BITS = (9, 24, 39, 53)


@dataclass(frozen=True)
class Quantile:
    """The value at zero-based rank ``fraction * (n - 1)`` among a column's non-null values.

    A fractional rank is interpolated linearly, or rounded up to the next observed value if
    ``interpolate`` is false. The column must not contain NaN.
    """

    column: str
    fraction: float
    interpolate: bool = True

    @property
    def share(self) -> Fraction:
        return Fraction(self.fraction).limit_denominator(1_000_000)

    def place(self, count_sql: str) -> tuple[str, str, str]:
        """Return SQL for the lower rank, the upper rank and the upper rank's interpolation weight.

        Integer arithmetic avoids floating-point error in the ranks.
        """
        scaled = f"({count_sql} - 1L) * {self.share.numerator}"
        denominator = self.share.denominator
        upper = f"({scaled} + {denominator - 1}) DIV {denominator}"
        lower = f"{scaled} DIV {denominator}" if self.interpolate else upper
        return lower, upper, f"{scaled} % {denominator} / {denominator}"


def median(column: str) -> Quantile:
    """Return the median spec: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5)


def summarize(
    rows: DataFrame, by: Sequence[str], measures: Mapping[str, Quantile | Column]
) -> DataFrame:
    """Aggregate like ``groupBy(by).agg(...)``, accepting Spark aggregates and exact quantiles.

    The input is scanned several times; checkpoint it first if it is expensive to compute.
    """
    quantiles = {
        name: spec for name, spec in measures.items() if isinstance(spec, Quantile)
    }
    other_aggs = alias_columns(
        {name: spec for name, spec in measures.items() if name not in quantiles}
    )
    regular_df, hot_df = split_hot_keys(rows, by, MAX_SORTED_VALUES)

    summary = _quantiles_by_sorting(regular_df, by, quantiles, other_aggs)
    if hot_df is not None:
        hot_summary = _quantiles_by_histogram(hot_df, by, quantiles)
        if other_aggs:
            hot_summary = join_null_safe(
                hot_df.groupBy(*by).agg(*other_aggs), hot_summary, by, "left"
            )
        summary = summary.unionByName(hot_summary) if by else hot_summary
    return summary.select(*by, *measures)


def compute_cumulative_quantiles(
    rows: DataFrame,
    position: str,
    cutoffs: Iterable[int],
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Compute exact quantiles for each cutoff over the rows with ``position <= cutoff``.

    The result stores the cutoff in the ``position`` column. For large inputs, each row is counted
    once regardless of how many cutoffs include it.
    """
    cutoffs, position_col = sorted(set(cutoffs)), col(position)

    def explode_by_cutoff(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("_limit", explode(lit(cutoffs))).filter(
            position_col <= col("_limit")
        )
        return exploded.withColumn(position, col("_limit")).drop("_limit")

    first_cutoff = coalesce(
        *[when(position_col <= cutoff, cutoff) for cutoff in cutoffs]
    )
    bucketed = rows.filter(position_col <= cutoffs[-1]).withColumn(
        position, first_cutoff
    )
    if bucketed.count() <= MAX_SORTED_VALUES:
        return _quantiles_by_sorting(
            explode_by_cutoff(bucketed), [position], quantiles, []
        )
    return _quantiles_by_histogram(bucketed, [position], quantiles, explode_by_cutoff)


def _interpolate(lower: str, upper: str, weight: str) -> Column:
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({weight}))"
    )


def _quantiles_by_sorting(
    rows: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    other_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate small groups by sorting. Quantiles of the same column share one collected array."""
    sorted_arrays, quantile_exprs = {}, {}
    for name, spec in quantiles.items():
        sorted_arrays[name] = expr(
            f"sort_array(collect_list(CAST(`{spec.column}` AS double)))"
        )
        *ranks, weight = spec.place(f"size({name})")
        quantile_exprs[name] = _interpolate(
            *[f"get({name}, int({rank}))" for rank in ranks], weight
        )
    return (
        rows.groupBy(*by)
        .agg(*other_aggs, *alias_columns(sorted_arrays))
        .withColumns(quantile_exprs)
    )


def _quantiles_by_histogram(
    rows: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    expand_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute one row of quantiles per group by refining the bins that contain a target rank.

    A bin (``_cell``) contains ``_count`` of a column's ``_total`` values, ranging from ``_low`` to
    ``_high``, and is preceded by ``_below`` values. Nulls get a separate bin with a count of zero.
    For overlapping groups, ``expand_groups`` replicates a row for each group its key belongs to.
    """
    columns = list(dict.fromkeys(spec.column for spec in quantiles.values()))
    histogram_key = [*by, "_column"]
    value_array = array(*[col(name).cast("double") for name in columns])
    values = rows.select(*by, posexplode(value_array).alias("_column", "_value"))

    quantile_exprs = {}
    for name, spec in quantiles.items():
        *ranks, weight = spec.place("_total")
        column_filter = f"_column = {columns.index(spec.column)}"
        rank_filters = [
            f"{column_filter} AND {rank} - _below BETWEEN 0 AND _count - 1"
            for rank in ranks
        ]
        lower, upper = (
            f"max(_low) FILTER (WHERE {condition})" for condition in rank_filters
        )
        quantile_exprs[name] = _interpolate(
            lower, upper, f"max({weight}) FILTER (WHERE {column_filter})"
        )
    is_target_bin = _build_cell_filter_sql(quantiles.values(), columns)

    bits, *remaining_bits = _CELL_BITS
    coarse_bins = _count_cells(values, histogram_key, bits, lit(0), expand_groups)
    total = F.sum("_count").over(Window.partitionBy(*histogram_key))
    bins = materialize_lookup_table(
        coarse_bins.withColumn("_total", total).filter(is_target_bin)
    )

    while not (unresolved := bins.filter("_low < _high")).isEmpty():
        candidates = values.withColumn("_cell", _cell(bits))
        if expand_groups:
            candidates = expand_groups(
                prefilter_by_keys(candidates, unresolved, ["_column", "_cell"])
            )
        else:
            candidates = prefilter_by_keys(
                candidates, unresolved, [*histogram_key, "_cell"]
            )
        matched = join_null_safe(
            candidates, unresolved, [*histogram_key, "_cell"]
        ).filter("_value BETWEEN _low AND _high")
        bits = remaining_bits.pop(
            -1 if unresolved.filter(f"_count > {MAX_SORTED_VALUES}").isEmpty() else 0
        )
        refined = _count_cells(
            matched, [*histogram_key, "_below", "_total"], bits, col("_below")
        )
        bins = materialize_lookup_table(
            bins.filter("_low <=> _high").unionByName(refined.filter(is_target_bin))
        )
    return bins.groupBy(*by).agg(*alias_columns(quantile_exprs))


def _build_cell_filter_sql(
    quantiles: Iterable[Quantile], columns: Sequence[str]
) -> str:
    """Build a SQL predicate matching the null bin and bins with a value adjacent to a quantile.

    The predicate uses ``exists`` over an array instead of one term per rank. Spark retains filter
    constraints across checkpoints and copies them for every subset of their terms that a later
    step recomputes.
    """
    quantile_structs = ", ".join(
        f"named_struct('place', {columns.index(spec.column)}, "
        f"'share', {spec.share.numerator}, 'parts', {spec.share.denominator})"
        for spec in quantiles
    )
    scaled = "(_total - 1L) * q.share"
    is_adjacent = (
        f"{scaled} > (_below - 1) * q.parts AND {scaled} < (_below + _count) * q.parts"
    )
    return f"_count = 0 OR exists(array({quantile_structs}), q -> q.place = _column AND {is_adjacent})"


def _count_cells(
    values: DataFrame,
    parent_key: Sequence[str],
    bits: int,
    start: Column,
    expand_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build a histogram of the given precision per parent key, with ranks offset by ``start``."""
    preceding_bins = (
        Window.partitionBy(*parent_key)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bin_aggs = {
        "_count": count("_value"),
        "_low": F.min("_value"),
        "_high": F.max("_value"),
    }
    bins = values.groupBy(*parent_key, _cell(bits).alias("_cell")).agg(
        *alias_columns(bin_aggs)
    )
    if expand_groups:
        merge_aggs = {
            "_count": F.sum("_count"),
            "_low": F.min("_low"),
            "_high": F.max("_high"),
        }
        bins = (
            expand_groups(bins)
            .groupBy(*parent_key, "_cell")
            .agg(*alias_columns(merge_aggs))
        )
    return bins.withColumn(
        "_below", start + zeroifnull(F.sum("_count").over(preceding_bins))
    )


def _cell(bits: int) -> Column:
    """Round ``_value`` to ``bits`` significant bits using order-preserving Veltkamp splitting.

    Values large enough to overflow share one bin per sign.
    """
    value = col("_value")
    if bits == _CELL_BITS[-1]:
        return value
    scaled = value * (2.0 ** (_CELL_BITS[-1] - bits) + 1)
    return nanvl(scaled - (scaled - value), value * float("inf"))

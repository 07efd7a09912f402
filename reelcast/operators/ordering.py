"""Running totals and ranks within groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from reelcast.functions.columns import alias_columns
from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import checkpoint


def with_preceding_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``weights`` with that weight's sum over the group's preceding rows.

    A window over the whole group would sort it in one task. Instead, the rows are range-partitioned,
    summed within each partition, and offset by the totals of earlier partitions. Range boundaries
    are sampled, so the partitioned data is checkpointed to ensure both passes see the same ones.
    ``order_by`` should be unique within each group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_range": spark_partition_id(), "_whole": lit(True)}
        )
    )
    group_cols = list(by) or ["_whole"]
    range_group_cols = ["_range", *group_cols]
    local_window = _preceding_rows_window(range_group_cols, order_by)
    sums = {
        name: zeroifnull(F.sum(weight).over(local_window))
        for name, weight in weights.items()
    }

    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions > 1:
        offsets = {
            f"_carry_{n}": F.sum(n).over(_preceding_rows_window(group_cols, ["_range"]))
            for n in weights
        }
        # Only a partition's first group can start in an earlier one, so at most one row each remains.
        offsets_df = (
            partitioned_df.groupBy(*range_group_cols)
            .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
            .select(*range_group_cols, *alias_columns(offsets))
            .dropna(how="all", subset=list(offsets))
        )
        repartitioned_df = partitioned_df.repartitionById(num_partitions, "_range")
        partitioned_df = join_null_safe(
            repartitioned_df, broadcast(offsets_df), range_group_cols, "left"
        )
        sums = {
            name: local_sum + zeroifnull(f"_carry_{name}")
            for name, local_sum in sums.items()
        }
    return partitioned_df.select(*df.columns, *alias_columns(sums))


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_rank(
    df: DataFrame, name: str, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, ordered by ``order_by``."""
    numbered_df = with_preceding_sums(df, by, order_by, {name: lit(1)})
    return numbered_df.withColumn(name, col(name) + 1)


def rank_small_table(*order_by: Column | str) -> Column:
    """Return a 1-based global row number. Only for small, fixed-size tables, e.g. the four seasons."""
    return row_number().over(Window.orderBy(*order_by))

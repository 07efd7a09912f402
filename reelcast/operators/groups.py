"""Deduplication by key and null-safe joins of group aggregates back to their rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct


def keep_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, plus any named aggregates.

    Uses an aggregation rather than a window, so heavily duplicated keys are reduced before the
    shuffle and streaming DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    latest_df = df.groupBy(*key_cols).agg(latest_row, *aggregates)
    return latest_df.select(
        *key_cols, "_last.*", *latest_df.columns[len(key_cols) + 1 :]
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key.

    On a stream, Spark would shuffle all duplicates of a key to a single task, so each Arrow batch
    is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(
                {
                    **{name: batch[name] for name in key_cols},
                    "row": np.arange(len(batch)),
                }
            )
            first_indices = key_table.group_by(
                list(key_cols), use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates(list(key_cols))


def join_null_safe(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``stats_df``, which has one row per group, treating null keys as equal.

    Null-safe keys force a dedicated exchange on both sides of the join, so adaptive query execution
    can split a skewed group even when an aggregation on the same columns comes before or after. If
    ``by`` is empty, the single row of ``stats_df`` is added to every row via a scalar subquery.
    """
    if not by:
        global_stats = stats_df.select(struct(*stats_df.columns)).scalar()
        return df.withColumn("_figures", global_stats).select(*df.columns, "_figures.*")
    key_aliases = {name: f"_group_{name}" for name in by}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(stats_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )

"""Helpers for materializing results once, in a way that survives executor loss."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from reelcast.session import get_checkpoint_dir

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_table(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from records via Arrow, so reading it starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a typically small lookup table that will be joined to a large table.

    Its size is estimated on the executors. If it fits within ``MAX_BROADCAST_BYTES``, it gets a
    broadcast hint to avoid shuffling the large side. Otherwise it falls back to a shuffle join.
    """
    checkpointed_df = checkpoint(df)
    size_bytes = checkpointed_df.agg(F.sum(_estimate_row_bytes(df.schema))).first()[0]
    if size_bytes is None:
        return checkpointed_df.limit(0)
    return (
        broadcast(checkpointed_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else checkpointed_df
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate in-memory row size: 8 bytes per column, 8 of overhead, plus variable-length data."""
    var_length_cols = [
        f.name for f in schema if not isinstance(f.dataType, NumericType | BooleanType)
    ]
    var_length_bytes = (
        octet_length(to_json(struct(*var_length_cols))) if var_length_cols else lit(0)
    )
    return var_length_bytes + 8 * (len(schema) + 1)

"""Arrow UDF execution and checkpointing helpers for the text operators."""

import uuid
from collections.abc import Callable, Mapping

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcast.operators.lineage import checkpoint
from reelcast.shipping import ship_package

# A Python worker needs roughly 40 times the size of its text batch in memory.
BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch byte limit if it is not already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    ship_package(spark)


def release_memory() -> None:
    """Release a worker's unused Arrow memory and switch Arrow to the system allocator NumPy uses.

    Workers are reused, so each allocator would otherwise retain its own peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def text_or_empty(col_name: str) -> Column:
    """Return the column as valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Mapping[str, ArrayLike]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from Arrow batches of ``input_col``.

    Existing columns with the same names are replaced. No shuffle is required, and only
    ``input_col`` is sent to the Python workers.
    """
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_batch(values: pa.Array) -> pa.Array:
        release_memory()
        return pa.RecordBatch.from_pydict(
            batch_fn(values), arrow_schema
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in a filter on its result.
    batch_udf = arrow_udf(compute_batch, output_schema).asNondeterministic()
    temp_col = f"_annotations_{uuid.uuid4().hex}"
    output_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return (
        df.withColumn(temp_col, batch_udf(input_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory and delete its upstream shuffle files.

    Spark would otherwise keep those files until a later garbage collection, so a multi-step job
    would need enough disk space for all of its steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

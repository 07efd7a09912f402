"""Streaming table sources and idempotent, restart-safe table sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelcast.operators.lineage import create_local_table
from reelcast.sources.filesystem import glob_names
from reelcast.sources.tables import TOMBSTONE_COLUMN, read_table, upsert_table
from reelcast.sources.text_formats import read_document, write_document

# Process a backlog in micro-batches of this size, so that progress survives a restart.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, a directory or a single file."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source rejects a single file path, but accepts a glob that matches only that file.
    pattern = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # By default, a file copied in with an old modification time would be ignored.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def start(
    writer: DataStreamWriter,
    output_schema: StructType,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a query, triggered at an interval such as "5 minutes" or else ``availableNow``.

    The output schema is persisted so that the output can be read before any rows arrive.
    """
    write_document(
        SparkSession.active(), output_schema.jsonValue(), f"{output_dir}/schema"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def result_path(output_dir: str) -> str:
    """Return the path of a streaming query's output table."""
    return f"{output_dir}/table"


def empty_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return an empty DataFrame with a streaming query's output schema."""
    return create_local_table(
        spark, [], StructType.fromJson(read_document(spark, f"{output_dir}/schema"))
    )


def read_output_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a streaming query's output table, which is empty until the first micro-batch commits."""
    if not glob_names(spark, f"{output_dir}/progress/commits", "[0-9]*"):
        return empty_result(spark, output_dir)
    return read_table(spark, result_path(output_dir))


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    key: list[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the keys each micro-batch changed.

    Rows hold totals rather than increments, so replaying a micro-batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_table(batch_df, result_path(output_dir), key)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(
        writer, aggregate_df.drop(TOMBSTONE_COLUMN).schema, output_dir, trigger_interval
    )

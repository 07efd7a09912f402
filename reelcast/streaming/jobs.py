"""Streaming jobs. Each takes a stream and an output directory, and resumes from its checkpoint.

No job uses a watermark: late rows are never dropped, so the state keeps one entry per key
indefinitely. Use the RocksDB state store, as ``build_session`` does, to keep that state off-heap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import StreamingQuery

from reelcast.config import HOLDOUT, Split
from reelcast.evaluation.errors import VERSION, by_year_and_band
from reelcast.features.history import ENTITY_KEY_COLUMNS, compute_current_entity_stats
from reelcast.features.history_index import HistoryIndex
from reelcast.ingest.cleaning import film_changes
from reelcast.ingest.collection import deduplicate_hits
from reelcast.ingest.merge import get_latest_records
from reelcast.operators.lineage import create_local_table, materialize_lookup_table
from reelcast.serving.scoring import open_models, rejections, score
from reelcast.serving.screening import daily_drift, screen
from reelcast.sources.tables import read_table, write_table
from reelcast.sources.versions import get_latest_version, list_child_versions
from reelcast.streaming.connectors import (
    empty_result,
    upsert_streaming_aggregate,
    result_path,
    start,
)


def queue_discovered_films(
    hits: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append discovered films to the fetch queue, deduplicated per extract."""
    queue_df = deduplicate_hits(hits)
    writer = queue_df.writeStream.format("parquet").option(
        "path", result_path(output_dir)
    )
    return start(writer, queue_df.schema, output_dir, every)


def maintain_merged_records(
    records: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest nested record and the source record count for each film."""
    merged_df = get_latest_records(records, count("*").alias("source_count"))
    return upsert_streaming_aggregate(merged_df, ["id"], output_dir, every)


def maintain_films(
    records: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the film table. Tombstones stay in state, so older records can't restore deleted films."""
    return upsert_streaming_aggregate(
        film_changes(records), ["film_id"], output_dir, every
    )


def maintain_track_records(
    films: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert current statistics for every director, franchise, company and cast member."""
    return upsert_streaming_aggregate(
        compute_current_entity_stats(films), ENTITY_KEY_COLUMNS, output_dir, every
    )


def monitor_forecasts(
    forecasts: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track forecast error, bias and interval coverage per model version, year and revenue band."""
    key = [VERSION, "release_year", "revenue_band"]
    return upsert_streaming_aggregate(
        by_year_and_band(forecasts), key, output_dir, every
    )


def monitor_requests(
    requests: DataFrame,
    films: DataFrame,
    output_dir: str,
    every: str | None = None,
    holdout: Split = HOLDOUT,
) -> StreamingQuery:
    """Track daily counts of rejected requests, missing budgets and languages unseen in training."""
    train_df = films.filter(holdout.trains_on(year("release_date")))
    languages_df = materialize_lookup_table(
        train_df.select("original_language").distinct()
    )
    drift_df = daily_drift(screen(requests), languages_df)
    return upsert_streaming_aggregate(drift_df, ["request_day"], output_dir, every)


def answer_requests(
    requests: DataFrame,
    history: DataFrame | HistoryIndex,
    model_location: str,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one response per request, a score or a rejection. Read them with ``read_responses``.

    If ``history`` is a film table, it is indexed once at startup so that micro-batches don't scan it.
    """
    spark = requests.sparkSession
    validated_df = screen(requests)
    models = open_models(spark, model_location)
    if not isinstance(history, HistoryIndex):
        history = HistoryIndex.build(history, f"{output_dir}/history_index")

    def build_responses(batch_df: DataFrame) -> DataFrame:
        scores_df = score(batch_df, history, models)
        return scores_df.unionByName(rejections(batch_df), allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the batch and read it back, so it is parsed once and scored with AQE enabled.
        batch_path = f"{output_dir}/screened_requests/batch-{batch_id}"
        write_table(batch_df, batch_path)
        responses_path = f"{result_path(output_dir)}/batch-{batch_id}"
        if get_latest_version(spark, responses_path) is None:
            write_table(build_responses(read_table(spark, batch_path)), responses_path)

    schema = build_responses(create_local_table(spark, [], validated_df.schema)).schema
    return start(
        validated_df.writeStream.foreachBatch(process_batch), schema, output_dir, every
    )


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all responses committed by ``answer_requests``."""
    batch_dirs = list_child_versions(spark, result_path(output_dir))
    return (
        spark.read.parquet(*batch_dirs)
        if batch_dirs
        else empty_result(spark, output_dir)
    )

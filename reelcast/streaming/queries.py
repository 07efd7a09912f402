"""Run each streaming job over a table in a data directory until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelcast.functions.revenue import BUDGET, REVENUE
from reelcast.ingest.merge import RECORD_ORDER
from reelcast.serving.queries import SCORE_COLUMNS
from reelcast.session import new_work_dir
from reelcast.sources import schemas
from reelcast.sources.tables import load, table_path
from reelcast.streaming import jobs
from reelcast.streaming.connectors import read_output_table, read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, table), schemas.STREAMING_TABLE_SCHEMAS[table]
    )


def _run_available_now(
    job: Callable[..., StreamingQuery], stream_df: DataFrame, *job_args
) -> DataFrame:
    output_dir = new_work_dir(stream_df.sparkSession, job.__name__)
    job(stream_df, *job_args, output_dir).awaitTermination()
    return read_output_table(stream_df.sparkSession, output_dir)


def stream_discovered_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch queue of discovered films, deduplicated per extract."""
    return _run_available_now(
        jobs.queue_discovered_films,
        _read_table_stream(spark, data_dir, "discover_hits"),
    )


def stream_merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each film, regardless of arrival order."""
    merged_df = _run_available_now(
        jobs.maintain_merged_records,
        _read_table_stream(spark, data_dir, "extract_records"),
    )
    return merged_df.select(
        col("id").alias("film_id"),
        *RECORD_ORDER,
        "title",
        "release_date",
        "revenue",
        "source_count",
    )


def stream_clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film table after applying all inserts, updates and deletes."""
    films_df = _run_available_now(
        jobs.maintain_films, _read_table_stream(spark, data_dir, "extract_records")
    )
    return films_df.select(
        "film_id",
        "title",
        "release_date",
        BUDGET,
        REVENUE,
        "profitable",
        "genres",
        "director_id",
        "cast_ids_top10",
    )


def stream_entity_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current statistics for every director, franchise, company and cast member."""
    return _run_available_now(
        jobs.maintain_track_records, _read_table_stream(spark, data_dir, "films")
    )


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running error, bias and interval coverage per model version, year and revenue band."""
    return _run_available_now(
        jobs.monitor_forecasts, _read_table_stream(spark, data_dir, "forecasts")
    )


def stream_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of rejected requests, missing budgets and unseen languages."""
    requests_df = _read_table_stream(spark, data_dir, "score_requests")
    return _run_available_now(
        jobs.monitor_requests, requests_df, load(spark, data_dir, "films")
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one response per request: a score from the saved linear models or a rejection."""
    output_dir = new_work_dir(spark, "answer_requests")
    jobs.answer_requests(
        _read_table_stream(spark, data_dir, "score_requests"),
        load(spark, data_dir, "films"),
        table_path(data_dir, "model_artifacts"),
        output_dir,
    ).awaitTermination()
    responses_df = jobs.read_responses(spark, output_dir)
    return responses_df.select(
        "request_id", "status", "film_id", "run_id", *SCORE_COLUMNS
    )

"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelcast.analysis.findings import run_descriptive_report
from reelcast.analysis.quality import run_quality_report
from reelcast.evaluation.delivery import validate_delivery
from reelcast.evaluation.errors import run_evaluation
from reelcast.features.table import run_feature_build, run_feature_refresh
from reelcast.ingest.cleaning import run_cleaning, run_upsert
from reelcast.ingest.collection import run_landing
from reelcast.ingest.loading import run_json_load
from reelcast.ingest.merge import filter_extracts, run_merge
from reelcast.modeling.artifacts import ArtifactError
from reelcast.modeling.classifiers import run_classifier_training
from reelcast.modeling.comparison import FAMILIES, run_comparison
from reelcast.modeling.feature_studies import run_ablation, run_stability
from reelcast.modeling.manifest import Source
from reelcast.modeling.tasks import CLASSIFICATION_TASKS
from reelcast.modeling.training import run_training
from reelcast.operators.integrity import DataError
from reelcast.plans.dashboard_export import run_dashboard_export
from reelcast.plans.full_analysis import full_analysis_run
from reelcast.serving.scoring import run_scoring
from reelcast.session import build_session
from reelcast.sources import schemas
from reelcast.sources.external import import_films_csv, read_record_files
from reelcast.sources.extracts import open_raw_folder
from reelcast.sources.tables import read_table, write_table
from reelcast.streaming import jobs
from reelcast.streaming.connectors import read_output_table, read_stream

Job = Callable[..., DataFrame]

# Help text for positional arguments. Those in TABLE_ARG_HELP are passed to the job as DataFrames.
TABLE_ARG_HELP = {
    "hits": "table of discovery hits",
    "records": "table of raw nested records",
    "films": "film table",
    "features": "feature table",
    "forecasts": "table of saved test predictions",
    "published": "published copy of the predictions",
}
PATH_ARG_HELP = {
    "raw": "folder of JSON extracts, or the output of load or land",
    "inputs": "feature table, whose location goes into the manifest",
    "source": "file or folder to read",
    "inbox": "folder in which Parquet files arrive",
    "models": "folder of a training run, or table of linear models",
    "table": "stored table to update",
    "output": "where to write",
}

# Streaming jobs that need no additional inputs, each paired with the schema of its source files.
STREAMING_JOBS = {
    "queue": (jobs.queue_discovered_films, schemas.DISCOVER_HITS_SCHEMA),
    "merge": (jobs.maintain_merged_records, schemas.EXTRACT_RECORDS_SCHEMA),
    "films": (jobs.maintain_films, schemas.EXTRACT_RECORDS_SCHEMA),
    "track-records": (jobs.maintain_track_records, schemas.FILMS_SCHEMA),
    "forecast-errors": (jobs.monitor_forecasts, schemas.FORECASTS_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and preview its result. Return exit code 1 on a data or model artifact error."""
    options = vars(build_parser().parse_args(argv))
    spark = build_session(options.pop("master"))
    preview_rows = options.pop("show")
    job = options.pop("job")
    arg_names = options.pop("positional")
    job_args = [
        (
            read_table(spark, options.pop(name))
            if name in TABLE_ARG_HELP
            else options.pop(name)
        )
        for name in arg_names
    ]
    if arg_names[0] not in TABLE_ARG_HELP:
        job = partial(job, spark)
    try:
        result = job(*job_args, **options)
    except (DataError, ArtifactError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if preview_rows:
        result.show(preview_rows)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommand options are passed to the job as keyword arguments."""
    parser = argparse.ArgumentParser(
        "reelcast", description="Film revenue analysis on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, arg_names: str, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job, positional=arg_names.split())
        for arg_name in arg_names.split():
            subparser.add_argument(
                arg_name, help={**TABLE_ARG_HELP, **PATH_ARG_HELP}[arg_name]
            )
        return subparser

    run_parser = add_command(
        "run", full_analysis_run, "raw output", "run the whole analysis"
    )
    run_parser.add_argument(
        "--skip-merge", action="store_true", help="reuse the stored merge"
    )

    add_command(
        "land", run_landing, "hits records output", "land discovered films as extracts"
    )
    add_command(
        "load", run_json_load, "source output", "parse a folder of JSON extracts"
    )
    merge_parser = add_command(
        "merge", _merge, "raw output", "merge overlapping extracts"
    )
    merge_parser.add_argument(
        "--only", nargs="+", metavar="FILE", help="names of the extracts to merge"
    )
    add_command("clean", _clean, "raw output", "build the film table")
    add_command(
        "upsert", run_upsert, "records table", "apply new records to a film table"
    )
    import_parser = add_command(
        "import", _import, "source output", "store a film table given as CSV"
    )
    import_parser.add_argument(
        "--id-column", default="film_id", help="name of the key in the file"
    )

    add_command("quality", run_quality_report, "films output", "profile a film table")
    add_command(
        "describe", run_descriptive_report, "films output", "write the summary tables"
    )
    add_command(
        "features", run_feature_build, "films output", "build the feature table"
    )
    add_command("refresh", run_feature_refresh, "films table", "update a feature table")

    train_parser = add_command(
        "train", _train, "inputs output", "train and save the production models"
    )
    train_parser.add_argument(
        "--only",
        choices=[task.name for task in CLASSIFICATION_TASKS],
        help="train one classifier",
    )
    compare_parser = add_command(
        "compare", _compare, "inputs output", "rank revenue model families"
    )
    compare_parser.add_argument(
        "--models", nargs="+", choices=FAMILIES, help="by default all"
    )
    add_command(
        "ablation", run_ablation, "features output", "leave out each input in turn"
    )
    add_command(
        "stability", run_stability, "features output", "compare full and reduced inputs"
    )

    score_parser = add_command(
        "score", _score, "films models output", "forecast raw film records"
    )
    input_group = score_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--requests", help="table of scoring requests")
    input_group.add_argument(
        "--record-files", nargs="+", metavar="PATH", help="one JSON record each"
    )

    add_command(
        "evaluate", run_evaluation, "forecasts output", "write the error reports"
    )
    validate_parser = add_command(
        "validate", _validate, "films forecasts published", "fail on a broken delivery"
    )
    validate_parser.add_argument(
        "--features", help="feature table that must hold the same films"
    )
    add_command(
        "dashboard",
        run_dashboard_export,
        "films forecasts output",
        "export dashboard tables",
    )

    stream_parser = add_command(
        "stream", _stream, "inbox output", "keep a table current as files arrive"
    )
    stream_parser.add_argument(
        "--keep", required=True, choices=STREAMING_JOBS, help="what to maintain"
    )
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; by default, stop once caught up'
    )
    return parser


def _merge(
    spark: SparkSession, raw_dir: str, output_dir: str, only: list[str] | None
) -> DataFrame:
    raw = open_raw_folder(spark, raw_dir)
    return run_merge(filter_extracts(raw, only) if only else raw, output_dir)


def _clean(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    return run_cleaning(open_raw_folder(spark, raw_dir), output_dir)


def _import(
    spark: SparkSession, csv_path: str, films_path: str, id_column: str
) -> DataFrame:
    return write_table(import_films_csv(spark, csv_path, id_column), films_path)


def _train(
    spark: SparkSession, features_path: str, model_dir: str, only: str | None
) -> DataFrame:
    source = Source.at(spark, features_path)
    if only is None:
        return run_training(source.films, model_dir, source=source).predictions
    task = next(task for task in CLASSIFICATION_TASKS if task.name == only)
    return run_classifier_training(source.films, task, model_dir)


def _compare(
    spark: SparkSession, features_path: str, output_dir: str, models: list[str] | None
) -> DataFrame:
    source = Source.at(spark, features_path)
    return run_comparison(source.films, output_dir, models, source=source)


def _validate(
    films: DataFrame, forecasts: DataFrame, published: DataFrame, features: str | None
) -> DataFrame:
    features_df = read_table(films.sparkSession, features) if features else None
    return validate_delivery(films, forecasts, published, features_df, gate=True)


def _score(
    history: DataFrame,
    model_location: str,
    output_dir: str,
    requests: str | None,
    record_files: list[str] | None,
) -> DataFrame:
    spark = history.sparkSession
    requests_df = (
        read_table(spark, requests)
        if requests
        else read_record_files(spark, record_files)
    )
    return run_scoring(requests_df, history, model_location, output_dir)


def _stream(
    spark: SparkSession, inbox: str, output_dir: str, keep: str, every: str | None
) -> DataFrame:
    job, schema = STREAMING_JOBS[keep]
    job(read_stream(spark, inbox, schema), output_dir, every).awaitTermination()
    return read_output_table(spark, output_dir)

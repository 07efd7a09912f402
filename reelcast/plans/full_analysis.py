"""The full analysis pipeline, from raw extracts to trained models and the results table."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelcast.analysis.findings import run_descriptive_report
from reelcast.analysis.quality import run_quality_report
from reelcast.evaluation.delivery import validate_delivery
from reelcast.evaluation.errors import run_evaluation
from reelcast.evaluation.results import (
    FINAL_TEST,
    MEASURES,
    flatten_metrics,
    publish_results,
)
from reelcast.features.table import run_feature_build
from reelcast.ingest.cleaning import CLEANED, run_cleaning
from reelcast.ingest.merge import run_merge
from reelcast.modeling.manifest import Source
from reelcast.modeling.training import TrainingPlan, run_training
from reelcast.operators.lineage import create_local_table
from reelcast.session import run_concurrently, new_work_dir
from reelcast.sources.extracts import open_raw_folder


def full_analysis_run(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    skip_merge: bool = False,
    plan: TrainingPlan | None = None,
) -> DataFrame:
    """Write ``tables``, ``models`` and ``reports`` under ``output_dir`` and return the results.

    Each step reads the persisted output of earlier steps. ``skip_merge`` skips the full merge and
    its reports; cleaning still ingests any extract missing from the stored merge. The results
    table is written last, and only after delivery validation passes.
    """
    output_dir = output_dir or new_work_dir(spark, "analysis")
    tables_dir, models_dir, reports_dir = (
        f"{output_dir}/{name}" for name in ("tables", "models", "reports")
    )

    raw = open_raw_folder(spark, raw_dir)
    if not skip_merge:
        run_merge(raw, tables_dir)
    films = run_cleaning(raw, tables_dir)
    features, _ = run_concurrently(
        spark,
        [
            partial(run_feature_build, films, f"{tables_dir}/features"),
            partial(run_quality_report, films, f"{reports_dir}/quality_report"),
        ],
    )

    training = run_training(
        features, models_dir, plan, Source(films, f"{tables_dir}/{CLEANED}")
    )
    evaluation = run_evaluation(training.predictions, reports_dir)
    holdout = (plan or TrainingPlan()).holdout
    validate_delivery(
        films, training.predictions, evaluation, features, gate=True, holdout=holdout
    )

    run_descriptive_report(features, reports_dir)
    return publish_results(
        _build_results_table(spark, training.metrics), f"{reports_dir}/model_results"
    )


def _build_results_table(spark: SparkSession, metrics: dict) -> DataFrame:
    metrics_df = create_local_table(
        spark, [{"metrics_json": json.dumps(metrics)}], "metrics_json string"
    )
    candidate = when(col("split") == FINAL_TEST, "selected").otherwise(
        col("model_name")
    )
    return flatten_metrics(metrics_df).select(
        "task",
        "split",
        candidate.alias("candidate"),
        "model_name",
        "film_count",
        *MEASURES,
    )

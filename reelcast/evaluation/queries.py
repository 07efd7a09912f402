"""Evaluation jobs that run on the saved predictions in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.evaluation import (
    delivery,
)
from reelcast.functions.revenue import PREDICTED, REVENUE
from reelcast.session import new_work_dir
from reelcast.sources.tables import load


def validate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each delivery check and model version."""
    return delivery.validate_delivery(
        load(spark, data_dir, "films"),
        load(spark, data_dir, "forecasts"),
        load(spark, data_dir, "published_forecasts"),
    )


def forecast_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-film discrepancies between saved and published forecasts."""
    return delivery.reconcile_forecasts(
        load(spark, data_dir, "forecasts"), load(spark, data_dir, "published_forecasts")
    )

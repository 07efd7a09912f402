"""Scoring jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.features.inputs import PRODUCTION_FEATURES
from reelcast.functions.revenue import BUDGET, LOWER, PREDICTED, UPPER
from reelcast.session import new_work_dir
from reelcast.sources.tables import load, table_path, write_table

SCORE_COLUMNS = (
    PREDICTED,
    LOWER,
    UPPER,
    "blockbuster_probability",
    "blockbuster_prediction",
    "profitability_probability",
    "profitability_prediction",
)

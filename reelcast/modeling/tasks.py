"""Prediction tasks: revenue regression, and blockbuster and profitability classification."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p

from reelcast.functions.numbers import to_indicator
from reelcast.functions.revenue import REVENUE, is_blockbuster


@dataclass(frozen=True)
class Task:
    """A prediction target and the ``kind`` saved with its models. Null-label films are excluded."""

    name: str
    kind: str
    label: Callable[[], Column]


REVENUE_TASK = Task("revenue", "revenue_regression", lambda: log1p(REVENUE))
BLOCKBUSTER_TASK = Task(
    "blockbuster", "blockbuster_classification", lambda: to_indicator(is_blockbuster())
)
PROFITABILITY_TASK = Task(
    "profitability", "profitability_classification", lambda: col("profitable")
)

CLASSIFICATION_TASKS = (BLOCKBUSTER_TASK, PROFITABILITY_TASK)
TASKS = (REVENUE_TASK, *CLASSIFICATION_TASKS)

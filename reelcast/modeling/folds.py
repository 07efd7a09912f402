"""Preprocessed training and validation data for each split, shared by all models fitted on it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Model
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, concat, count_if, when

from reelcast.config import Split
from reelcast.features.inputs import PRODUCTION_FEATURES
from reelcast.functions.revenue import (
    BUDGET,
    CAP_FACTOR,
    PREDICTED,
    REVENUE,
    log_revenue_to_usd,
)
from reelcast.modeling.candidates import Candidate
from reelcast.modeling.preparation import Preparation, fit_preparations
from reelcast.modeling.splits import TRAIN, assign_splits
from reelcast.modeling.tasks import REVENUE_TASK, Task
from reelcast.operators.integrity import DataError
from reelcast.operators.lineage import checkpoint
from reelcast.session import run_concurrently

# Overhead of a training partition in row equivalents, and a size limit so that it can be cached.
PARTITION_COST_ROWS = 2_000
MAX_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class Fold:
    """A split's training and validation sets, with ``features`` preprocessed using training stats."""

    split: Split
    preparation: Preparation
    training: DataFrame
    validation: DataFrame
    train_rows: int
    validation_rows: int
    cap_usd: float | None

    def fit(self, candidate: Candidate, task: Task = REVENUE_TASK) -> Model:
        """Fit the candidate on the training set."""
        return candidate.fit(self._examples(task), self.train_rows)

    def fit_each(
        self, candidate: Candidate, feature_sets: Sequence[Sequence[str]]
    ) -> list[Model]:
        """Fit a revenue model per feature set in shared passes. Each takes the fold's full vector."""
        index_sets = [self._slots_of(feature_cols) for feature_cols in feature_sets]
        if not all(index_sets):
            raise DataError(
                f"The training films of split {self.split.name} differ in no input."
            )
        estimator = candidate.estimator(**candidate.settings)
        return estimator.fit_each(self._examples(REVENUE_TASK), index_sets)

    def _examples(self, task: Task) -> DataFrame:
        return self.training.select(
            "features", task.label().cast("double").alias("label")
        )

    def _slots_of(self, feature_cols: Sequence[str]) -> list[int]:
        return [
            index
            for index, name in enumerate(self.preparation.slots())
            if name in feature_cols
        ]

    def forecast(self, model: Model) -> DataFrame:
        """Score the validation set with a revenue model, adding ``log_prediction`` and its USD value."""
        scored_df = with_score(self.validation, model, "log_prediction")
        return scored_df.withColumn(
            PREDICTED, log_revenue_to_usd(col("log_prediction"), self.cap_usd)
        )

    def only_inputs(self, feature_cols: Sequence[str]) -> "Fold":
        """Return the fold with only these features. Preprocessing is per feature, so needs no refit."""
        indices = self._slots_of(feature_cols)
        slicer = VectorSlicer(
            inputCol="all_features", outputCol="features", indices=indices
        )
        train_df, validation_df = (
            slicer.transform(df.withColumnRenamed("features", "all_features"))
            for df in (self.training, self.validation)
        )
        preparation = self.preparation.only_inputs(feature_cols)
        return replace(
            self, preparation=preparation, training=train_df, validation=validation_df
        )

    def with_native_categories(self) -> "Fold":
        """Return the fold with each one-hot encoded feature collapsed into a category index."""
        slots = self.preparation.slots()
        values = vector_to_array(col("features"))
        num_numeric = len(self.preparation.scalings)
        parts = [F.slice(values, 1, num_numeric)]
        nominal_attrs = []
        for name, (_, categories) in self.preparation.encodings.items():
            one_hot = F.slice(values, slots.index(name) + 1, len(categories))
            parts.append(array(array_position(one_hot, 1.0).cast("double")))
            nominal_attrs.append(
                {
                    "idx": num_numeric + len(nominal_attrs),
                    "num_vals": len(categories) + 1,
                }
            )
        metadata = {
            "ml_attr": {
                "attrs": {"nominal": nominal_attrs},
                "num_attrs": num_numeric + len(nominal_attrs),
            }
        }
        train_df, validation_df = (
            df.withColumn("features", array_to_vector(concat(*parts))).withMetadata(
                "features", metadata
            )
            for df in (self.training, self.validation)
        )
        return replace(self, training=train_df, validation=validation_df)

    def require_validation_films(self) -> None:
        """Raise ``DataError`` if the validation set is empty."""
        if not self.validation_rows:
            raise DataError(
                f"Split {self.split.name} has no film of {self.split.validation_years} to judge on."
            )


def with_score(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add a regressor's prediction or a classifier's class 1 probability as ``output_col``."""
    scored_df = model.transform(df)
    is_classifier = (
        "probability" in scored_df.columns and "probability" not in df.columns
    )
    score = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return scored_df.select(*df.columns, score.alias(output_col))


def prepare_folds(
    features: DataFrame,
    splits: Sequence[Split],
    feature_cols: Sequence[str] = PRODUCTION_FEATURES,
) -> list[Fold]:
    """Build one fold per split from a materialized feature table.

    Training rows are partitioned and sorted deterministically. Trees sample by row position, so
    this keeps a fit independent of the cluster, file layout, later films and task retries. Sorting
    by budget speeds up trees by a third, because adjacent rows then mostly take the same branches.
    """
    spark = features.sparkSession
    split_stats, preparations = run_concurrently(
        spark,
        [
            partial(_collect_split_stats, features, splits),
            partial(fit_preparations, features, splits, feature_cols),
        ],
    )

    def prepare_fold(split: Split) -> Fold:
        train_rows, validation_rows, max_revenue = split_stats[split.train_end]
        preparation = preparations[split]
        year = F.year("release_date")
        if not preparation.slots():
            raise DataError(
                f"The training films of split {split.name} differ in no input."
            )
        partitioned_df = (
            features.filter(split.trains_on(year))
            .repartition(_choose_partition_count(train_rows), "film_id")
            .sortWithinPartitions(BUDGET, "film_id")
        )
        train_df = checkpoint(
            preparation.transform(partitioned_df)[REVENUE, "profitable", "features"]
        )
        validation_df = preparation.transform(features.filter(split.validates_on(year)))
        cap_usd = CAP_FACTOR * max_revenue
        return Fold(
            split,
            preparation,
            train_df,
            validation_df,
            train_rows,
            validation_rows,
            cap_usd,
        )

    return run_concurrently(spark, [partial(prepare_fold, split) for split in splits])


def _collect_split_stats(
    features: DataFrame, splits: Sequence[Split]
) -> dict[int, list]:
    """Return training and validation row counts and max training revenue, keyed by ``train_end``."""
    is_train = col("side") == TRAIN
    grouped = assign_splits(features, splits).groupBy("train_end")
    stats_df = grouped.agg(
        count_if(is_train), count_if(~is_train), F.max(when(is_train, col(REVENUE)))
    )
    split_stats = {
        train_end: stats for train_end, *stats in stats_df.dropna().collect()
    }
    for split in splits:
        if split.train_end not in split_stats:
            raise DataError(
                f"Split {split.name} has no film up to {split.train_end} to train on."
            )
    return split_stats


def _choose_partition_count(num_rows: int) -> int:
    """Choose a partition count. The square root balances partition overhead against partition size."""
    optimal_count = math.ceil(math.sqrt(num_rows / PARTITION_COST_ROWS))
    return max(optimal_count, math.ceil(num_rows / MAX_PARTITION_ROWS))

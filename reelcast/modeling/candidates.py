"""Candidate estimators and their hyperparameters for each task."""

import math
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VarianceThresholdSelector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, stddev_pop, when

from reelcast.config import SEED
from reelcast.modeling.ensembles import (
    GBTClassifier,
    GBTRegressor,
    RandomForestClassifier,
    RandomForestRegressor,
)
from reelcast.operators.integrity import DataError

# Cap the depth: each level doubles the size of the model, which every executor holds in memory.
FOREST_DEPTH = 5

# The PCA decomposition runs in a single process, and its cost is cubic in the number of features.
MAX_PCA_FEATURES = 1_000

# Non-forest estimators run hundreds of cheap iterations, so smaller partitions are mostly overhead.
MIN_ITERATIVE_PARTITION_ROWS = 12_000

# Principal components with variance at or below this threshold contain only rounding error.
_VARIANCE_EPSILON = 1e-16

# Spark's Java LAPACK is not thread-safe: concurrent decompositions can corrupt its state or hang.
_PCA_LOCK = threading.Lock()


@dataclass(frozen=True)
class Candidate:
    """An estimator class and its hyperparameters.

    ``penalty`` is the L2 regularization strength relative to the sum of squared errors or, halved,
    to the summed log loss. ``balanced`` gives both classes the same total weight.
    ``native_categories`` makes a backtest use categorical features instead of one-hot encoding.
    """

    estimator: type[Estimator]
    settings: Mapping[str, object] = field(default_factory=dict)
    penalty: float | None = None
    balanced: bool = False
    native_categories: bool = False

    def with_settings(self, **overrides: object) -> "Candidate":
        """Return a copy with the given settings overridden."""
        return replace(self, settings={**self.settings, **overrides})

    def describe(self) -> dict:
        """Return the candidate as a dict of plain values for a manifest."""
        return {
            "estimator": self.estimator.__name__,
            **self.settings,
            "penalty": self.penalty,
            "balanced": self.balanced,
            "native_categories": self.native_categories,
        }

    @property
    def fits_many_input_sets(self) -> bool:
        """Whether this candidate can be trained with the estimator's ``fit_each`` method."""
        uses_default_options = (
            not (self.balanced or self.native_categories) and self.penalty is None
        )
        return uses_default_options and hasattr(self.estimator, "fit_each")

    def fit(self, train_df: DataFrame, num_rows: int) -> Model:
        """Fit on ``train_df``, which has ``num_rows`` rows of ``features`` and ``label``."""
        params = dict(self.settings)
        if "numTrees" not in params:
            train_df = train_df.coalesce(
                math.ceil(num_rows / MIN_ITERATIVE_PARTITION_ROWS)
            )
        if self.balanced or self.penalty is not None:
            label_mean, label_stddev = train_df.agg(
                avg("label"), stddev_pop("label")
            ).first()
        if self.balanced:
            if not label_stddev:
                raise DataError("The training films must hold both classes.")
            if self.estimator is RandomForestClassifier:
                params["classWeights"] = (0.5 / (1 - label_mean), 0.5 / label_mean)
            else:
                class_fraction = when(col("label") == 1, label_mean).otherwise(
                    1 - label_mean
                )
                train_df = train_df.withColumn("weight", 0.5 / class_fraction)
                params["weightCol"] = "weight"
        if self.penalty is not None:
            # Spark regularizes the mean loss and, for least squares, divides by the label stddev.
            scale = label_stddev if self.estimator is LinearRegression else 1.0
            params["regParam"] = self.penalty * scale / num_rows
        estimator = self.estimator(**params)
        if self.estimator is LogisticRegression:
            estimator = _with_pca(estimator, train_df)
        return estimator.fit(train_df)


def _with_pca(estimator: LogisticRegression, train_df: DataFrame) -> Estimator:
    """Wrap the estimator in a PCA pipeline unless the feature count exceeds ``MAX_PCA_FEATURES``.

    The rotation changes neither the L2 penalty nor the optimal model, which gives zero weight to
    zero-variance components. It decorrelates the features, without which the optimizer needs
    hundreds of iterations, and more as the table grows.
    """
    num_features = train_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    if num_features > MAX_PCA_FEATURES:
        return estimator
    with _PCA_LOCK:
        pca_model = PCA(k=num_features, inputCol="features", outputCol="axes").fit(
            train_df
        )
    variance_selector = VarianceThresholdSelector(
        featuresCol="axes",
        outputCol="varying_axes",
        varianceThreshold=_VARIANCE_EPSILON,
    )
    return Pipeline(
        stages=[pca_model, variance_selector, estimator.setFeaturesCol("varying_axes")]
    )


def get_feature_vector_size(model: Model) -> int:
    """Return the size of the ``features`` vector that a fitted candidate expects."""
    return (
        model.stages[0].getK()
        if isinstance(model, PipelineModel)
        else model.numFeatures
    )


_LINEAR_PARAMS = {"standardization": False, "maxIter": 2500, "tol": 1e-13}
_FOREST_PARAMS = {
    "numTrees": 250,
    "maxDepth": FOREST_DEPTH,
    "minInstancesPerNode": 4,
    "featureSubsetStrategy": "0.8",
    "seed": SEED,
    # Enough for the histograms of almost a full tree level per pass, even with 12 concurrent fits.
    "maxMemoryInMB": 64,
}
_BOOSTING_PARAMS = {"maxIter": 180, "stepSize": 0.04, "maxDepth": 2, "seed": SEED}

REGRESSORS = {
    "ridge": Candidate(LinearRegression, _LINEAR_PARAMS, penalty=10.0),
    "random_forest": Candidate(RandomForestRegressor, _FOREST_PARAMS),
    "gradient_boosting": Candidate(
        GBTRegressor, {**_BOOSTING_PARAMS, "lossType": "absolute"}
    ),
}
CLASSIFIERS = {
    "logistic_regression": Candidate(
        LogisticRegression, _LINEAR_PARAMS, penalty=1.0, balanced=True
    ),
    "random_forest": Candidate(RandomForestClassifier, _FOREST_PARAMS, balanced=True),
    "gradient_boosting": Candidate(GBTClassifier, _BOOSTING_PARAMS),
}

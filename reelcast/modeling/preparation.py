"""Imputation, scaling and encoding of model features, fitted on each split's training set only.

Spark ML's built-in stages would change the models: its imputer uses an approximate median and fails
on an all-null column, and its scaler uses the sample standard deviation. They would also rescan the
table for each stage and split, whereas here all splits and features share the same scans.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    posexplode,
    rint,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
    year,
    zeroifnull,
    zip_with,
)

from reelcast.config import ALL_SPLITS, Split
from reelcast.features.inputs import CATEGORICAL_FEATURES, PRODUCTION_FEATURES
from reelcast.functions.columns import array_of, nested_literal, alias_columns
from reelcast.functions.numbers import to_indicator, is_true, ratio_or_zero
from reelcast.modeling.splits import TRAIN, VALIDATION, assign_splits
from reelcast.operators.groups import join_null_safe
from reelcast.operators.integrity import DataError
from reelcast.operators.lineage import checkpoint
from reelcast.operators.ordering import with_preceding_sums
from reelcast.operators.quantiles import compute_cumulative_quantiles, median
from reelcast.session import run_concurrently

SPLIT_FEATURE_KEY = ["train_end", "feature"]

# Each category adds a model parameter. Cardinality this high means a column contains free text.
MAX_CATEGORIES = 100_000

# Floating-point sums vary slightly with row order. Rounding the scaled values keeps equal inputs
# equal, so tree models see the same split candidates on every run.
_ROUNDING_SCALE = 1e10
_SCALINGS_SCHEMA = "array<struct<fill double, center double, spread double>>"


def compute_numeric_scaling(
    features: DataFrame,
    splits: Sequence[Split] = ALL_SPLITS,
    inputs: Sequence[str] = PRODUCTION_FEATURES,
) -> DataFrame:
    """Compute median imputation, scaling and validation statistics per split and numeric feature.

    ``varies`` is true when the feature is not constant in the training set. Post-imputation moments
    are derived from the pre-imputation ones, so imputed values are never materialized.
    """
    numeric_cols = [name for name in inputs if name not in CATEGORICAL_FEATURES]
    medians_df = compute_cumulative_quantiles(
        features.withColumn("train_end", year("release_date")),
        "train_end",
        [split.train_end for split in splits],
        {name: median(name) for name in numeric_cols},
    )
    stats_df = _compute_moments(features, splits, numeric_cols).join(
        medians_df.unpivot("train_end", numeric_cols, "feature", "median"),
        SPLIT_FEATURE_KEY,
    )

    fill_value = col("fill_value")
    center = col("center")
    varies = col("varies")

    def imputed_moment(
        side: str, observed_moment: Column, fill_moment: Column
    ) -> Column:
        null_fraction = try_divide(f"{side}_nulls", f"{side}_rows")
        return (1 - null_fraction) * observed_moment + null_fraction * fill_moment

    def mean_squared_deviation(side: str) -> Column:
        observed_moment = col(f"{side}_variance") + F.pow(
            col(f"{side}_mean") - center, 2
        )
        return imputed_moment(side, observed_moment, F.pow(fill_value - center, 2))

    mean = imputed_moment("train", col("train_mean"), fill_value)
    return (
        stats_df.withColumn("fill_value", zeroifnull("median"))
        .withColumn("center", when(varies, mean).otherwise(fill_value))
        .withColumn(
            "spread", when(varies, sqrt(mean_squared_deviation("train"))).otherwise(1.0)
        )
        .select(
            *SPLIT_FEATURE_KEY,
            is_true(varies).alias("varies"),
            "train_nulls",
            "fill_value",
            "center",
            "spread",
            "validation_nulls",
            (mean_squared_deviation("validation") / F.pow("spread", 2)).alias(
                "validation_mean_square"
            ),
        )
    )


def _compute_moments(
    features: DataFrame, splits: Sequence[Split], numeric_cols: Sequence[str]
) -> DataFrame:
    """Compute train and validation row count, null count, mean and variance per split and feature.

    These are pooled from yearly aggregates, so each film is read once even if it is in many splits.
    """
    exploded_values = posexplode(array_of(numeric_cols, "double")).alias(
        "place", "value"
    )
    yearly_stats_df = (
        features.select(
            trunc("release_date", "year").alias("release_date"), *numeric_cols
        )
        .select("release_date", exploded_values)
        .groupBy("release_date", "place")
        .agg(
            F.count("*").alias("films"),
            F.count("value").alias("present"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn("feature", lit(list(numeric_cols))[col("place")])
    )

    def when_side(side: str, expr: str) -> Column:
        return when(col("side") == side, F.expr(expr))

    aggregates = {
        "varies": F.min(when_side(TRAIN, "least")) < F.max(when_side(TRAIN, "greatest"))
    }
    for side in (TRAIN, VALIDATION):
        sum_of_squares = F.sum(
            when_side(side, "present * (variance + pow(mean - side_mean, 2))")
        )
        aggregates |= {
            f"{side}_rows": zeroifnull(F.sum(when_side(side, "films"))),
            f"{side}_nulls": zeroifnull(F.sum(when_side(side, "films - present"))),
            f"{side}_mean": zeroifnull(F.max(when_side(side, "side_mean"))),
            f"{side}_variance": ratio_or_zero(
                sum_of_squares, F.sum(when_side(side, "present"))
            ),
        }
    side_window = Window.partitionBy(*SPLIT_FEATURE_KEY, "side")
    total, count = (
        F.sum(F.expr(expr)).over(side_window) for expr in ("present * mean", "present")
    )
    return (
        assign_splits(yearly_stats_df, splits)
        .repartition(*SPLIT_FEATURE_KEY)
        .withColumn("side_mean", try_divide(total, count))
        .groupBy(*SPLIT_FEATURE_KEY)
        .agg(*alias_columns(aggregates))
    )


def compute_category_encoding(
    features: DataFrame,
    splits: Sequence[Split] = ALL_SPLITS,
    inputs: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute post-imputation film counts and the one-hot index per split, feature and category.

    Nulls are imputed with the training mode. Categories unseen in training get a null index.
    """
    is_seen = col("train_count") > 0
    indexed_df = with_preceding_sums(
        _count_categories(features, splits, inputs),
        SPLIT_FEATURE_KEY,
        ["category"],
        {"indicator_no": to_indicator(is_seen)},
    )
    return indexed_df.withColumn(
        "indicator_no", when(is_seen, col("indicator_no").cast("int"))
    )


def _count_categories(
    features: DataFrame, splits: Sequence[Split], inputs: Sequence[str]
) -> DataFrame:
    is_train = col("side") == TRAIN
    counts_df = checkpoint(
        assign_splits(features, splits)
        .unpivot(["train_end", "side"], list(inputs), "feature", "category")
        .groupBy(*SPLIT_FEATURE_KEY, "category")
        .agg(
            count_if(is_train).alias("train_count"),
            count_if(~is_train).alias("validation_count"),
        )
    )
    has_category = isnotnull("category")
    mode_sort_key = when(has_category, struct(-col("train_count"), "category"))
    modes_df = (
        counts_df.filter("train_count > 0")
        .groupBy(*SPLIT_FEATURE_KEY)
        .agg(min_by("category", mode_sort_key).alias("fill"))
    )
    return (
        join_null_safe(counts_df, modes_df, SPLIT_FEATURE_KEY)
        .withColumn("category", coalesce("category", "fill"))
        .filter(has_category)
        .groupBy(*SPLIT_FEATURE_KEY, "category")
        .agg(
            F.sum("train_count").alias("train_count"),
            F.sum("validation_count").alias("validation_count"),
            bool_or(col("category").eqNullSafe(col("fill"))).alias("is_fill"),
        )
    )


class NumericScaling(NamedTuple):
    """Imputation and standardization parameters for a numeric feature."""

    fill: float
    center: float
    spread: float


class CategoryEncoding(NamedTuple):
    """Imputation and one-hot encoding parameters for a categorical feature."""

    fill: str
    categories: list[str]


@dataclass(frozen=True)
class Preparation:
    """Assembles ``inputs`` into a vector: scaled numeric features, then one-hot encoded categories."""

    inputs: list[str]
    scalings: dict[str, NumericScaling]
    encodings: dict[str, CategoryEncoding]

    @classmethod
    def from_document(cls, document: Mapping) -> "Preparation":
        """Deserialize the output of ``dataclasses.asdict`` after a JSON round trip."""
        return cls(
            document["inputs"],
            {
                name: NumericScaling(*values)
                for name, values in document["scalings"].items()
            },
            {
                name: CategoryEncoding(*values)
                for name, values in document["encodings"].items()
            },
        )

    def only_inputs(self, inputs: Sequence[str]) -> "Preparation":
        """Return a copy restricted to the given features, preserving their existing order."""
        return Preparation(
            [name for name in self.inputs if name in inputs],
            {
                name: scaling
                for name, scaling in self.scalings.items()
                if name in inputs
            },
            {
                name: encoding
                for name, encoding in self.encodings.items()
                if name in inputs
            },
        )

    def slots(self) -> list[str]:
        """Return the source feature name for each position in the vector."""
        one_hot_slots = [
            name
            for name, encoding in self.encodings.items()
            for _ in encoding.categories
        ]
        return [*self.scalings, *one_hot_slots]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``features`` vector column, stored as sparse when that saves space.

        Categories are resolved by hash lookup, and an unseen category is encoded as all zeros.
        """
        df = df.drop("features")
        scalings = nested_literal(
            [scaling._asdict() for scaling in self.scalings.values()], _SCALINGS_SCHEMA
        )
        scaled = array_to_vector(
            zip_with(array_of(self.scalings, "double"), scalings, _standardize)
        )
        prepared_df = df.select(
            "*",
            scaled.alias(
                "_numbers", metadata=_vector_size_metadata(len(self.scalings))
            ),
        )
        prepared_df, one_hot_cols = _one_hot_encode(prepared_df, self.encodings)
        assembler = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols], outputCol="_vector"
        )
        vector = col("_vector").alias(
            "features", metadata=_vector_size_metadata(len(self.slots()))
        )
        return assembler.transform(prepared_df).select(*df.columns, vector)


def _vector_size_metadata(size: int) -> dict:
    """Build column metadata with the vector size, so Spark ML does not run a job to infer it."""
    return {"ml_attr": {"num_attrs": size}}


def _standardize(value: Column, scaling: Column) -> Column:
    z_score = (coalesce(value, scaling["fill"]) - scaling["center"]) / scaling["spread"]
    return rint(z_score * _ROUNDING_SCALE) / _ROUNDING_SCALE


def _one_hot_encode(
    df: DataFrame, encodings: Mapping[str, CategoryEncoding]
) -> tuple[DataFrame, list[str]]:
    """Add a sparse one-hot vector per feature and return the DataFrame and those column names."""
    if not encodings:
        return df, []
    imputed_cols, index_cols, one_hot_cols = (
        [f"_{step}_{name}" for name in encodings]
        for step in ("filled", "index", "indicators")
    )
    labels = [encoding.categories for encoding in encodings.values()]
    imputed_exprs = [
        coalesce(name, lit(encoding.fill)) for name, encoding in encodings.items()
    ]
    indexer = StringIndexerModel.from_arrays_of_labels(
        labels, imputed_cols, index_cols, handleInvalid="keep"
    )
    df = indexer.transform(df.withColumns(dict(zip(imputed_cols, imputed_exprs))))
    # Strip the indexer's metadata, or the encoder would create a named attribute for every category.
    df = df.withColumns({name: col(name) + 0 for name in index_cols})
    # Fit on one row of max indices to set the vector sizes. Larger indices encode as all zeros.
    max_indices = [
        lit(len(categories) - 1).alias(name)
        for name, categories in zip(index_cols, labels)
    ]
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
    )
    encoder_model = encoder.fit(
        df.sparkSession.range(1, numPartitions=1).select(max_indices)
    )
    return encoder_model.transform(df), one_hot_cols


def fit_preparations(
    features: DataFrame, splits: Sequence[Split], inputs: Sequence[str]
) -> dict[Split, Preparation]:
    """Fit a ``Preparation`` for each split, collecting only the fitted parameters to the driver.

    Features that are constant in the training set are left out of the vector. They carry no signal
    and would make Spark fall back from its exact least-squares solver to an iterative one.
    """
    categorical_cols = [name for name in inputs if name in CATEGORICAL_FEATURES]
    numeric_cols = [name for name in inputs if name not in CATEGORICAL_FEATURES]

    def fit_scalings() -> dict[tuple, NumericScaling]:
        if not numeric_cols:
            return {}
        rows = (
            compute_numeric_scaling(features, splits, numeric_cols)
            .filter("varies")
            .collect()
        )
        return {
            (r.train_end, r.feature): NumericScaling(r.fill_value, r.center, r.spread)
            for r in rows
        }

    def fit_encodings() -> dict[tuple, CategoryEncoding]:
        if not categorical_cols:
            return {}
        train_categories_df = _count_categories(
            features, splits, categorical_cols
        ).filter("train_count > 0")
        rows = train_categories_df.take(MAX_CATEGORIES * len(splits) + 1)
        if len(rows) > MAX_CATEGORIES * len(splits):
            raise DataError(
                f"More than {MAX_CATEGORIES} categories are too many for indicators."
            )
        fitted = {
            (r.train_end, r.feature): CategoryEncoding(r.category, [])
            for r in rows
            if r.is_fill
        }
        for row in sorted(rows, key=lambda row: row.category):
            fitted[row.train_end, row.feature].categories.append(row.category)
        return {
            key: encoding
            for key, encoding in fitted.items()
            if len(encoding.categories) > 1
        }

    def get_split_params(fitted: dict, split: Split) -> dict:
        keys = [(split.train_end, name) for name in inputs]
        return {key[1]: fitted[key] for key in keys if key in fitted}

    scalings, encodings = run_concurrently(
        features.sparkSession, [fit_scalings, fit_encodings]
    )
    return {
        split: Preparation(
            list(inputs),
            get_split_params(scalings, split),
            get_split_params(encodings, split),
        )
        for split in splits
    }

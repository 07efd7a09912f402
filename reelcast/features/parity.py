"""Training-serving skew checks: a film must get the same feature values on both paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit, posexplode, struct

from reelcast.features.inputs import ALL_FEATURES, CATEGORICAL_FEATURES
from reelcast.features.table import with_model_inputs
from reelcast.functions.numbers import is_within_tolerance
from reelcast.functions.revenue import REVENUE

OUTCOME_COLUMNS = (REVENUE, "profitable", "vote_average")
SIDES = ("training", "serving")


def mask_outcomes(films: DataFrame) -> DataFrame:
    """Set the outcome columns to null to simulate pre-release data."""
    return films.withColumns(
        {name: lit(None).cast(films.schema[name].dataType) for name in OUTCOME_COLUMNS}
    )


def check_parity(films: DataFrame) -> DataFrame:
    """Compute every film's features on the training and serving paths and compare them."""
    serving = with_model_inputs(mask_outcomes(films), history=films)
    return compare_features(with_model_inputs(films), serving)


def compare_features(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Return one row per feature with each side's null count and sum, and the mismatch count.

    A film is a mismatch if its values differ or it is missing from either side.
    """
    exploded = (
        _pack_features(training, "training")
        .join(_pack_features(serving, "serving"), "film_id", "full")
        .select(
            *SIDES, posexplode(lit(list(ALL_FEATURES))).alias("input_no", "feature")
        )
    )
    is_present = {side: col(side).isNotNull() for side in SIDES}
    numeric = {side: get(f"{side}.numbers", "input_no") for side in SIDES}
    categorical = {side: get(f"{side}.texts", "input_no") for side in SIDES}
    is_null = {
        side: is_present[side] & numeric[side].isNull() & categorical[side].isNull()
        for side in SIDES
    }

    in_both = is_present["training"] & is_present["serving"]
    categorical_matches = categorical["training"].eqNullSafe(categorical["serving"])
    numeric_matches = numeric["training"].eqNullSafe(
        numeric["serving"]
    ) | is_within_tolerance(numeric["serving"], numeric["training"])
    return exploded.groupBy("feature").agg(
        count_if(in_both).alias("films_compared"),
        *[count_if(is_null[side]).alias(f"{side}_nulls") for side in SIDES],
        *[F.sum(numeric[side]).alias(f"{side}_sum") for side in SIDES],
        count_if(~(in_both & categorical_matches & numeric_matches)).alias(
            "mismatches"
        ),
    )


def _pack_features(features: DataFrame, side: str) -> DataFrame:
    """Pack each film's features into a numeric and a string array, both in feature order."""
    null_value = lit(None)
    numeric_cols = [
        null_value if name in CATEGORICAL_FEATURES else name for name in ALL_FEATURES
    ]
    categorical_cols = [
        name if name in CATEGORICAL_FEATURES else null_value for name in ALL_FEATURES
    ]
    packed = struct(
        array(*numeric_cols).alias("numbers"), array(*categorical_cols).alias("texts")
    )
    return features.select("film_id", packed.alias(side))

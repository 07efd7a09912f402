"""Temporal train/validation splits: assignment, summary counts and baseline evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from reelcast.config import ALL_SPLITS, Split
from reelcast.evaluation.regression import error_measures
from reelcast.functions.columns import alias_columns
from reelcast.functions.revenue import REVENUE, is_blockbuster
from reelcast.operators.lineage import create_local_table, materialize_lookup_table
from reelcast.operators.quantiles import median, summarize

TRAIN, VALIDATION = "train", "validation"


def assign_splits(films_df: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Return one row per film and split it belongs to, adding ``train_end`` and ``side``."""
    year = F.year("release_date")
    assignments = [
        struct(
            lit(split.train_end).alias("train_end"),
            when(split.trains_on(year), TRAIN)
            .when(split.validates_on(year), VALIDATION)
            .alias("side"),
        )
        for split in splits
    ]
    return films_df.select("*", inline(array(*assignments))).filter(isnotnull("side"))


def summarize_splits(
    films_df: DataFrame, splits: Sequence[Split] = ALL_SPLITS
) -> DataFrame:
    """Count films and labels per split and side, and flag the splits usable for each classifier."""
    counts_df = (
        assign_splits(films_df, splits)
        .groupBy("train_end", "side")
        .agg(
            count("*").alias("film_count"),
            count_if(is_blockbuster()).alias("blockbuster_count"),
            count("profitable").alias("labelled_count"),
            count_if(col("profitable") == 1).alias("profitable_count"),
        )
    )
    split_sides_df = create_local_table(
        films_df.sparkSession,
        [
            {"train_end": s.train_end, "side": side}
            for s in splits
            for side in (TRAIN, VALIDATION)
        ],
        "train_end int, side string",
    )
    split_window = Window.partitionBy("train_end")
    has_both_classes = {
        "blockbuster_usable": col("blockbuster_count").between(
            1, col("film_count") - 1
        ),
        "profitability_usable": col("profitable_count").between(
            1, col("labelled_count") - 1
        ),
    }
    return (
        split_sides_df.join(counts_df, ["train_end", "side"], "left")
        .fillna(0)
        .withColumns(
            {
                name: bool_and(cond).over(split_window)
                for name, cond in has_both_classes.items()
            }
        )
    )


def evaluate_median_baseline(
    films_df: DataFrame, splits: Sequence[Split] = ALL_SPLITS
) -> DataFrame:
    """Compute per-split errors of predicting the training median, the baseline for revenue models."""
    assigned_df = assign_splits(films_df, splits)
    baselines_df = summarize(
        assigned_df.filter(col("side") == TRAIN),
        ["train_end"],
        {"train_rows": count("*"), "baseline_usd": median(REVENUE)},
    )
    return (
        assigned_df.filter(col("side") == VALIDATION)
        .join(materialize_lookup_table(baselines_df), "train_end")
        .groupBy("train_end")
        .agg(
            first("train_rows").alias("train_rows"),
            count("*").alias("validation_rows"),
            first("baseline_usd").alias("baseline_usd"),
            *alias_columns(error_measures("baseline_usd")),
        )
    )

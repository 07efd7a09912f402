"""Spearman rank correlation with pairwise deletion of missing values."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from reelcast.functions.columns import nested_literal
from reelcast.operators.groups import join_null_safe
from reelcast.operators.ordering import with_preceding_sums


def compute_spearman(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``spearman`` for each ordered pair (``feature_a``, ``feature_b``).

    Ranks are exact and computed over the rows where both columns are non-null, with ties assigned
    their average rank. A single sort covers all pairs: each distinct value is counted once per
    paired column, which gives it one rank per pair. ``key`` must be unique.
    """
    indices = range(len(columns))
    pairs = list(product(indices, repeat=2))
    flagged_df = df.select(
        key,
        *[isnotnull(name).alias(f"has_{b}") for b, name in enumerate(columns)],
        array(*[col(name).cast("double") for name in columns]).alias("numbers"),
    )
    pair_count_exprs = [
        [expr(f"count_if(has_{a} AND has_{b})") for b in indices] for a in indices
    ]
    pair_counts = list(
        flagged_df.agg(*[array(*counts) for counts in pair_count_exprs]).first()
    )

    values_df = flagged_df.select(
        "*", posexplode("numbers").alias("column_no", "value")
    )
    values_df = values_df.filter(isnotnull("value"))
    ranks_df = _compute_centred_ranks(values_df, pair_counts)
    pivot_exprs = [
        f"sum(if(column_no = {a}, rank_{b}, NULL)) AS rank_{a}_{b}" for a, b in pairs
    ]
    pivoted_df = (
        join_null_safe(
            values_df.select(key, "column_no", "value"),
            ranks_df,
            ["column_no", "value"],
        )
        .repartition(key)
        .groupBy(key)
        .agg(*map(expr, pivot_exprs))
    )
    matrix = [
        struct(
            lit(columns[a]).alias("feature_a"),
            lit(columns[b]).alias("feature_b"),
            lit(pair_counts[a][b]).cast("long").alias("pair_count"),
            _pearson_coefficient(min(a, b), max(a, b)).alias("spearman"),
        )
        for a, b in pairs
    ]
    return pivoted_df.agg(array(*matrix).alias("matrix")).select(inline("matrix"))


def _compute_centred_ranks(
    values_df: DataFrame, pair_counts: Sequence[Sequence[int]]
) -> DataFrame:
    """Compute the mean-centred rank of each column's distinct values, once per paired column."""
    indices = range(len(pair_counts))
    tie_counts_df = values_df.groupBy("column_no", "value").agg(
        *[count_if(f"has_{b}").alias(f"ties_{b}") for b in indices]
    )
    weights = {f"below_{b}": col(f"ties_{b}") for b in indices}
    rank_exprs = [
        f"below_{b} + (ties_{b} - totals[column_no][{b}]) / 2 AS rank_{b}"
        for b in indices
    ]
    return (
        with_preceding_sums(tie_counts_df, ["column_no"], ["value"], weights)
        .withColumn("totals", nested_literal(pair_counts, "array<array<bigint>>"))
        .selectExpr("column_no", "value", *rank_exprs)
    )


def _pearson_coefficient(a: int, b: int) -> Column:
    """Build a Pearson correlation aggregate of two centred rank columns; null if either is constant."""
    x, y = f"rank_{a}_{b}", f"rank_{b}_{a}"
    x_sum_squares = f"sum(if(isnull({y}), NULL, {x} * {x}))"
    y_sum_squares = f"sum(if(isnull({x}), NULL, {y} * {y}))"
    corr = f"try_divide(sum({x} * {y}), sqrt({x_sum_squares} * {y_sum_squares}))"
    return expr(f"if(abs({corr}) > 1, signum({corr}), {corr})")

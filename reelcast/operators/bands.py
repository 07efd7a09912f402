"""Binning of values into bands bounded by exact quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    get,
    lit,
    posexplode,
    size,
    when,
)

from reelcast.functions.numbers import to_indicator, is_true
from reelcast.operators.groups import join_null_safe
from reelcast.operators.lineage import materialize_lookup_table
from reelcast.operators.quantiles import Quantile, summarize

QUARTILES = 4
BAND_COLUMNS = ("band_index", "band_low", "band_high")


def compute_quantile_edges(
    df: DataFrame, column: str, by: Sequence[str] = (), num_bands: int = QUARTILES
) -> DataFrame:
    """Compute ``edges`` per group: ``num_bands + 1`` evenly spaced quantiles from min to max."""
    inner_edges = {
        f"_edge_{i}": Quantile(column, i / num_bands) for i in range(1, num_bands)
    }
    edges = {"_least": F.min(column), **inner_edges, "_greatest": F.max(column)}
    return materialize_lookup_table(
        summarize(df, by, edges).select(*by, array(*edges).alias("edges"))
    )


def count_inner_edges_below(value: Column, edges: Column, num_bands: int) -> Column:
    """Count the edges strictly below ``value``, excluding the first and last edge."""
    return sum(
        (to_indicator(is_true(get(edges, i) < value)) for i in range(1, num_bands)),
        lit(0),
    )


def with_band(
    df: DataFrame,
    column: str,
    edges_df: DataFrame,
    by: Sequence[str] = (),
    num_bands: int = QUARTILES,
) -> DataFrame:
    """Add each row's band index and the band's lower and upper edges.

    Edges are deduplicated, so equal values always share a band. Every band except the first excludes
    its lower edge. The band is null for null values and for groups with a single distinct value.
    """
    distinct_edges = col("_edges")
    has_band = col(column).isNotNull() & (size(distinct_edges) > 1)
    index = when(
        has_band, count_inner_edges_below(col(column), distinct_edges, num_bands)
    )
    return (
        join_null_safe(
            df,
            edges_df.select(*by, array_distinct("edges").alias("_edges")),
            by,
            "left",
        )
        .withColumn("band_index", index)
        .withColumns(_band_edges(distinct_edges))
        .drop("_edges")
    )


def list_bands(edges_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per band, including empty bands."""
    distinct_edges = array_distinct("edges")
    return (
        edges_df.select("*", posexplode(distinct_edges).alias("band_index", "_edge"))
        .withColumns(_band_edges(distinct_edges))
        .filter(col("band_high").isNotNull())
        .select(*by, *BAND_COLUMNS)
    )


def _band_edges(edges: Column) -> dict[str, Column]:
    index = col("band_index")
    return {"band_low": get(edges, index), "band_high": get(edges, index + 1)}

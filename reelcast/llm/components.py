"""Find the connected components of a graph by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond". Adjacency lists are never
collected: each step is a partial aggregation and a join that Spark can split across tasks.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from reelcast.llm.runtime import checkpoint_and_free_shuffles
from reelcast.operators.groups import join_null_safe


def find_connected_components(
    links_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``root``."""
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
    ]
    edges_df = checkpoint_and_free_shuffles(
        links_df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_and_free_shuffles(_small_star(_large_star(edges_df)))
    return edges_df


def find_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each node of a zero-indexed, in-memory graph."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return degrees_df.filter((col("is_leaf") == 1) & (col("edges") > 1)).count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = join_null_safe(edges_df, min_neighbour_df, ["root"], "left")
    return joined_df.select(
        "node", coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined_df = join_null_safe(edges_df, min_neighbour_df, ["node"])
    return joined_df.select(
        node.alias("node"), col("smallest").alias("root")
    ).distinct()

"""Readers for extracts in the landing directory. Each collection run publishes one delivery.

A delivery contains ``records`` (extract records, partitioned by batch and sort order), ``sidecars``
(one JSON line of metadata per extract) and ``merged`` (each batch's records merged by film).
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelcast.sources.versions import list_versions

EXTRACT_KEY = ["batch_id", "sort_by"]
SIDECAR_SCHEMA = """
    batch_id bigint, sort_by string, start_year int, end_year int, pages_per_year int,
    page_count bigint, movie_count bigint, collected_at_utc string, schema_version string,
    location string
"""
TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS'Z'"


def deliveries_path(landing_dir: str) -> str:
    """Return the deliveries path under a landing directory."""
    return f"{landing_dir}/deliveries"


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the directories of all published deliveries, oldest first."""
    return list_versions(spark, deliveries_path(landing_dir))


def read_sidecars(spark: SparkSession, delivery_dirs: list[str]) -> DataFrame:
    """Read the sidecar metadata of every extract in the given deliveries."""
    return spark.read.schema(SIDECAR_SCHEMA).json(
        [f"{path}/sidecars" for path in delivery_dirs]
    )


def read_records(
    spark: SparkSession, delivery_dirs: list[str], schema: StructType | str
) -> DataFrame:
    """Read the records of one or more deliveries. ``schema`` includes the partition columns."""
    dfs = [
        spark.read.schema(schema).parquet(f"{path}/records") for path in delivery_dirs
    ]
    return reduce(DataFrame.unionByName, dfs)

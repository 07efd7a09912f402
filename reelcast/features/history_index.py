"""Precomputed daily entity snapshots, for scoring many small batches against the same history."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, last, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from reelcast.features.history import (
    ENTITY_KEY_COLUMNS,
    compute_daily_entity_snapshots,
    explode_entities,
    aggregate_by_role,
    join_history_features,
)
from reelcast.features.inputs import ROLE_METRICS, ROLES
from reelcast.operators.groups import join_null_safe
from reelcast.operators.running_totals import prior_days_window
from reelcast.operators.skew import prefilter_by_keys
from reelcast.sources.text_formats import read_document, write_document
from reelcast.sources.versions import new_version, resolve_read_path

FILMS_PER_BUCKET = 250_000


class HistoryIndex:
    """End-of-day metric snapshots per entity and release date, partitioned by entity hash."""

    def __init__(self, spark: SparkSession, path: str):
        version_dir = resolve_read_path(spark, path)
        metadata = read_document(spark, f"{version_dir}/layout")
        self._buckets = metadata["buckets"]
        schema = StructType.fromJson(metadata["schema"])
        self._records = spark.read.schema(schema).parquet(f"{version_dir}/records")

    @classmethod
    def build(cls, films: DataFrame, path: str) -> "HistoryIndex":
        """Build the index from a film table, write it to ``path`` and return it."""
        spark = films.sparkSession
        buckets = max(1, math.ceil(films.count() / FILMS_PER_BUCKET))
        snapshots = compute_daily_entity_snapshots(films).select(
            *ENTITY_KEY_COLUMNS,
            "day",
            struct(*ROLE_METRICS["franchise"]).alias("record"),
            _entity_hash_bucket(buckets).alias("bucket"),
        )
        with new_version(spark, path) as version_dir:
            rebalanced = snapshots.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *ENTITY_KEY_COLUMNS
            )
            rebalanced.write.partitionBy("bucket").parquet(f"{version_dir}/records")
            metadata = {"buckets": buckets, "schema": snapshots.schema.jsonValue()}
            write_document(spark, metadata, f"{version_dir}/layout")
        return cls(spark, path)

    def with_track_records(self, films: DataFrame, key: str = "film_id") -> DataFrame:
        """Add history features, reading only the partitions that contain the films' entities."""
        film_entities = explode_entities(films).select(
            key, *ENTITY_KEY_COLUMNS, col("release_date").alias("day")
        )
        bucket_ids = film_entities.agg(
            collect_set(_entity_hash_bucket(self._buckets))
        ).first()[0]
        snapshots = prefilter_by_keys(
            self._records.filter(col("bucket").isin(bucket_ids)),
            film_entities,
            ENTITY_KEY_COLUMNS,
        )
        # Each side has at most one row per entity and day, so the date range bounds the window size.
        as_of_metrics = (
            snapshots.unionByName(
                film_entities.drop(key).distinct(), allowMissingColumns=True
            )
            .withColumn(
                "latest",
                last("record", ignorenulls=True).over(
                    prior_days_window(ENTITY_KEY_COLUMNS)
                ),
            )
            .filter("record IS NULL AND latest IS NOT NULL")
            .select(*ENTITY_KEY_COLUMNS, "day", "latest.*")
        )
        history_features = aggregate_by_role(
            join_null_safe(film_entities, as_of_metrics, [*ENTITY_KEY_COLUMNS, "day"]),
            key,
            ROLES,
        )
        return join_history_features(films, [history_features], key, ROLES)


def _entity_hash_bucket(buckets: int) -> Column:
    return pmod(xxhash64(*ENTITY_KEY_COLUMNS), lit(buckets))

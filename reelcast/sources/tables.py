"""Versioned Parquet tables that support full overwrites and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelcast.operators.groups import keep_latest_per_key
from reelcast.operators.lineage import checkpoint
from reelcast.operators.skew import anti_join_with_bitmap
from reelcast.sources.filesystem import get_folder_size
from reelcast.sources.versions import (
    list_versions,
    has_unversioned_data,
    get_latest_version,
    new_version,
)

TOMBSTONE_COLUMN = "is_removed"

# Every COMPACTION_INTERVAL upserts, compact if changes are at least this share of the table's bytes.
COMPACTION_INTERVAL = 16
COMPACTION_SHARE = 0.1

_CHANGES_DIR = "_changes"
_KEY_METADATA_FIELD = "reelcast.key"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from a data directory."""
    return read_table(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet, or the current state of a table written by this module.

    The result is a snapshot, so later writes to the table do not affect it.
    """
    version_dir = get_latest_version(spark, path)
    base_df = spark.read.parquet(version_dir or path)
    change_dirs = (
        list_versions(spark, f"{version_dir}/{_CHANGES_DIR}") if version_dir else []
    )
    if not change_dirs:
        return base_df

    changes_df = spark.read.parquet(*change_dirs)
    key = [
        field.name
        for field in changes_df.schema
        if _KEY_METADATA_FIELD in field.metadata
    ]
    latest_df = keep_latest_per_key(
        changes_df.withColumn("_file", col("_metadata.file_path")), key, ["_file"]
    )
    return _apply_changes(base_df, latest_df, key)


def _apply_changes(
    rows: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    unchanged_df = anti_join_with_bitmap(rows, changes_df, key)
    return unchanged_df.unionByName(
        changes_df.filter(~col(TOMBSTONE_COLUMN)).select(*rows.columns)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table and read it back, so that downstream steps don't recompute it."""
    spark = rows.sparkSession
    with new_version(spark, path) as version_dir:
        rows.write.parquet(version_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(version_dir)


def upsert_table(changes_df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Upsert one row per non-null key, deleting keys whose ``is_removed`` is true.

    Only the changes are written, and applying them is idempotent. Once enough changes accumulate,
    they are compacted into a new table version. An unversioned Parquet directory is merged with
    the changes to form the first version.
    """
    spark = changes_df.sparkSession
    if TOMBSTONE_COLUMN not in changes_df.columns:
        changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, lit(False))
    version_dir = get_latest_version(spark, path)
    if version_dir is None:
        if has_unversioned_data(spark, path):
            write_table(
                _apply_changes(spark.read.parquet(path), checkpoint(changes_df), key),
                path,
            )
        else:
            write_table(
                changes_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN), path
            )
        return

    for name in key:
        changes_df = changes_df.withMetadata(name, {_KEY_METADATA_FIELD: True})
    changes_dir = f"{version_dir}/{_CHANGES_DIR}"
    write_table(changes_df, changes_dir)
    is_check_due = len(list_versions(spark, changes_dir)) % COMPACTION_INTERVAL == 0
    if is_check_due and get_folder_size(
        spark, changes_dir
    ) >= COMPACTION_SHARE * get_folder_size(spark, version_dir):
        compact_table(spark, path)


def compact_table(spark: SparkSession, path: str) -> DataFrame:
    """Compact pending changes into a new version that any Parquet reader can use."""
    return write_table(read_table(spark, path), path)

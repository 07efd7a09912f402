"""Merge and deduplicate overlapping extracts into one nested record per film."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelcast.functions.dates import to_utc_ntz, parse_iso_date
from reelcast.functions.lists import SEPARATOR
from reelcast.operators.groups import join_null_safe, keep_latest_per_key
from reelcast.operators.integrity import DataError, checksum
from reelcast.operators.lineage import checkpoint, materialize_lookup_table
from reelcast.session import run_concurrently
from reelcast.sources.extracts import RawExtracts, parse_extract_stamp
from reelcast.sources.tables import read_table, upsert_table, write_table
from reelcast.sources.text_formats import write_csv, write_json
from reelcast.sources.versions import get_latest_version, resolve_read_path

# The latest record is the last one by file name, then record number. Modification times are
# not used for ordering because copying a file can change them.
RECORD_ORDER = ("source_file", "record_no")

MERGED_TABLE = "merged_records"

_TOTAL_COLUMNS = ("source_record_count", "unique_movie_count", "duplicate_movie_count")


def get_latest_records(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest full record for each film. Records with a null id are dropped."""
    return keep_latest_per_key(
        records.filter(col("id").isNotNull()), ["id"], RECORD_ORDER, *aggregates
    )


def count_records_per_film(records: DataFrame) -> DataFrame:
    """Count the records for each film, including duplicates within a single file."""
    records_with_id = records.filter(col("id").isNotNull())
    return records_with_id.groupBy("id").agg(count("*").alias("source_count"))


def filter_extracts(
    raw: RawExtracts, file_filter: Sequence[str] | Column
) -> RawExtracts:
    """Filter the extracts by a list of file names or by a predicate on the file listing."""
    condition = (
        file_filter
        if isinstance(file_filter, Column)
        else col("file_name").isin(*file_filter)
    )
    files = raw.files.filter(condition)
    return RawExtracts(_filter_records_by_file(raw.records, files), files)


def find_duplicates(records: DataFrame) -> DataFrame:
    """Return the films with more than one record, along with each record's source file.

    Records are pre-aggregated by file, so ``collect_list`` holds one entry per file, not per record.
    """
    counts_per_file = (
        records.filter(col("id").isNotNull()).groupBy("id", "source_file").count()
    )
    file_names = transform(
        sort_array(collect_list(struct("source_file", "count"))),
        lambda file: array_repeat(file["source_file"], file["count"].cast("int")),
    )
    return (
        counts_per_file.groupBy(col("id").alias("film_id"))
        .agg(
            F.sum("count").alias("source_count"),
            array_join(flatten(file_names), SEPARATOR).alias("source_files"),
        )
        .filter(col("source_count") > 1)
    )


def compute_extract_coverage(raw: RawExtracts) -> DataFrame:
    """Return each extract's row count, year range and provenance, with overall totals on every row."""
    year = F.year(parse_iso_date(col("release_date")))
    file_stats = raw.records.groupBy("source_file").agg(
        count("*").alias("row_count"),
        F.min(year).alias("start_year_observed"),
        F.max(year).alias("end_year_observed"),
    )
    file_listing = raw.files.withColumnRenamed("file_name", "source_file")
    file_coverage = file_stats.join(file_listing, "source_file", "full").select(
        "source_file",
        zeroifnull("row_count").alias("row_count"),
        coalesce("collected_at_utc", parse_extract_stamp(col("source_file"))).alias(
            "collected_at_utc"
        ),
        "start_year_observed",
        "end_year_observed",
        coalesce("sort_by", lit("unknown_legacy_extract")).alias("collection_strategy"),
        coalesce("schema_version", lit("legacy")).alias("schema_version"),
    )
    counts_per_id = raw.records.groupBy("id").count()
    totals = counts_per_id.agg(
        zeroifnull(F.sum("count")).alias("source_record_count"),
        count("id").alias("unique_movie_count"),
        count(when(col("count") > 1, col("id"))).alias("duplicate_movie_count"),
    )
    return join_null_safe(file_coverage, totals, by=[])


def require_records(raw: RawExtracts) -> None:
    """Raise ``DataError`` if there are no records, to avoid overwriting a table with an empty one."""
    if raw.records.isEmpty():
        raise DataError("The extracts hold no record.")


def write_full_merge(raw: RawExtracts, output_dir: str) -> DataFrame:
    """Rebuild the merged table from all extracts and write a manifest of its source files."""
    path = f"{output_dir}/{MERGED_TABLE}"
    merged = write_table(get_latest_records(raw.records), path)
    _write_source_manifest(_build_source_manifest(raw), path)
    return merged


def run_merge(raw: RawExtracts, output_dir: str) -> DataFrame:
    """Write the merged records and the duplicate and coverage reports, then return the records."""
    require_records(raw)
    merged, _, _ = run_concurrently(
        raw.records.sparkSession,
        [
            lambda: write_full_merge(raw, output_dir),
            lambda: write_csv(
                find_duplicates(raw.records), f"{output_dir}/duplicate_report"
            ),
            lambda: _write_coverage(raw, output_dir),
        ],
    )
    return merged


def refresh_merge(raw: RawExtracts, output_dir: str) -> DataFrame:
    """Incrementally refresh the merged table, using file modification times to detect changes.

    Nothing is written if the source files are unchanged. New files are deduplicated separately,
    and only records that are new or supersede the stored ones are upserted. A file modified or
    deleted since the last merge may have lost records, so it triggers a full rebuild. The manifest
    is written last, so an interrupted run is safe to retry.
    """
    spark = raw.records.sparkSession
    path = f"{output_dir}/{MERGED_TABLE}"
    manifest_path = get_latest_version(
        spark, f"{resolve_read_path(spark, path)}/_sources"
    )
    if manifest_path is None:
        return write_full_merge(raw, output_dir)

    manifest = _build_source_manifest(raw)
    file_state = struct("modified_at", "fingerprint")
    stored_manifest = spark.read.schema(manifest.schema).parquet(manifest_path)
    previous_states = stored_manifest.select("file_name", file_state.alias("earlier"))
    file_states = manifest.select("file_name", file_state.alias("now")).join(
        previous_states, "file_name", "full"
    )
    changed_files = materialize_lookup_table(
        file_states.filter("now IS DISTINCT FROM earlier")
    )
    is_new = isnull("earlier")
    if changed_files.isEmpty():
        return read_table(spark, path)
    if not changed_files.filter(~is_new).isEmpty():
        return write_full_merge(raw, output_dir)

    position = struct(*RECORD_ORDER)
    stored_positions = read_table(spark, path).select(
        "id", position.alias("stored_position")
    )
    updates = (
        get_latest_records(_filter_records_by_file(raw.records, changed_files))
        .join(stored_positions, "id", "left")
        .filter(col("stored_position").isNull() | (position > col("stored_position")))
        .drop("stored_position")
    )
    upsert_table(updates, path, ["id"])
    _write_source_manifest(manifest, path)
    return read_table(spark, path)


def _write_coverage(raw: RawExtracts, output_dir: str) -> None:
    """Write a per-extract coverage table and a single JSON report with its rows and the totals."""
    file_coverage = checkpoint(compute_extract_coverage(raw))
    file_entry = struct(*file_coverage.drop(*_TOTAL_COLUMNS).columns)
    report = file_coverage.agg(
        to_utc_ntz(current_timestamp()).alias("generated_at_utc"),
        *[F.max(name).alias(name) for name in _TOTAL_COLUMNS],
        sort_array(collect_list(file_entry)).alias("source_files"),
    )
    write_json(file_coverage, f"{output_dir}/coverage_by_file")
    write_json(report, f"{output_dir}/coverage_report")


def _filter_records_by_file(records: DataFrame, files: DataFrame) -> DataFrame:
    file_names = materialize_lookup_table(
        files.select(col("file_name").alias("source_file"))
    )
    return records.join(file_names, "source_file", "left_semi").select(*records.columns)


def _build_source_manifest(raw: RawExtracts) -> DataFrame:
    """Return one row per source file: its modification time if listed, else a checksum of its records."""
    listed_files = raw.files.select("file_name", "modified_at")
    files_with_records = raw.records.select(
        col("source_file").alias("file_name")
    ).distinct()
    unlisted_files = (
        _filter_records_by_file(
            raw.records, files_with_records.join(listed_files, "file_name", "left_anti")
        )
        .groupBy(col("source_file").alias("file_name"))
        .agg(checksum(raw.records.columns).alias("fingerprint"))
    )
    return listed_files.unionByName(unlisted_files, allowMissingColumns=True)


def _write_source_manifest(manifest: DataFrame, path: str) -> None:
    table_dir = resolve_read_path(manifest.sparkSession, path)
    write_table(
        manifest.withColumn("merged_at", current_timestamp()), f"{table_dir}/_sources"
    )

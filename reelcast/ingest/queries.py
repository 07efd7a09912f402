"""Ingestion jobs that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from reelcast.functions.revenue import BUDGET, REVENUE
from reelcast.ingest import collection, merge
from reelcast.operators.lineage import checkpoint, materialize_lookup_table
from reelcast.session import new_work_dir
from reelcast.sources.extracts import open_raw_folder
from reelcast.sources.tables import load, write_table
from reelcast.sources.text_formats import write_csv


def land_collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the discovered films with sidecar files and a run index. Return one row per extract."""
    return collection.run_landing(
        load(spark, data_dir, "discover_hits"),
        load(spark, data_dir, "extract_records"),
        new_work_dir(spark, "landing"),
    )


def strategy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films each discovery sort order finds per year, and those exclusive to it."""
    return collection.compute_sort_order_overlap(load(spark, data_dir, "discover_hits"))


def approx_strategy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of discovered films per sort order, per year and overall."""
    return collection.estimate_distinct_films(load(spark, data_dir, "discover_hits"))


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracts, write the reports and return the latest record for each film."""
    raw = open_raw_folder(spark, data_dir)
    merged = merge.run_merge(raw, new_work_dir(spark, "merge"))
    return merged.join(merge.count_records_per_film(raw.records), "id").select(
        col("id").alias("film_id"),
        *merge.RECORD_ORDER,
        "title",
        "release_date",
        "budget",
        "revenue",
        zeroifnull(array_size("credits.cast")).alias("cast_count"),
        "source_count",
    )


def merge_strategy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the extracts whose sidecar file specifies one of the default sort orders."""
    has_default_sort_order = col("sort_by").isin(*collection.DEFAULT_SORT_ORDERS)
    raw = merge.filter_extracts(
        open_raw_folder(spark, data_dir), has_default_sort_order
    )
    merge.require_records(raw)
    merged = merge.write_full_merge(raw, new_work_dir(spark, "merge"))

    sort_orders = materialize_lookup_table(
        raw.files.select(col("file_name").alias("source_file"), "sort_by")
    )
    provenance = (
        raw.records.join(sort_orders, "source_file")
        .groupBy("id")
        .agg(
            max_by("sort_by", "source_file").alias("sort_by"),
            count("*").alias("source_count"),
            count_distinct("sort_by").cast("int").alias("strategy_count"),
        )
    )
    return merged.join(provenance, "id").select(
        col("id").alias("film_id"),
        *merge.RECORD_ORDER,
        "sort_by",
        "title",
        "revenue",
        "source_count",
        "strategy_count",
    )


def refresh_stale_merge(
    spark: SparkSession, data_dir: str, merged_as_of: str = "2025-10-01 00:00:00"
) -> DataFrame:
    """Write the merge as of a cutoff, refresh it with newer files and report each film's change kind."""
    raw = open_raw_folder(spark, data_dir)
    output_dir = new_work_dir(spark, "merge")
    modified_by_cutoff = col("modified_at") <= lit(merged_as_of).cast("timestamp_ntz")
    before = merge.write_full_merge(
        merge.filter_extracts(raw, modified_by_cutoff), output_dir
    )
    after = merge.refresh_merge(raw, output_dir)

    position = struct(*merge.RECORD_ORDER)
    change_kind = (
        when(isnull("previous"), "added")
        .when(col("previous") == position, "kept")
        .otherwise("replaced")
    )
    return after.join(
        before.select("id", position.alias("previous")), "id", "left"
    ).select(
        col("id").alias("film_id"),
        *merge.RECORD_ORDER,
        "revenue",
        col("previous.source_file").alias("previous_source_file"),
        change_kind.alias("change_kind"),
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of the films with duplicate records and return it."""
    report = checkpoint(merge.find_duplicates(load(spark, data_dir, "extract_records")))
    write_csv(report, new_work_dir(spark, "duplicate_report"))
    return report


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's row count, year range and provenance, with overall totals."""
    return merge.compute_extract_coverage(open_raw_folder(spark, data_dir))

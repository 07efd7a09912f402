"""Tests for landing, merging and cleaning raw records."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from reelcast.ingest import collection, merge
from reelcast.operators.integrity import DataError
from reelcast.sources import schemas
from reelcast.sources.extracts import open_raw_folder
from reelcast.sources.versions import list_versions, get_latest_version
from tests.support import (
    index_by_key,
    read_csv_rows,
    read_json_rows,
    make_raw_extracts,
    make_raw_record,
    make_raw_records_df,
    make_df,
    collect_job_metrics,
    read_output_text,
)

A = "movies_a.json"
B = "movies_b.json"
C = "movies_c.json"
POPULAR = "popularity.desc"
OBSCURE = "popularity.asc"


def get_record_sources_by_id(merged_df):
    return {
        key: (row.source_file, row.record_no)
        for key, row in index_by_key(merged_df, "id").items()
    }


def list_files(folder):
    return sorted(Path(folder).rglob("*"))


def test_merge_deduplicates_keeping_last_record_in_file_name_order(spark, folder):
    records = [
        make_raw_record(1, A),
        make_raw_record(1, B, 1),
        make_raw_record(1, B, 2, revenue=0.0),
        make_raw_record(2, B),
    ]
    records += [make_raw_record(None, A, 1), make_raw_record(None, A, 2)]
    merged_df = merge.run_merge(
        make_raw_extracts(spark, records, {A: 9, B: 1, C: 2}), folder
    )

    assert get_record_sources_by_id(merged_df) == {1: (B, 2), 2: (B, 0)}
    assert merged_df.dtypes == make_raw_records_df(spark).dtypes
    assert read_csv_rows(f"{folder}/duplicate_report") == [
        {"film_id": "1", "source_count": "3", "source_files": f"{A}; {B}; {B}"}
    ]
    coverage = {
        row["source_file"]: row for row in read_json_rows(f"{folder}/coverage_by_file")
    }
    assert coverage[C] == {
        "source_file": C,
        "row_count": 0,
        "collected_at_utc": "c",
        "start_year_observed": None,
        "end_year_observed": None,
        "collection_strategy": "unknown_legacy_extract",
        "schema_version": "legacy",
        "source_record_count": 6,
        "unique_movie_count": 2,
        "duplicate_movie_count": 1,
    }
    report = json.loads(read_output_text(f"{folder}/coverage_report"))
    assert (
        datetime.fromisoformat(report["generated_at_utc"])
        and report["source_record_count"] == 6
    )
    row_counts = [
        (entry["source_file"], entry["row_count"]) for entry in report["source_files"]
    ]
    assert row_counts == [(A, 3), (B, 3), (C, 0)]


def test_filter_extracts_excludes_unlisted_files(spark, folder):
    extracts = make_raw_extracts(
        spark,
        [make_raw_record(1, A), make_raw_record(1, B), make_raw_record(2, B, 1)],
        {A: 1, B: 2},
    )
    assert get_record_sources_by_id(
        merge.run_merge(merge.filter_extracts(extracts, [A]), folder)
    ) == {1: (A, 0)}


@pytest.mark.parametrize("job", [merge.run_merge])
def test_empty_input_raises_and_writes_nothing(spark, folder, job):
    with pytest.raises(DataError, match="no record"):
        job(make_raw_extracts(spark, [], {A: 1}), folder)
    assert not list_files(folder)


def test_refresh_merges_new_files_and_is_idempotent(spark, folder):
    existing_records = [make_raw_record(1, B), make_raw_record(2, B, 1)]
    merge.write_full_merge(make_raw_extracts(spark, existing_records, {B: 1}), folder)
    extracts = make_raw_extracts(
        spark,
        [
            *existing_records,
            make_raw_record(1, A),
            make_raw_record(3, A, 1),
            make_raw_record(2, C),
        ],
        {B: 1, A: 5},
    )

    expected = {1: (B, 0), 2: (C, 0), 3: (A, 1)}
    assert get_record_sources_by_id(merge.refresh_merge(extracts, folder)) == expected
    written_files = list_files(folder)
    assert get_record_sources_by_id(merge.refresh_merge(extracts, folder)) == expected
    assert list_files(folder) == written_files


def test_refresh_drops_records_removed_from_modified_file(spark, folder):
    merge.write_full_merge(
        make_raw_extracts(
            spark, [make_raw_record(1, A), make_raw_record(2, A, 1)], {A: 1}
        ),
        folder,
    )
    refreshed_df = merge.refresh_merge(
        make_raw_extracts(spark, [make_raw_record(2, A)], {A: 2}), folder
    )
    assert get_record_sources_by_id(refreshed_df) == {2: (A, 0)}


def test_refresh_drops_records_of_deleted_file(spark, folder):
    before = make_raw_extracts(
        spark,
        [make_raw_record(1, A), make_raw_record(1, B), make_raw_record(2, B, 1)],
        {A: 1, B: 1},
    )
    merge.write_full_merge(before, folder)
    after = make_raw_extracts(
        spark, [make_raw_record(1, A), make_raw_record(3, C)], {A: 1, C: 2}
    )
    assert get_record_sources_by_id(merge.refresh_merge(after, folder)) == {
        1: (A, 0),
        3: (C, 0),
    }


def test_refresh_detects_changes_to_file_without_modification_time(spark, folder):
    snapshots = [
        [make_raw_record(1)],
        [make_raw_record(1), make_raw_record(2, A, 1)],
        [make_raw_record(1, title="New"), make_raw_record(2, A, 1)],
    ]
    for records in snapshots:
        refreshed_df = merge.refresh_merge(
            make_raw_extracts(spark, records, {}), folder
        )
        assert index_by_key(refreshed_df, "id") == index_by_key(
            make_raw_records_df(spark, *records), "id"
        )


def make_discover_hits_df(spark, *rows):
    return make_df(
        spark,
        schemas.DISCOVER_HITS_SCHEMA,
        [(*row, datetime(2026, 1, 1)) for row in rows],
    )


def test_landing_rejects_invalid_batches_and_is_idempotent(spark, folder):
    initial_hits = [
        (1, POPULAR, 2010, 1, 1),
        (1, POPULAR, 2012, 2, 1),
        (1, POPULAR, 2011, 1, 99),
    ]
    initial_hits += [(2, POPULAR, 2010, 1, 1), (2, "title.asc", 2010, 1, None)]
    all_hits = [*initial_hits, (1, OBSCURE, 2010, 1, 2)]
    details_df = make_raw_records_df(
        spark, make_raw_record(1, A), make_raw_record(1, B), make_raw_record(2, B, 1)
    )

    report_df = collection.run_landing(
        make_discover_hits_df(spark, *initial_hits), details_df, folder
    )
    assert sorted(report_df.collect()) == [
        (1, POPULAR, "landed", 2010, 2012, 2, 6, 2, 1),
        (2, POPULAR, "refused", 2010, 2010, 1, 1, 1, 0),
        (2, "title.asc", "refused", 2010, 2010, 1, 1, 0, 0),
    ]
    for _ in range(2):
        collection.run_landing(
            make_discover_hits_df(spark, *all_hits), details_df, folder
        )
    _, delivery_path = list_versions(spark, f"{folder}/deliveries")
    assert get_record_sources_by_id(spark.read.parquet(f"{delivery_path}/records")) == {
        2: (B, 1)
    }
    assert get_record_sources_by_id(spark.read.parquet(f"{delivery_path}/merged")) == {
        1: (B, 0),
        2: (B, 1),
    }
    run_index = read_json_rows(f"{folder}/run_index")
    assert sorted((row["sort_by"], row["schema_version"]) for row in run_index) == [
        (OBSCURE, "2.0"),
        (POPULAR, "2.0"),
    ]


def test_landing_shuffles_each_record_at_most_twice(spark, folder):
    # Use random overviews so that shuffle compression cannot shrink them.
    overviews = [random.Random(n).randbytes(10_000).hex() for n in range(50)]
    details_df = make_raw_records_df(
        spark, *[make_raw_record(n, A, n, overview=o) for n, o in enumerate(overviews)]
    )
    hits_df = make_discover_hits_df(
        spark, *[(n % 3, POPULAR, 2010, 1, n) for n in range(50)]
    )
    metrics = collect_job_metrics(
        spark, lambda: collection.run_landing(hits_df, details_df, folder)
    )
    # Expect one shuffle to select each record and one to place it in the output.
    assert 0 < metrics["shuffled_bytes"] < 2.5 * sum(map(len, overviews))


def test_batch_merge_keeps_last_sort_order_for_full_and_incremental_batches(
    spark, folder
):
    def land_hits(title, *hits):
        hits_df = make_discover_hits_df(
            spark, *[(batch_id, sort_by, 2010, 1, n) for batch_id, sort_by, n in hits]
        )
        details = [
            make_raw_record(n, B, record_no, title=title)
            for record_no, n in enumerate([1, 2, 3, None])
        ]
        details = make_raw_records_df(spark, make_raw_record(1, A), *details, *details)
        collection.run_landing(hits_df, details, folder)
        delivery_path = get_latest_version(spark, f"{folder}/deliveries")
        records_df, merged_df = (
            spark.read.parquet(f"{delivery_path}/{n}") for n in ("records", "merged")
        )
        assert records_df.columns == [*details.columns, "batch_id", "sort_by"]
        assert merged_df.columns == [*details.columns, "sort_by", "batch_id"]
        result_df = merged_df.select("batch_id", "id", "sort_by", "title")
        return records_df.count(), sorted(result_df.collect())

    initial_hits = [
        (1, POPULAR, 1),
        (1, POPULAR, 1),
        (1, POPULAR, None),
        (1, POPULAR, 99),
    ]
    initial_hits += [(2, OBSCURE, 1), (2, OBSCURE, 2), (3, OBSCURE, 1), (3, POPULAR, 1)]
    assert land_hits("Old", *initial_hits) == (
        5,
        [(1, 1, POPULAR, "Old"), (2, 1, OBSCURE, "Old"), (2, 2, OBSCURE, "Old")]
        + [(3, 1, POPULAR, "Old")],
    )
    new_hits = [
        (1, OBSCURE, 1),
        (1, OBSCURE, 2),
        (2, POPULAR, 1),
        (4, OBSCURE, 3),
        (4, POPULAR, 3),
    ]
    assert land_hits("New", *initial_hits, *new_hits) == (
        5,
        [(1, 1, POPULAR, "Old"), (1, 2, OBSCURE, "New"), (2, 1, POPULAR, "New")]
        + [(2, 2, OBSCURE, "Old"), (4, 3, POPULAR, "New")],
    )


def test_extracts_without_detail_records_land_empty(spark, folder):
    for sort_by in (POPULAR, OBSCURE):
        hits_df = make_discover_hits_df(
            spark, (1, sort_by, 2010, 1, 7), (1, sort_by, 2010, 1, None)
        )
        report_df = collection.run_landing(hits_df, make_raw_records_df(spark), folder)
        assert report_df.collect() == [(1, sort_by, "landed", 2010, 2010, 1, 1, 1, 0)]


def test_merging_landed_extracts_keeps_record_from_latest_batch(spark, folder):
    for batch_id, title in [(9, "Draft"), (10, "Final")]:
        hits_df = make_discover_hits_df(
            spark, (batch_id, POPULAR, 2010, 1, 1), (batch_id, OBSCURE, 2010, 1, 99)
        )
        collection.run_landing(
            hits_df, make_raw_records_df(spark, make_raw_record(1, title=title)), folder
        )
    merged_df = merge.run_merge(open_raw_folder(spark, folder), f"{folder}/tables")
    assert merged_df.select("id", "title").collect() == [(1, "Final")]
    coverage = read_json_rows(f"{folder}/tables/coverage_by_file")
    assert sorted(
        (row["collection_strategy"], row["row_count"]) for row in coverage
    ) == [
        *[(OBSCURE, 0)] * 2,
        *[(POPULAR, 1)] * 2,
    ]


def test_corrupt_run_index_is_recreated(spark, folder):
    hits_df = make_discover_hits_df(spark, (1, POPULAR, 2010, 1, 1))
    details_df = make_raw_records_df(spark, make_raw_record(1))
    collection.run_landing(hits_df, details_df, folder)
    Path(get_latest_version(spark, f"{folder}/run_index"), "part-9.json").write_text(
        "made-up damage {"
    )
    collection.run_landing(hits_df, details_df, folder)
    assert [row["batch_id"] for row in read_json_rows(f"{folder}/run_index")] == [1]


def test_distinct_film_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    hits_df = spark.range(30_000).select(
        when(col("id") < 10, OBSCURE).otherwise(POPULAR).alias("sort_by"),
        (2010 + col("id") % 3).cast("int").alias("release_year"),
        nullif(col("id") % 20_000, lit(0)).alias("film_id"),
    )
    estimates = index_by_key(collection.estimate_distinct_films(hits_df), "scope_value")
    estimates_with_duplicates = index_by_key(
        collection.estimate_distinct_films(hits_df.union(hits_df)), "scope_value"
    )
    exact_counts = {
        "all": 19_999,
        POPULAR: 19_999,
        OBSCURE: 9,
        "2010": 9999,
        "2011": 10_000,
        "2012": 9999,
    }
    assert {k: row.film_estimate for k, row in estimates.items()} == pytest.approx(
        exact_counts, rel=0.05
    )
    for key, row in estimates.items():
        assert estimates_with_duplicates[key][2:] == (
            2 * row.hit_count,
            row.film_estimate,
        )

"""Refreshing stored tables avoids unnecessary scans and shuffles."""

import pytest
from pyspark.sql.functions import lit

from reelcast.features import table
from reelcast.features.history import with_track_records
from reelcast.operators import as_of, skew
from reelcast.sources.tables import write_table
from reelcast.sources.versions import list_versions
from tests.made_up import generate_films
from tests.support import (
    assert_same_rows,
    make_film,
    make_films_df,
    collect_job_metrics,
)


def test_rebuild_decision_skips_full_row_comparison(spark, folder, monkeypatch):
    films_df = make_films_df(spark, *generate_films(30))
    table.run_feature_build(films_df, folder)
    monkeypatch.setattr(
        table, "_changed_films", lambda *_: pytest.fail("Compared whole rows.")
    )
    refreshed_df = table.run_feature_refresh(
        films_df.withColumn("title", lit("Retitled")), folder
    )
    assert [row.title for row in refreshed_df.collect()] == ["Retitled"] * 30


def test_unchanged_refresh_scans_source_and_target_once_each(spark, folder):
    films_df = write_table(make_films_df(spark, *generate_films(30)), folder)
    assert (
        collect_job_metrics(spark, lambda: table.run_feature_refresh(films_df, folder))[
            "rows_read"
        ]
        == 2 * 30
    )


def test_duplicate_stored_ids_do_not_prevent_rebuild(spark, folder):
    write_table(
        make_films_df(spark, *[make_film(1)] * 50, make_film(2), make_film(None)),
        folder,
    )
    refreshed_df = table.run_feature_refresh(
        make_films_df(spark, make_film(1), make_film(2)), folder
    )
    assert sorted(row.film_id for row in refreshed_df.collect()) == [1, 2]
    assert len(list_versions(spark, folder)) == 2


@pytest.mark.parametrize("role, passes", [("franchise", 1), ("director", 3)])
def test_hot_key_handling_avoids_redundant_scans(
    spark, folder, monkeypatch, role, passes
):
    monkeypatch.setattr(as_of, "MAX_WINDOW_ROWS", 4)
    hot_keys = {"collection_id": 1, "director_id": 1}
    edge_case_rows = [make_film(1, "2010-01-01", 10.0, **hot_keys)] * 2
    edge_case_rows += [
        make_film(None, "2011-01-01", 40.0, **hot_keys),
        make_film(2, "2012-01-01", None, **hot_keys),
    ]
    films_df = write_table(
        make_films_df(spark, *edge_case_rows, make_film(3, **hot_keys), make_film(4)),
        folder,
    )
    columns = [
        "film_id",
        f"{role}_previous_movie_count",
        f"{role}_previous_avg_revenue",
    ]
    actual = []
    metrics = collect_job_metrics(
        spark,
        lambda: actual.extend(
            with_track_records(films_df, roles=[role]).select(columns).collect()
        ),
    )
    rows_without_history = [(key, 0, None) for key in (1, 1, None, 4)]
    assert_same_rows(actual, [*rows_without_history, (2, 3, 20.0), (3, 3, 20.0)])
    assert with_track_records(films_df.limit(0), roles=[role]).isEmpty()
    # Joining the track records back to the films takes one extra scan.
    assert 0 < metrics["rows_read"] <= (passes + 1) * 6


def test_hot_key_detection_avoids_full_scan_for_single_group(spark):
    df = spark.range(0, 8_000, 1, 8)
    is_hot = [
        skew.split_hot_keys(df.limit(n), [], 100)[1] is not None for n in (0, 99, 100)
    ]
    assert is_hot == [False, False, True]
    assert (
        collect_job_metrics(spark, lambda: skew.split_hot_keys(df, [], 100))[
            "rows_read"
        ]
        <= 1_000
    )


@pytest.mark.parametrize("words", [1, skew.BITMAP_WORDS], ids=["crowded", "roomy"])
def test_bitmap_anti_join_matches_left_anti_semantics(spark, monkeypatch, words):
    monkeypatch.setattr(skew, "BITMAP_WORDS", words)
    df = spark.range(600).selectExpr("id", "nullif(id % 200, 7) AS key")
    excluded_df = df.filter("key IS NULL OR key % 3 = 0")
    expected_df = df.filter("key IS NULL OR key % 3 != 0")
    assert_same_rows(
        skew.anti_join_with_bitmap(df, excluded_df, ["key"]).collect(),
        expected_df.collect(),
    )

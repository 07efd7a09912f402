"""Building features from a separate history table avoids redundant scans of the target films."""

from reelcast.features.history import franchise_records
from reelcast.features.parity import check_parity
from reelcast.operators import skew
from reelcast.sources.tables import write_table
from tests.support import (
    assert_same_rows,
    make_film,
    make_films_df,
    collect_job_metrics,
)


def test_franchise_records_scan_targets_and_history_once_each(spark, folder):
    def make_franchise_film(film_id, release_date, revenue=None):
        return make_film(film_id, release_date, revenue, collection_id=1)

    history_rows = [make_franchise_film(1, "2010-01-01", 10.0)] * 2 + [
        make_franchise_film(2, "2011-01-01")
    ]
    target_rows = [make_franchise_film(key, "2020-01-01") for key in (7, 7, None)] + [
        make_franchise_film(8, "2010-01-01"),
        make_film(9),
    ]
    history_df = write_table(
        make_films_df(spark, *history_rows).coalesce(1), f"{folder}/history"
    )
    targets_df = write_table(
        make_films_df(spark, *target_rows).coalesce(1), f"{folder}/targets"
    )
    actual = []
    metrics = collect_job_metrics(
        spark,
        lambda: actual.extend(franchise_records(targets_df, history_df).collect()),
    )
    assert_same_rows(
        [row[:3] for row in actual], [(key, 2, 10.0) for key in (7, 7, None)]
    )
    assert metrics["rows_read"] == len(history_rows) + len(target_rows)


def test_prefilter_short_circuits_above_key_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PREFILTER_KEYS", 100)
    df = spark.range(200)
    keys_df = spark.range(0, 8_000, 1, 8)
    row_counts = [
        skew.prefilter_by_keys(df, spark.range(n), ["id"]).count()
        for n in (0, 100, 101)
    ]
    assert row_counts == [0, 100, 200]
    assert (
        collect_job_metrics(spark, lambda: skew.prefilter_by_keys(df, keys_df, ["id"]))[
            "rows_read"
        ]
        <= 1_000
    )


def test_parity_report_is_empty_for_empty_input(spark):
    assert check_parity(make_films_df(spark)).collect() == []

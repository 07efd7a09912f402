"""Tests for point-in-time history features, the feature table and its incremental refresh."""

import math
import re
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from reelcast.features import history_index
from reelcast.features.drift import compute_psi
from reelcast.features.history import franchise_records, with_track_records
from reelcast.features.history_index import HistoryIndex
from reelcast.features.inputs import (
    ALL_FEATURES,
    PRODUCTION_FEATURES,
    ROLE_METRICS,
    ROLES,
    history_feature_names,
)
from reelcast.features.parity import OUTCOME_COLUMNS, compare_features, mask_outcomes
from reelcast.features.static import with_static_features
from reelcast.features.table import (
    compute_feature_table,
    run_feature_build,
    run_feature_refresh,
    with_model_inputs,
)
from reelcast.functions.revenue import REVENUE
from reelcast.operators import as_of, running_median
from reelcast.operators.integrity import DataError
from reelcast.operators.lineage import checkpoint
from reelcast.sources.tables import write_table
from reelcast.sources.versions import list_versions
from tests.made_up import generate_films
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_film,
    make_films_df,
    get_physical_plan,
)


def get_entity_keys(row, role):
    if role == "franchise":
        keys = [row["collection_id"]]
    elif role == "director":
        keys = [row["director"] if row["director_id"] is None else row["director_id"]]
    else:
        id_list = row["cast_ids_top10" if role == "cast" else "production_company_ids"]
        keys = (id_list or "").split("; ")
    return [key for key in keys if key not in (None, "", "nan")]


def get_prior_films(row, key, role, history):
    prior_films = [
        film for film in history if film["release_date"] < row["release_date"]
    ]
    return [
        f
        for f in prior_films
        if f[REVENUE]
        for entity_key in get_entity_keys(f, role)
        if entity_key == key
    ]


def aggregate_non_null(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


def compute_history_metrics(prior_films):
    revenues = [film[REVENUE] for film in prior_films]
    latest = max(prior_films, key=lambda film: (film["release_date"], film["film_id"]))
    return {
        "movie_count": len(prior_films),
        "avg_revenue": statistics.fmean(revenues),
        "last_revenue": latest[REVENUE],
        "max_revenue": max(revenues),
        "median_revenue": statistics.median(revenues),
        "success_rate": aggregate_non_null(
            statistics.fmean, [film["profitable"] for film in prior_films]
        ),
        "latest_success": latest["profitable"],
        "avg_rating": aggregate_non_null(
            statistics.fmean, [film["vote_average"] for film in prior_films]
        ),
    }


def brute_force_track_record(row, history):
    values = [row["film_id"]]
    for role, metric_names in ROLE_METRICS.items():
        histories = (
            get_prior_films(row, key, role, history)
            for key in get_entity_keys(row, role)
        )
        entity_metrics = [
            compute_history_metrics(prior_films)
            for prior_films in histories
            if prior_films
        ]
        for name in metric_names:
            agg_func = statistics.fmean if name.startswith(("avg", "success")) else max
            value = aggregate_non_null(
                agg_func, [metrics[name] for metrics in entity_metrics]
            )
            values.append(0 if name == "movie_count" and not entity_metrics else value)
    return values


@pytest.fixture
def small_limits(monkeypatch, many_partitions):
    """Lower the limits so frequent entities become hot keys and need a multi-level median search."""
    monkeypatch.setattr(as_of, "MAX_WINDOW_ROWS", 12)
    monkeypatch.setattr(running_median, "BLOCK_SIZE", 5)
    monkeypatch.setattr(running_median, "FAN_OUT", 4)


@pytest.mark.parametrize("hot", [False, True], ids=["ordinary", "hot"])
@pytest.mark.parametrize(
    "separate", [False, True], ids=["own history", "separate history"]
)
def test_track_records_match_brute_force(spark, request, hot, separate):
    if hot:
        request.getfixturevalue("small_limits")
    history = generate_films(240)
    for film in history[::17]:
        film[REVENUE] = None
    if separate:
        targets = generate_films(60, seed=2)
        result_df = with_track_records(
            make_films_df(spark, *targets), make_films_df(spark, *history)
        )
    else:
        targets, result_df = history, with_track_records(make_films_df(spark, *history))
    assert_same_rows(
        result_df.select("film_id", *history_feature_names(*ROLES)).collect(),
        [brute_force_track_record(row, history) for row in targets],
    )


def test_approximate_median_is_within_error_bound(spark, small_limits):
    films = generate_films(240)
    rows_by_id = index_by_key(
        franchise_records(make_films_df(spark, *films), median_error=0.01), "film_id"
    )
    expected = {
        row["film_id"]: np.median([film[REVENUE] for film in prior_films])
        for row in films
        if (
            prior_films := get_prior_films(
                row, row["collection_id"], "franchise", films
            )
        )
    }
    estimates = {
        key: row.franchise_previous_median_revenue for key, row in rows_by_id.items()
    }
    assert estimates == pytest.approx(expected, rel=0.0101)


def test_approximate_medians_are_stable_when_franchise_becomes_hot_key(spark, request):
    films_df = make_films_df(spark, *generate_films(240))
    early_films_df = films_df.filter("year(release_date) < 2016")
    before = index_by_key(
        franchise_records(early_films_df, median_error=0.01), "film_id"
    )
    request.getfixturevalue("small_limits")
    after = index_by_key(franchise_records(films_df, median_error=0.01), "film_id")
    assert_same_rows([after[key] for key in before], before.values())


def test_medians_are_independent_of_arrow_batch_size(spark, configure):
    films_df = make_films_df(spark, *generate_films(240))
    expected = franchise_records(films_df).collect()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert_same_rows(franchise_records(films_df).collect(), expected)


def test_history_index_matches_brute_force_and_prunes_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(history_index, "FILMS_PER_BUCKET", 30)
    history = generate_films(240)
    targets = [*generate_films(60, seed=2), history[100] | {"film_id": -1}]
    index = HistoryIndex.build(
        write_table(make_films_df(spark, *history), f"{folder}/films"), folder
    )
    result_df = index.with_track_records(make_films_df(spark, *targets))
    assert_same_rows(
        result_df.select("film_id", *history_feature_names(*ROLES)).collect(),
        [brute_force_track_record(row, history) for row in targets],
    )
    plan = get_physical_plan(
        index.with_track_records(make_films_df(spark, make_film(1, director_id=3)))
    )
    assert (
        re.search(r"PartitionFilters: \[.*bucket#\w+ = ", plan) and "/films" not in plan
    )


def test_many_requests_for_an_unknown_franchise_have_no_history(spark, small_limits):
    targets_df = make_films_df(
        spark, *[make_film(n, collection_id=1) for n in range(30)]
    )
    assert franchise_records(
        targets_df, make_films_df(spark, make_film(1, collection_id=2))
    ).isEmpty()


def test_track_records_match_hand_computed_values(spark):
    def make_film_fields(company_ids, **outcomes):
        return dict(
            director="A",
            collection_id=10,
            production_company_ids=company_ids,
            **outcomes,
        )

    films_df = make_films_df(
        spark,
        make_film(
            1,
            "2019-01-01",
            100.0,
            **make_film_fields("p1; p2", profitable=1, vote_average=7.0),
        ),
        make_film(2, "2019-06-01", 200.0, **make_film_fields("p1", vote_average=8.0)),
        make_film(3, "2018-03-01", 50.0, production_company_ids="p2", profitable=0),
        make_film(
            4, "2020-01-01", 900.0, **make_film_fields("p1; p2; new", profitable=0)
        ),
        make_film(5, "2020-01-01", 800.0, **make_film_fields("p1; p2", profitable=0)),
        make_film(6, "2021-01-01"),
    ).withColumn("director_previous_movie_count", lit(999))
    features_df = with_track_records(films_df)
    assert len(set(features_df.columns)) == len(features_df.columns)

    rows = index_by_key(
        features_df.select("film_id", "is_sequel", *history_feature_names(*ROLES)),
        "film_id",
    )
    assert rows[4][1:] == rows[5][1:]
    assert [rows[4][name] for name in history_feature_names("franchise")] == [
        *(2, 150, 200, 200, 150),
        *(1.0, None, 7.5),
    ]
    assert [rows[4][name] for name in history_feature_names("production_company")] == [
        2,
        112.5,
        200,
        0.75,
    ]
    assert (rows[4].director_previous_movie_count, rows[4].is_sequel) == (2, 1)
    assert set(rows[6][1:]) == {0, None}


def test_features_do_not_leak_same_day_or_future_outcomes(spark):
    films = generate_films(200)
    cutoff_date = date(2017, 6, 1)
    outcome_overrides = {REVENUE: 1.0, "profitable": 0, "vote_average": 10.0}
    modified_films = [
        row | outcome_overrides if row["release_date"] >= cutoff_date else row
        for row in films[::-1]
    ]
    modified_films.append(films[0] | {"film_id": -1, "release_date": cutoff_date})
    before_df, after_df = (
        with_model_inputs(make_films_df(spark, *rows))
        .filter((col("release_date") <= cutoff_date) & (col("film_id") > 0))
        .select("film_id", *ALL_FEATURES)
        for rows in (films, modified_films)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


def test_features_exclude_outcome_columns():
    assert (len(ALL_FEATURES), len(PRODUCTION_FEATURES)) == (38, 35)
    assert not {*OUTCOME_COLUMNS, "vote_count", "popularity", "roi_simple"} & set(
        ALL_FEATURES
    )


def test_static_features_handle_edge_cases(spark):
    dirty_film = make_film(
        1, "2020-12-31", genres="; Drama; nan; Drama", budget_usd=50.0, collection_id=0
    )
    features_df = with_static_features(
        make_films_df(spark, dirty_film, make_film(2, "2020-06-01"))
    ).select(
        *["film_id", "release_season", "primary_genre", "genre_count", "roi_simple"],
        *["is_franchise", "is_summer_release", "is_holiday_release"],
    )
    assert sorted(features_df.collect()) == [
        (1, "Winter", "Unknown", 2, 1.0, 1, 0, 1),
        (2, "Summer", "Unknown", 0, None, 0, 1, 0),
    ]


def test_null_release_date_fails_the_build(spark):
    with pytest.raises(DataError, match="Film 2"):
        compute_feature_table(make_films_df(spark, make_film(1), make_film(2, None)))


def test_parity_check_reports_training_serving_skew(spark):
    films_df = make_films_df(spark, *generate_films(30))
    training_df = checkpoint(with_model_inputs(films_df))
    skewed_month = when(col("film_id") == 2, None).otherwise(col("release_month"))
    serving_df = (
        mask_outcomes(training_df)
        .filter("film_id > 1")
        .withColumn("release_month", skewed_month)
    )
    report = index_by_key(compare_features(training_df, serving_df), "feature")
    assert {name: row.mismatches for name, row in report.items()} == {
        name: 2 if name == "release_month" else 1 for name in ALL_FEATURES
    }
    month_row = report["release_month"]
    assert (month_row.films_compared, month_row.serving_nulls) == (29, 1)


@pytest.mark.parametrize(
    "share, versions", [(0.5, 1), (0.01, 2)], ids=["stale rows", "all rows"]
)
def test_refresh_matches_full_rebuild_and_is_idempotent(spark, folder, share, versions):
    films = generate_films(150)
    run_feature_build(make_films_df(spark, *films), folder)

    late_arrival = films[5] | {
        "film_id": 999,
        "release_date": date(2009, 1, 1),
        "budget_usd": 9e9,
    }
    revised = films[20] | {REVENUE: 1.0, "director_id": 77, "cast_ids_top10": None}
    rescheduled = films[21] | {"release_date": date(2024, 12, 31)}
    updated_df = make_films_df(
        spark, *films[:20], revised, rescheduled, *films[30:], late_arrival
    )
    rebuilt_df = compute_feature_table(updated_df)
    expected = rebuilt_df.collect()
    for _ in range(2):
        refreshed_df = run_feature_refresh(updated_df, folder, rebuild_share=share)
        assert refreshed_df.columns == rebuilt_df.columns
        assert_same_rows(refreshed_df.collect(), expected)
    assert len(list_versions(spark, folder)) == versions


def test_refresh_of_unversioned_parquet_preserves_existing_rows(spark, folder):
    films = generate_films(101)
    compute_feature_table(make_films_df(spark, *films[:100])).write.parquet(
        f"{folder}/features"
    )
    assert (
        run_feature_refresh(make_films_df(spark, *films), f"{folder}/features").count()
        == 101
    )


def test_psi_matches_hand_computed_values(spark):
    def make_films_for_year(year, runtimes, languages):
        pairs = zip(runtimes, languages, strict=True)
        return [
            make_film(0, f"{year}-06-01", runtime_minutes=r, original_language=c)
            for r, c in pairs
        ]

    baseline = ([10.0, 10.0, 20.0, None], ["en", "en", "en", "fr"])
    drifted = ([10.0 + 1e-12, 99.0], ["en", "de"])
    rows = [
        *make_films_for_year(2021, *baseline),
        *make_films_for_year(2022, *baseline),
        *make_films_for_year(2024, *drifted),
    ]
    films_df = make_films_df(spark, *rows)
    feature_names = ["runtime_minutes", "original_language", "budget_usd"]

    def expected_psi(*bin_proportions):
        return sum(
            (after - before) * math.log(after / before)
            for before, after in bin_proportions
        )

    language_psi = expected_psi((0.75, 0.5), (0.25, 1e-4), (1e-4, 0.5))
    assert_same_rows(
        compute_psi(films_df, feature_names).collect(),
        [
            (2022, "runtime_minutes", 4, 4, 0.25, 0.25, 0.0),
            (2022, "original_language", 4, 4, 0.0, 0.0, 0.0),
            (2022, "budget_usd", 4, 4, 1.0, 1.0, 0.0),
            (
                2024,
                "runtime_minutes",
                4,
                2,
                0.25,
                0.0,
                expected_psi((0.25, 0.5), (0.25, 1e-4)),
            ),
            (2024, "original_language", 4, 2, 0.0, 0.0, language_psi),
            (2024, "budget_usd", 4, 2, 1.0, 1.0, 0.0),
        ],
    )
    assert compute_psi(
        films_df.filter("year(release_date) > 2021"), feature_names
    ).isEmpty()

"""Physical plan checks for scalability: shuffles, column pruning, sorts and join strategies."""

import re

import pytest

from reelcast.analysis import queries as analysis
from reelcast.evaluation import queries as evaluation
from reelcast.features import queries as features
from reelcast.features.history import compute_current_entity_stats, with_track_records
from reelcast.ingest import queries as ingest
from reelcast.sources.tables import load
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "query, count",
    [
        (features.static_features, 0),
        (features.budget_categories, 0),
        (analysis.film_genres, 0),
        (analysis.missing_rates, 1),
        (analysis.approx_genre_medians, 1),
    ],
)
def test_shuffle_count(spark, data_dir, query, count):
    assert count_shuffles(query(spark, data_dir)) == count


def test_additional_entity_roles_add_no_shuffles(spark, data_dir):
    films_df = load(spark, data_dir, "films")
    for roles in (["cast"], ["director", "production_company", "cast"]):
        assert count_shuffles(with_track_records(films_df, roles=roles)) == 3


@pytest.mark.parametrize(
    "query, unused",
    [
        (features.director_history, ["title", "cast_ids_top10"]),
        (features.company_history, ["vote_average", "production_companies"]),
        (ingest.coverage_report, ["overview", "credits"]),
        (analysis.season_summary, ["genres", "cast_top10"]),
    ],
)
def test_unused_columns_are_pruned(spark, data_dir, query, unused):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: .*", get_physical_plan(query(spark, data_dir)))
    )
    assert read_schemas and not [name for name in unused if name in read_schemas]


def test_current_entity_stats_are_aggregated_without_sorting(spark, data_dir):
    assert "Sort" not in get_physical_plan(
        compute_current_entity_stats(load(spark, data_dir, "films"))
    )


@pytest.mark.parametrize(
    "query",
    [
        features.feature_parity_check,
        analysis.film_peer_comparison,
        analysis.roi_box_stats,
        evaluation.validate_outputs,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(query(spark, data_dir))
    )

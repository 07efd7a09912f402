"""Exact quantiles and quantile bands, covering the sort-based and count-based algorithms."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from reelcast.operators import quantiles
from reelcast.operators.bands import list_bands, compute_quantile_edges, with_band
from reelcast.operators.quantiles import (
    Quantile,
    compute_cumulative_quantiles,
    median,
    summarize,
)
from tests.support import index_by_key, make_df

FRACTIONS = (0, 0.01, 1 / 3, 0.5, 0.99, 1)
MEASURES = {
    f"q{i}": Quantile("value", fraction) for i, fraction in enumerate(FRACTIONS)
}


@pytest.fixture(params=[10**6, 20, 1], ids=["sorted", "mixed", "counted"])
def any_group_limit(request, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", request.param)


def make_values_df(spark, values):
    return make_df(spark, "value double", [(value,) for value in values])


def test_quantiles_match_numpy(spark, any_group_limit, many_partitions):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(0, 1, 1000) * 10.0 ** rng.integers(-200, 200, 1000),
        "crowded": 1e9 + rng.random(1001) * 1e-4,
        "half tied": [5.0] * 500 + list(rng.normal(5, 1, 500)),
        "huge": [-1e307, -1e300, -0.0, 0.0, 5e-324, 1e300, 1e307],
        "single": [7.0],
        None: [1.0, 2.0] * 30,
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("wide", None)] + [("nothing", None)] * 30
    measures = {"rows": count("*"), **MEASURES, "higher": Quantile("value", 0.9, False)}
    summary_df = summarize(
        make_df(spark, "name string, value double", rows), ["name"], measures
    )

    assert summary_df.columns == ["name", *measures]
    actual = index_by_key(summary_df, "name")
    assert list(actual.pop("nothing")) == ["nothing", 30] + [None] * 7
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = np.quantile(values, FRACTIONS)
        assert [actual[name][q] for q in MEASURES] == pytest.approx(
            expected, rel=1e-10, abs=0
        )
        assert actual[name].higher == np.quantile(values, 0.9, method="higher")


def test_global_aggregation_returns_one_row_even_for_empty_input(
    spark, any_group_limit
):
    measures = {
        "median": median("value"),
        "higher": Quantile("value", 0.9, interpolate=False),
    }
    values_df = make_values_df(spark, map(float, range(1, 13)))
    assert summarize(values_df, [], measures).collect() == [(6.5, 11.0)]
    assert summarize(make_values_df(spark, []), [], measures).collect() == [
        (None, None)
    ]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.floats(allow_nan=False), min_size=30, max_size=200))
def test_count_based_quantiles_are_exact_for_arbitrary_doubles(
    spark, monkeypatch, values
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 2)
    octiles = {f"q{i}": Quantile("value", i / 8, interpolate=False) for i in range(9)}
    expected = [sorted(values)[math.ceil(i * (len(values) - 1) / 8)] for i in range(9)]
    assert (
        list(summarize(make_values_df(spark, values), [], octiles).first()) == expected
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1.0, 2.0, 3.0, 4.0, 5.0, None], {1: 0, 2: 0, 3: 1, 4: 2, 5: 3, None: None}),
        ([1.0, 1.0, 1.0, 2.0, 9.0], {1: 0, 2: 0, 9: 1}),
        ([3.0, 3.0, None], {3: None, None: None}),
        ([None], {None: None}),
    ],
    ids=[
        "upper edge included",
        "equal edges collapse",
        "one distinct value",
        "no value",
    ],
)
def test_quartile_bands(spark, values, expected):
    df = make_values_df(spark, values)
    banded_rows = with_band(df, "value", compute_quantile_edges(df, "value")).collect()
    assert len(banded_rows) == len(values)
    assert {row.value: row.band_index for row in banded_rows} == expected


def test_list_bands_includes_empty_bands(spark):
    bands_df = list_bands(
        compute_quantile_edges(make_values_df(spark, [0.0, 8.0]), "value")
    )
    assert sorted(bands_df.collect()) == [(0, 0, 2), (1, 2, 4), (2, 4, 6), (3, 6, 8)]


def test_count_based_quantiles_avoid_plan_constraint_explosion(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 20)
    df = spark.range(1_202).selectExpr("id % 2 AS name", "double(id DIV 2) AS value")
    for num_bands in (4, 32):
        cut_points = {
            f"cut_{n}": Quantile("value", n / num_bands) for n in range(num_bands + 1)
        }
        summary_df = summarize(df, ["name"], cut_points)
        plans = [summary_df._jdf.queryExecution().optimizedPlan()]
        for plan in plans:
            assert plan.constraints().size() < 20 * num_bands
            plans += [plan.children().apply(n) for n in range(plan.children().size())]
        assert index_by_key(summary_df, "name")[1][1:] == tuple(
            600 * n / num_bands for n in range(num_bands + 1)
        )


def test_cumulative_quantiles_match_numpy_over_expanding_window(spark, any_group_limit):
    rng = np.random.default_rng(2)
    years = rng.integers(3, 10, 400)
    values = 1e3 + rng.normal(size=400)
    rows = [*zip(years.tolist(), values.tolist()), (2, None), (4, None), (None, 0.0)]
    rows = make_df(spark, "year int, value double", rows)
    actual = index_by_key(
        compute_cumulative_quantiles(rows, "year", [8, 1, 2, 4, 5], MEASURES), "year"
    )
    assert sorted(actual) == [2, 4, 5, 8]
    assert actual[2][1:] == (None,) * len(FRACTIONS)
    for year in (4, 5, 8):
        expected = np.quantile(values[years <= year], FRACTIONS)
        assert list(actual[year][1:]) == pytest.approx(list(expected), rel=1e-14)

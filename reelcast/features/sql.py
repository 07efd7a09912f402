"""What the feature queries return, stated plainly in DuckDB SQL. The tests compare the two.

Track records are written as the join of every film with all its predecessors: slow, but evident.
"""

from reelcast.features.inputs import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    PRODUCTION_FEATURES,
    ROLE_METRICS,
    history_feature_name,
)
from reelcast.ingest.sql import FILMS_AFTER_UPSERT

ROI = "(worldwide_revenue_usd - budget_usd) / budget_usd"
SEASON = "['Winter', 'Spring', 'Summer', 'Fall'][month(release_date) % 12 // 3 + 1]"


def _split_list_sql(text: str) -> str:
    return (
        f"[p FOR p IN string_split(coalesce({text}, ''), '; ') IF p NOT IN ('', 'nan')]"
    )


_ENTITY_KEYS_BY_ROLE = {
    "franchise": "[collection_id]",
    "director": "[coalesce('id ' || director_id, 'name ' || nullif(director, ''))]",
    "production_company": _split_list_sql("production_company_ids"),
    "cast": _split_list_sql("cast_ids_top10"),
}
_ROLE_AGGREGATES = {
    "movie_count": "coalesce(max(movie_count), 0)",
    "avg_revenue": "avg(avg_revenue)",
    "last_revenue": "max(latest.revenue)",
    "max_revenue": "max(max_revenue)",
    "median_revenue": "max(median_revenue)",
    "success_rate": "avg(success_rate)",
    "latest_success": "max(latest.success)",
    "avg_rating": "avg(avg_rating)",
}


def _history_features_sql(
    role: str, target: str = "films", history: str = "films", key: str = "film_id"
) -> str:
    measures = [
        f"{_ROLE_AGGREGATES[name]} AS {history_feature_name(role, name)}"
        for name in ROLE_METRICS[role]
    ]
    if role == "franchise":
        measures.append("(count(movie_count) > 0)::INT AS is_sequel")
    return f"""
    SELECT {key}, {", ".join(measures)}
    FROM {target} LEFT JOIN (
        SELECT t.{key}, count(*) AS movie_count, avg(h.revenue) AS avg_revenue,
            max(h.revenue) AS max_revenue, median(h.revenue) AS median_revenue,
            avg(h.profitable) AS success_rate, avg(h.vote_average) AS avg_rating,
            max({{day: h.release_date, id: h.film_id, revenue: h.revenue, success: h.profitable}})
                AS latest
        FROM (
            SELECT {key}, release_date, unnest({_ENTITY_KEYS_BY_ROLE[role]}) AS entity,
                generate_subscripts({_ENTITY_KEYS_BY_ROLE[role]}, 1) AS mention
            FROM {target}
        ) t JOIN (
            SELECT *, worldwide_revenue_usd AS revenue, unnest({_ENTITY_KEYS_BY_ROLE[role]}) AS entity
            FROM {history}
        ) h ON h.entity = t.entity AND h.release_date < t.release_date
        GROUP BY t.{key}, t.mention
    ) USING ({key})
    GROUP BY {key}
    """


def _static_features_sql(target: str = "films", key: str = "film_id") -> str:
    return f"""
    SELECT {key}, budget_usd, ln(1 + budget_usd) AS log_budget_usd, runtime_minutes,
        year(release_date)::INT AS release_year, month(release_date)::INT AS release_month,
        {SEASON} AS release_season,
        coalesce(nullif(string_split(genres, '; ')[1], ''), 'Unknown') AS primary_genre,
        original_language,
        len({_split_list_sql("genres")})::INT AS genre_count,
        len({_split_list_sql("production_countries")})::INT AS country_count,
        len({_split_list_sql("production_companies")})::INT AS company_count,
        len({_split_list_sql("cast_top10")})::INT AS cast_size_top10,
        (collection_id IS NOT NULL)::INT AS is_franchise,
        (month(release_date) IN (6, 7, 8))::INT AS is_summer_release,
        (month(release_date) IN (11, 12))::INT AS is_holiday_release,
        {ROI} AS roi_simple
    FROM {target}
    """


def model_features_sql(
    target: str = "films", history: str = "films", key: str = "film_id"
) -> str:
    """SQL for all model inputs of the rows of ``target``."""
    joins = [
        f"JOIN ({_history_features_sql(role, target, history, key)}) USING ({key})"
        for role in _ENTITY_KEYS_BY_ROLE
    ]
    return f"SELECT * FROM ({_static_features_sql(target, key)}) {' '.join(joins)}"


def quantile_sql(value: str, fraction: float) -> str:
    """SQL for a linear quantile that is exactly the value when both its neighbours are equal."""
    position = f"{fraction}::DOUBLE * (count({value}) - 1)"
    ordered = f"list_sort(list({value}) FILTER ({value} IS NOT NULL))"
    low, high = (
        f"{ordered}[{cut}({position})::BIGINT + 1]" for cut in ("floor", "ceil")
    )
    return f"({low} + ({high} - {low}) * ({position} - floor({position})))"


def quartile_bins_sql(table: str, value: str, group: str = "0") -> str:
    """SQL for each group's bands: ``grp``, ``band_index``, ``low`` and ``high``."""
    edges = ", ".join(quantile_sql(value, quarter / 4) for quarter in range(5))
    return f"""
    SELECT grp, (row_number() OVER rising - 1)::INT AS band_index, edge AS low,
        lead(edge) OVER rising AS high
    FROM (
        SELECT DISTINCT grp, unnest(edges) AS edge
        FROM (SELECT {group} AS grp, [{edges}] AS edges FROM {table} GROUP BY grp)
    )
    WINDOW rising AS (PARTITION BY grp ORDER BY edge) QUALIFY high IS NOT NULL
    """


def in_bin_sql(value: str) -> str:
    """SQL for whether a value lies in a row of ``quartile_bands``."""
    return f"{value} <= high AND ({value} > low OR band_index = 0)"


def _budget_categories_sql(table: str) -> str:
    return f"""
    SELECT film_id, band_index, low AS band_low_usd, high AS band_high_usd,
        ['Low', 'Mid', 'High', 'Very high'][band_index + 1] AS budget_category
    FROM {table} LEFT JOIN ({quartile_bins_sql(table, "budget_usd")}) ON {in_bin_sql("budget_usd")}
    """


STATIC_FEATURES = _static_features_sql()
BUDGET_CATEGORIES = _budget_categories_sql("films")
DIRECTOR_HISTORY = _history_features_sql("director")
FRANCHISE_HISTORY = _history_features_sql("franchise")
COMPANY_HISTORY = _history_features_sql("production_company")
CAST_HISTORY = _history_features_sql("cast")

FEATURE_TABLE = f"""
SELECT film_id, {", ".join(f"i.{name}" for name in ALL_FEATURES)},
    worldwide_revenue_usd, profitable, roi_simple, budget_category
FROM ({model_features_sql()}) i JOIN films USING (film_id) JOIN ({BUDGET_CATEGORIES}) USING (film_id)
"""

REFRESHED_FEATURE_TABLE = f"""
WITH upserted AS MATERIALIZED ({FILMS_AFTER_UPSERT})
SELECT film_id, release_date, is_sequel, franchise_previous_movie_count,
    franchise_previous_last_revenue, franchise_previous_median_revenue,
    director_previous_movie_count, director_previous_avg_revenue,
    production_company_previous_movie_count, production_company_previous_max_revenue,
    cast_previous_movie_count, cast_previous_avg_revenue, cast_previous_success_rate,
    budget_category
FROM ({model_features_sql("upserted", "upserted")}) JOIN upserted USING (film_id)
    JOIN ({_budget_categories_sql("upserted")}) USING (film_id)
"""


def _parity_row_sql(name: str) -> str:
    total = "NULL::DOUBLE" if name in CATEGORICAL_FEATURES else f"sum({name})::DOUBLE"
    return f"""
    SELECT '{name}' AS feature, count(*) AS films_compared,
        count(*) - count({name}) AS training_nulls, training_nulls AS serving_nulls,
        {total} AS training_sum, training_sum AS serving_sum, 0::BIGINT AS mismatches
    FROM inputs
    """


FEATURE_PARITY = f"""
WITH inputs AS MATERIALIZED ({model_features_sql()}) {" UNION ALL ".join(map(_parity_row_sql, ALL_FEATURES))}
"""


def _feature_values_sql(name: str) -> str:
    number, category = (
        ("NULL", name) if name in CATEGORICAL_FEATURES else (name, "NULL")
    )
    return f"""
    SELECT release_year::INT AS release_year, '{name}' AS feature, {number}::DOUBLE AS number,
        {category}::VARCHAR AS category
    FROM inputs
    """


FEATURE_DRIFT = f"""
WITH inputs AS MATERIALIZED ({model_features_sql()}),
readings AS MATERIALIZED ({" UNION ALL ".join(map(_feature_values_sql, PRODUCTION_FEATURES))}),
deciles AS (
    SELECT feature, quantile_cont(number, {[n / 10 for n in range(1, 10)]}) AS edges
    FROM readings WHERE release_year <= 2021 GROUP BY feature
), cells AS (
    SELECT later, feature,
        CASE WHEN number IS NULL THEN category ELSE coalesce(
            len([e FOR e IN edges IF number - e > 1e-9 * greatest(1, abs(e))]), 0
        )::VARCHAR END AS cell,
        count_if(release_year <= 2021) AS developed, count_if(release_year = later) AS released
    FROM readings JOIN deciles USING (feature),
        (SELECT DISTINCT release_year AS later FROM readings WHERE release_year > 2021)
    GROUP BY ALL
), shares AS (
    SELECT *, developed / sum(developed) OVER w AS d, released / sum(released) OVER w AS y,
        greatest(d, 0.0001) AS floored_d, greatest(y, 0.0001) AS floored_y
    FROM cells WINDOW w AS (PARTITION BY later, feature)
)
SELECT later AS release_year, feature, sum(developed)::BIGINT AS development_films,
    sum(released)::BIGINT AS year_films, sum(if(cell IS NULL, d, 0)) AS development_null_rate,
    sum(if(cell IS NULL, y, 0)) AS year_null_rate,
    sum((floored_y - floored_d) * ln(floored_y / floored_d)) AS stability_index
FROM shares GROUP BY later, feature
"""

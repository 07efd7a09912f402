"""What the descriptive queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from reelcast.features.sql import (
    BUDGET_CATEGORIES,
    FEATURE_TABLE,
    ROI,
    SEASON,
    STATIC_FEATURES,
    in_bin_sql,
    quantile_sql,
    quartile_bins_sql,
)
from reelcast.sources.schemas import FILM_TYPES

GENRE_LIST = "string_split(coalesce(nullif(genres, ''), 'Unknown'), '; ')"

_NULLIF_EMPTY_EXPRS = {
    name: f"nullif({name}, '')" if kind == "string" else name
    for name, kind in FILM_TYPES.items()
}
_ROI_METRICS = f"median({ROI}) AS median_roi, avg(profitable) AS profitability_rate"
_MEDIAN_REVENUE = "median(worldwide_revenue_usd) AS median_revenue_usd"

QUALITY_PROFILE = """
SELECT count(*) AS row_count, count(DISTINCT film_id) AS unique_ids,
    row_count - unique_ids AS duplicate_ids,
    min(year(release_date))::INT AS year_min, max(year(release_date))::INT AS year_max,
    count(profitable) AS valid_profitability_rows,
    count(*) - count(profitable) AS missing_profitability_rows,
    avg(profitable) AS profitability_rate, count(*) - count(runtime_minutes) AS runtime_missing,
    count(*) FILTER (budget_usd > 0 AND budget_usd < 1e3) AS budget_below_1k,
    count(*) FILTER (budget_usd > 0 AND budget_usd < 1e5) AS budget_below_100k,
    count(*) FILTER (revenue > 0 AND revenue < 1e3) AS revenue_below_1k,
    count(*) FILTER (revenue > 0 AND revenue < 1e5) AS revenue_below_100k,
    quantile_cont(budget_usd, 0.01) AS budget_p01, quantile_cont(budget_usd, 0.5) AS budget_p50,
    quantile_cont(budget_usd, 0.99) AS budget_p99, quantile_cont(revenue, 0.01) AS revenue_p01,
    quantile_cont(revenue, 0.5) AS revenue_p50, quantile_cont(revenue, 0.99) AS revenue_p99,
    count(*) - count(nullif(director, '')) AS missing_director,
    count(*) - count(nullif(production_companies, '')) AS missing_companies,
    count(*) - count(nullif(cast_top10, '')) AS missing_cast
FROM (SELECT *, worldwide_revenue_usd AS revenue FROM films)
"""

MISSING_RATES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({value}) AS missing_count,
        missing_count / nullif(count(*), 0) AS missing_rate FROM films"""
    for name, value in _NULLIF_EMPTY_EXPRS.items()
)

FILMS_CSV_ROUND_TRIP = f"""
SELECT {", ".join(f"{value} AS {name}" for name, value in _NULLIF_EMPTY_EXPRS.items())} FROM films
"""

SEASON_SUMMARY = f"""
SELECT {SEASON} AS release_season, count(*) AS movie_count, {_MEDIAN_REVENUE},
    avg(worldwide_revenue_usd) AS mean_revenue_usd, {_ROI_METRICS},
    (row_number() OVER (ORDER BY median_revenue_usd DESC, release_season))::INT AS revenue_rank
FROM films GROUP BY release_season
"""

GENRE_SUMMARY = f"""
SELECT genre, count(DISTINCT film_id) AS movie_count, {_MEDIAN_REVENUE}, {_ROI_METRICS},
    (row_number() OVER (ORDER BY median_revenue_usd DESC, genre))::INT AS revenue_rank
FROM (SELECT *, unnest({GENRE_LIST}) AS genre FROM films)
GROUP BY genre HAVING movie_count >= 20
"""

BUDGET_SUMMARY = f"""
SELECT band_index, budget_category, count(*) AS movie_count,
    median(budget_usd) AS median_budget_usd, {_MEDIAN_REVENUE}, {_ROI_METRICS}
FROM films JOIN ({BUDGET_CATEGORIES}) USING (film_id) WHERE band_index IS NOT NULL GROUP BY ALL
"""

RATING_SUMMARY = f"""
SELECT band_index, low AS rating_low, high AS rating_high, count(film_id) AS movie_count,
    {_MEDIAN_REVENUE}
FROM ({quartile_bins_sql("films", "vote_average")}) LEFT JOIN films ON {in_bin_sql("vote_average")}
GROUP BY ALL
"""

DIRECTOR_SUMMARY = f"""
SELECT director, count(*) AS movie_count, {_MEDIAN_REVENUE}, {_ROI_METRICS},
    row_number() OVER (ORDER BY median_revenue_usd DESC, director) AS revenue_rank
FROM films WHERE director <> '' GROUP BY director HAVING movie_count >= 3
"""

HEADLINE_FINDINGS = f"""
SELECT * FROM (SELECT count(*) AS film_count, count(budget_usd) AS financial_film_count FROM films)
LEFT JOIN (
    SELECT release_season AS revenue_season, median_revenue_usd AS revenue_season_median_usd,
        movie_count AS revenue_season_films
    FROM ({SEASON_SUMMARY}) WHERE revenue_rank = 1
) ON true
LEFT JOIN (
    SELECT release_season AS roi_season, median_roi AS roi_season_median,
        movie_count AS roi_season_films
    FROM ({SEASON_SUMMARY}) WHERE median_roi IS NOT NULL
    ORDER BY median_roi DESC, release_season LIMIT 1
) ON true
LEFT JOIN (
    SELECT genre AS best_genre, median_revenue_usd AS best_genre_median_usd,
        movie_count AS best_genre_films
    FROM ({GENRE_SUMMARY}) WHERE revenue_rank = 1
) ON true
"""

SPEARMAN_MATRIX = f"""
WITH cells AS (
    SELECT film_id,
        unnest(['budget_usd', 'worldwide_revenue_usd', 'vote_average', 'vote_count', 'popularity',
            'roi_simple']) AS feature,
        unnest([budget_usd, worldwide_revenue_usd, vote_average, vote_count, popularity, {ROI}])
            AS value
    FROM films
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y,
        x IS NOT NULL AND y IS NOT NULL AS complete
    FROM cells a JOIN cells b USING (film_id)
), ranked AS (
    SELECT *,
        (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS rank_x,
        (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS rank_y
    FROM pairs WINDOW pair AS (PARTITION BY feature_a, feature_b, complete)
)
SELECT feature_a, feature_b, count(*) FILTER (complete) AS pair_count,
    nullif(corr(rank_x, rank_y) FILTER (complete), 'NaN'::DOUBLE) AS spearman
FROM ranked GROUP BY ALL
"""

ROI_BOX_PLOT_STATS = f"""
WITH rois AS (
    SELECT budget_category, {ROI} AS roi
    FROM films JOIN ({BUDGET_CATEGORIES}) USING (film_id) WHERE budget_category IS NOT NULL
), boxes AS (
    SELECT budget_category, {quantile_sql("roi", 0.25)} AS roi_q1, median(roi) AS roi_median,
        {quantile_sql("roi", 0.75)} AS roi_q3
    FROM rois GROUP BY ALL
)
SELECT budget_category, count(*) AS movie_count, roi_q1, roi_median, roi_q3,
    min(roi) FILTER (inside) AS whisker_low, max(roi) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count,
    (SELECT quantile_cont(roi, 0.01) FROM rois) AS axis_low,
    (SELECT quantile_cont(roi, 0.99) FROM rois) AS axis_high
FROM (
    SELECT *, roi BETWEEN roi_q1 - 1.5 * (roi_q3 - roi_q1) AND roi_q3 + 1.5 * (roi_q3 - roi_q1)
        AS inside
    FROM rois JOIN boxes USING (budget_category)
)
GROUP BY budget_category, roi_q1, roi_median, roi_q3
"""

FILM_GENRES = f"""
SELECT film_id, (generate_subscripts({GENRE_LIST}, 1) - 1)::INT AS genre_no,
    unnest({GENRE_LIST}) AS genre, year(release_date)::INT AS release_year, worldwide_revenue_usd
FROM films
"""

DISPLAY_TITLES = """
SELECT film_id, title, year(release_date)::INT AS release_year,
    CASE WHEN count(*) OVER (PARTITION BY title) = 1 THEN title
        WHEN count(*) OVER (PARTITION BY title, year(release_date)) = 1
            THEN title || ' (' || release_year || ')'
        ELSE title || ' (' || release_year || ', ' || film_id || ')' END AS display_title
FROM films
"""

FILM_EXPLORER = f"""
SELECT film_id, title, year(release_date)::INT AS release_year, budget_usd, worldwide_revenue_usd,
    profitable, {ROI} AS net_return_multiple, worldwide_revenue_usd > 4e8 AS is_blockbuster,
    predicted IS NOT NULL AS is_scored, predicted AS predicted_revenue_usd,
    predicted - worldwide_revenue_usd AS signed_error_usd
FROM films LEFT JOIN (
    SELECT film_id, min(predicted_revenue_usd) AS predicted FROM forecasts
    WHERE model_version = (SELECT max(model_version) FROM forecasts)
        AND isfinite(predicted_revenue_usd)
    GROUP BY film_id
) USING (film_id)
"""

PEER_COMPARISON = f"""
SELECT film_id, title, release_year, primary_genre, budget_category, worldwide_revenue_usd,
    roi_simple, vote_average, profitable, count(*) OVER peers AS peer_count,
    median(worldwide_revenue_usd) OVER peers AS peer_median_revenue_usd,
    median(roi_simple) OVER peers AS peer_median_roi,
    avg(vote_average) OVER peers AS peer_avg_rating,
    avg(profitable) OVER peers AS peer_profitability_rate,
    50 * (rank() OVER (peers ORDER BY worldwide_revenue_usd) - 1
        + count(*) OVER (peers ORDER BY worldwide_revenue_usd)) / peer_count AS revenue_percentile,
    worldwide_revenue_usd / peer_median_revenue_usd AS revenue_to_peer_median,
    roi_simple - peer_median_roi AS roi_above_peers,
    vote_average - peer_avg_rating AS rating_above_peers
FROM films JOIN ({STATIC_FEATURES}) USING (film_id) JOIN ({BUDGET_CATEGORIES}) USING (film_id)
WINDOW peers AS (PARTITION BY primary_genre, budget_category)
"""

FINANCIAL_INDICATORS = f"""
SELECT coalesce(year::VARCHAR, 'all') AS release_period, count(*) AS movie_count,
    count(budget_usd) AS budgeted_movie_count,
    count(*) FILTER (worldwide_revenue_usd > 4e8) AS blockbuster_count,
    sum(worldwide_revenue_usd) AS total_revenue_usd, sum(budget_usd) AS total_budget_usd,
    {_MEDIAN_REVENUE}, median(budget_usd) AS median_budget_usd, {_ROI_METRICS}
FROM (SELECT *, year(release_date) AS year FROM films) GROUP BY ROLLUP (year)
"""

BUDGET_REVENUE_GRID = f"""
SELECT release_season, 10 ** (x / 8) AS budget_from_usd, 10 ** ((x + 1) / 8) AS budget_to_usd,
    10 ** (y / 8) AS revenue_from_usd, 10 ** ((y + 1) / 8) AS revenue_to_usd,
    count(*) AS movie_count
FROM (
    SELECT {SEASON} AS release_season, floor(8 * log10(budget_usd)) AS x,
        floor(8 * log10(worldwide_revenue_usd)) AS y
    FROM films WHERE budget_usd IS NOT NULL
)
GROUP BY release_season, x, y
"""

HISTORY_COVERAGE = f"""
SELECT release_year, replace(input, '_previous_movie_count', '') AS role, count(*) AS movie_count,
    count(*) FILTER (earlier > 0) AS with_record_count,
    with_record_count / movie_count AS with_record_rate, avg(earlier) AS mean_earlier_films
FROM (
    UNPIVOT (SELECT release_year, COLUMNS('previous_movie_count') FROM ({FEATURE_TABLE}))
    ON COLUMNS('previous_movie_count') INTO NAME input VALUE earlier
)
GROUP BY release_year, input
"""

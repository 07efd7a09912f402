"""DuckDB reference queries that the tests compare with each streaming job's final output."""

from reelcast.evaluation.sql import FORECASTS_WITH_VALID_ERROR
from reelcast.ingest.sql import CLEANED_FILMS, IS_SUPPORTED_SORT_ORDER, MERGED_EXTRACTS
from reelcast.serving.sql import LINEAR_MODEL_SCORES, SCREENED_REQUESTS

FETCH_QUEUE = f"""
SELECT DISTINCT batch_id, sort_by, film_id FROM discover_hits
WHERE film_id IS NOT NULL AND {IS_SUPPORTED_SORT_ORDER}
"""

MERGED_EXTRACTS_SNAPSHOT = (
    f"SELECT * EXCLUDE (budget, cast_count) FROM ({MERGED_EXTRACTS})"
)

FILMS_SNAPSHOT = f"""
SELECT film_id, title, release_date, budget_usd, worldwide_revenue_usd, profitable, genres,
    director_id, cast_ids_top10
FROM ({CLEANED_FILMS})
"""

TRACK_RECORDS_SNAPSHOT = """
WITH links AS (
    SELECT *, 'director' AS entity_type, director_id::VARCHAR AS entity_key FROM films
    UNION ALL SELECT *, 'director_name', director FROM films WHERE director_id IS NULL
    UNION ALL SELECT *, 'franchise', collection_id::VARCHAR FROM films
    UNION ALL SELECT *, 'company', nullif(unnest(string_split(production_company_ids, '; ')), 'nan')
        FROM films
    UNION ALL SELECT *, 'cast', nullif(unnest(string_split(cast_ids_top10, '; ')), 'nan') FROM films
)
SELECT entity_type, entity_key, count(*) AS movie_count, avg(worldwide_revenue_usd) AS avg_revenue,
    max(worldwide_revenue_usd) AS max_revenue, avg(profitable) AS success_rate,
    avg(vote_average) AS avg_rating, max(release_date) AS last_release_date,
    last(worldwide_revenue_usd ORDER BY release_date, film_id) AS last_revenue,
    last(profitable ORDER BY release_date, film_id) AS latest_success
FROM links WHERE entity_key <> '' GROUP BY ALL
"""

FORECAST_MONITOR = f"""
SELECT model_version, release_year, revenue_band, count(*) AS movie_count,
    avg(abs(error)) AS mae_usd, avg(error) AS mean_signed_error_usd,
    avg(covered::INT) AS interval_coverage, 10 * sum(covered::INT) < 9 * count(*) AS below_nominal
FROM {FORECASTS_WITH_VALID_ERROR} WHERE release_year IS NOT NULL AND revenue_band IS NOT NULL GROUP BY ALL
"""

REQUEST_DRIFT = f"""
SELECT request_day, count(*) AS request_count,
    count(*) FILTER (status <> 'accepted') AS rejected_count,
    count(*) FILTER (status = 'accepted' AND budget_usd IS NULL) AS missing_budget_count,
    avg(budget_usd) AS mean_budget_usd,
    count(original_language) FILTER (known IS NULL) AS unseen_language_count
FROM ({SCREENED_REQUESTS})
JOIN (SELECT DISTINCT request_id, received_at::DATE AS request_day FROM score_requests)
    USING (request_id)
LEFT JOIN (SELECT DISTINCT original_language AS known FROM films WHERE year(release_date) <= 2021)
    ON known = original_language
GROUP BY request_day
"""

SCORING_RESPONSES = f"""
SELECT request_id, status, s.* EXCLUDE (request_id, title)
FROM (SELECT request_id, status FROM ({SCREENED_REQUESTS}))
    LEFT JOIN ({LINEAR_MODEL_SCORES}) s USING (request_id)
"""

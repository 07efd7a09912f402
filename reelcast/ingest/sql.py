"""What the ingestion queries return, stated plainly in DuckDB SQL. The tests compare the two."""


def parse_iso_date_sql(text: str) -> str:
    """SQL for the date in a text that is written exactly YYYY-MM-DD."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} >= '0001' THEN try_cast({text} AS DATE) END"""


def finite_or_null_sql(number: str) -> str:
    """SQL for a number that is null unless it is finite."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def positive_or_null_sql(number: str) -> str:
    """SQL for a number that is null unless it is finite and positive."""
    return f"CASE WHEN isfinite({number}) AND {number} > 0 THEN {number} END"


def _non_empty_names_sql(entries: str) -> str:
    return f"[e.name FOR e IN {entries} IF e.name <> '']"


def _ids(entries: str) -> str:
    return f"[e.id FOR e IN {entries} IF e.id <> 0]"


def _join_list_sql(items: str) -> str:
    return f"nullif(array_to_string({items}, '; '), '')"


def _join_field_sql(entries: str, field: str) -> str:
    return _join_list_sql(f"[coalesce(e.{field}, '') FOR e IN {entries}]")


_TOP_CAST = '(r.credits."cast")[1:10]'
_DIRECTORS = "[c FOR c IN r.credits.crew IF c.job = 'Director']"

# The flat form of the nested parts of a record named r.
FLAT_LISTS = f"""
    {_join_field_sql("r.genres", "name")} AS genres,
    {_join_field_sql("r.production_countries", "iso_3166_1")} AS production_countries,
    {_join_field_sql("r.production_companies", "name")} AS production_companies,
    {_join_list_sql(_ids("r.production_companies"))} AS production_company_ids,
    r.belongs_to_collection.id AS collection_id, r.belongs_to_collection.name AS collection_name,
    ({_non_empty_names_sql(_DIRECTORS)})[1] AS director, ({_ids(_DIRECTORS)})[1] AS director_id,
    {_join_list_sql(_ids(_DIRECTORS))} AS director_ids,
    {_join_list_sql(_non_empty_names_sql(_TOP_CAST))} AS cast_top10, {_join_list_sql(_ids(_TOP_CAST))} AS cast_ids_top10
"""

_IS_LATEST = (
    "row_number() OVER (PARTITION BY id ORDER BY source_file DESC, record_no DESC) = 1"
)
_LATEST_RECORDS = f"""
    SELECT *, count(*) OVER (PARTITION BY id) AS source_count
    FROM extract_records WHERE id IS NOT NULL QUALIFY {_IS_LATEST}
"""
IS_SUPPORTED_SORT_ORDER = "sort_by IN ('popularity.desc', 'popularity.asc', 'vote_count.desc', 'vote_count.asc')"

LANDED_EXTRACTS = f"""
SELECT batch_id, sort_by,
    CASE WHEN bool_and({IS_SUPPORTED_SORT_ORDER}) OVER (PARTITION BY batch_id)
        THEN 'landed' ELSE 'refused' END AS status,
    start_year, end_year, pages_per_year,
    (end_year - start_year + 1)::BIGINT * pages_per_year AS page_count, discovered_count,
    CASE WHEN status = 'landed' THEN with_detail ELSE 0 END AS movie_count
FROM (
    SELECT batch_id, sort_by, min(release_year) AS start_year, max(release_year) AS end_year,
        max(page_no) AS pages_per_year, count(DISTINCT film_id) AS discovered_count,
        count(DISTINCT id) AS with_detail
    FROM discover_hits LEFT JOIN (SELECT DISTINCT id FROM extract_records) ON id = film_id
    GROUP BY ALL
)
"""

SORT_ORDER_OVERLAP = """
WITH hits AS (
    SELECT *, count(DISTINCT sort_by) OVER (PARTITION BY release_year, film_id) AS orderings,
        count(DISTINCT film_id) OVER (PARTITION BY release_year) AS year_film_count
    FROM discover_hits WHERE film_id IS NOT NULL
)
SELECT release_year, sort_by, count(*) AS hit_count, count(DISTINCT film_id) AS film_count,
    count(DISTINCT film_id) FILTER (orderings = 1) AS exclusive_count, year_film_count
FROM hits GROUP BY ALL
"""

MERGED_EXTRACTS = f"""
SELECT id AS film_id, source_file, record_no, title, release_date, budget, revenue,
    coalesce(len(credits."cast"), 0)::INT AS cast_count, source_count
FROM ({_LATEST_RECORDS})
"""

MERGED_DEFAULT_SORT_ORDERS = f"""
SELECT id AS film_id, source_file, record_no, sort_by, title, revenue,
    count(*) OVER (PARTITION BY id) AS source_count,
    (count(DISTINCT sort_by) OVER (PARTITION BY id))::INT AS strategy_count
FROM extract_records JOIN extract_files ON file_name = source_file
WHERE id IS NOT NULL AND sort_by IN ('popularity.desc', 'popularity.asc', 'vote_count.desc')
QUALIFY {_IS_LATEST}
"""

REFRESHED_MERGE = f"""
WITH earlier AS (
    SELECT * FROM extract_records JOIN extract_files ON file_name = source_file
    WHERE modified_at <= TIMESTAMP '2025-10-01 00:00:00' QUALIFY {_IS_LATEST}
)
SELECT w.id AS film_id, w.source_file, w.record_no, w.revenue,
    e.source_file AS previous_source_file,
    CASE WHEN e.id IS NULL THEN 'added'
        WHEN e.source_file = w.source_file AND e.record_no = w.record_no THEN 'kept'
        ELSE 'replaced' END AS change_kind
FROM ({_LATEST_RECORDS}) w LEFT JOIN earlier e ON e.id = w.id
"""

DUPLICATES = """
SELECT id AS film_id, count(*) AS source_count,
    string_agg(source_file, '; ' ORDER BY source_file) AS source_files
FROM extract_records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

COVERAGE = f"""
SELECT name AS source_file, count(record_no) AS row_count,
    coalesce(any_value(collected_at_utc), regexp_replace(name, '^movies_|[.]json$', '', 'g'))
        AS collected_at_utc,
    min(year({parse_iso_date_sql("release_date")}))::INT AS start_year_observed,
    max(year({parse_iso_date_sql("release_date")}))::INT AS end_year_observed,
    coalesce(any_value(sort_by), 'unknown_legacy_extract') AS collection_strategy,
    coalesce(any_value(schema_version), 'legacy') AS schema_version,
    (SELECT count(*) FROM extract_records) AS source_record_count,
    (SELECT count(DISTINCT id) FROM extract_records) AS unique_movie_count,
    (SELECT count(*) FROM ({DUPLICATES})) AS duplicate_movie_count
FROM (
    SELECT *, coalesce(source_file, file_name) AS name
    FROM extract_records FULL JOIN extract_files ON file_name = source_file
)
GROUP BY name
"""

CLEANED_FILMS = f"""
SELECT *, year(release_date)::INT AS release_year,
    (worldwide_revenue_usd > budget_usd)::INT AS profitable
FROM (
    SELECT id AS film_id, title, {parse_iso_date_sql("r.release_date")} AS release_date,
        {positive_or_null_sql("runtime")} AS runtime_minutes, original_language,
        {positive_or_null_sql("budget")} AS budget_usd, {positive_or_null_sql("revenue")} AS worldwide_revenue_usd,
        {finite_or_null_sql("popularity")} AS popularity, {finite_or_null_sql("vote_average")} AS vote_average, vote_count,
        {FLAT_LISTS}
    FROM ({_LATEST_RECORDS}) r
)
WHERE release_date IS NOT NULL AND worldwide_revenue_usd IS NOT NULL
"""

CLEANING_AUDIT = f"""
SELECT source_file, outcome, count(*) AS record_count,
    count(*) - count({positive_or_null_sql("budget")}) AS no_budget_count,
    count(*) - count({positive_or_null_sql("runtime")}) AS no_runtime_count
FROM (
    SELECT *, CASE WHEN id IS NULL THEN 'no_id'
        WHEN NOT {_IS_LATEST} THEN 'superseded'
        WHEN {parse_iso_date_sql("release_date")} IS NULL THEN 'bad_date'
        WHEN {positive_or_null_sql("revenue")} IS NULL THEN 'no_revenue' ELSE 'kept' END AS outcome
    FROM extract_records
)
GROUP BY ALL
"""

FILMS_AFTER_UPSERT = f"""
SELECT *, 'kept' AS change_kind FROM films ANTI JOIN extract_records ON id = film_id
UNION ALL BY NAME
SELECT * EXCLUDE (release_year),
    CASE WHEN film_id IN (SELECT film_id FROM films) THEN 'updated' ELSE 'inserted' END
        AS change_kind
FROM ({CLEANED_FILMS})
"""

UPSERTED_FILMS = f"""
SELECT film_id, change_kind, title, release_date, budget_usd, worldwide_revenue_usd, profitable,
    director_id, cast_ids_top10
FROM ({FILMS_AFTER_UPSERT})
"""

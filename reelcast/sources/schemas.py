"""Explicit schemas for streaming sources and schemaless file formats."""

# Nested fields of a raw film record.
RECORD_ARRAY_FIELDS = """
    genres array<struct<id bigint, name string>>,
    production_companies array<struct<id bigint, name string>>,
    production_countries array<struct<iso_3166_1 string, name string>>,
    belongs_to_collection struct<id bigint, name string>,
    credits struct<
        `cast` array<struct<id bigint, name string, `order` int>>,
        crew array<struct<id bigint, name string, job string>>
    >
"""

EXTRACT_RECORDS_SCHEMA = f"""
    id bigint, source_file string, record_no bigint, title string, release_date string,
    runtime double, budget double, revenue double, original_language string, popularity double,
    vote_average double, vote_count bigint, overview string, {RECORD_ARRAY_FIELDS}
"""

EXTRACT_SIDECAR_SCHEMA = """
    collected_at_utc string, start_year int, end_year int, pages_per_year int, sort_by string,
    schema_version string
"""

FILM_TYPES = {
    "film_id": "bigint",
    "title": "string",
    "release_date": "date",
    "runtime_minutes": "double",
    "original_language": "string",
    "budget_usd": "double",
    "worldwide_revenue_usd": "double",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "bigint",
    "genres": "string",
    "production_countries": "string",
    "production_companies": "string",
    "production_company_ids": "string",
    "collection_id": "bigint",
    "collection_name": "string",
    "director": "string",
    "director_id": "bigint",
    "director_ids": "string",
    "cast_top10": "string",
    "cast_ids_top10": "string",
    "profitable": "int",
}
FILM_COLUMNS = tuple(FILM_TYPES)
FILMS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FILM_TYPES.items())

DISCOVER_HITS_SCHEMA = """
    batch_id bigint, sort_by string, release_year int, page_no int, film_id bigint,
    fetched_at timestamp_ntz
"""

SCORE_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp_ntz, payload string"

FORECASTS_SCHEMA = """
    film_id bigint, model_version string, title string, release_year int, genres string,
    budget_usd double, worldwide_revenue_usd double, predicted_revenue_usd double,
    prediction_lower_usd double, prediction_upper_usd double, blockbuster_probability double,
    blockbuster_predicted int
"""

STREAMING_TABLE_SCHEMAS = {
    "discover_hits": DISCOVER_HITS_SCHEMA,
    "extract_records": EXTRACT_RECORDS_SCHEMA,
    "films": FILMS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}

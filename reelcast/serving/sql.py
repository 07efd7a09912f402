"""What the scoring queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from reelcast.features.inputs import (
    CATEGORICAL_FEATURES,
    PRODUCTION_FEATURES,
    input_type,
)
from reelcast.features.sql import model_features_sql
from reelcast.ingest.sql import FLAT_LISTS, positive_or_null_sql, parse_iso_date_sql


def json_number(document: str, key: str) -> str:
    """SQL for a field that holds a number, or text in plain decimal notation."""
    text = f"({document} ->> '{key}')"
    return f"""(CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        THEN try_cast({text} AS DOUBLE) END)"""


_NESTED_FIELDS_SCHEMA = """{
    "genres": [{"name": "VARCHAR"}],
    "production_countries": [{"iso_3166_1": "VARCHAR"}],
    "production_companies": [{"id": "BIGINT", "name": "VARCHAR"}],
    "belongs_to_collection": {"id": "BIGINT", "name": "VARCHAR"},
    "credits": {
        "cast": [{"id": "BIGINT", "name": "VARCHAR"}],
        "crew": [{"id": "BIGINT", "name": "VARCHAR", "job": "VARCHAR"}]
    }
}"""

_SCREENED_CTE = f"""
screened AS MATERIALIZED (
    SELECT *, {parse_iso_date_sql("(doc ->> 'release_date')")} AS release_date,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_type(doc, '$.id'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_id'
            WHEN release_date IS NULL THEN 'bad_date' ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT request_id, try_cast(payload AS JSON) AS doc FROM score_requests)
), accepted AS MATERIALIZED (
    SELECT request_id, (doc ->> 'id')::BIGINT AS film_id, doc ->> 'title' AS title, release_date,
        doc ->> 'original_language' AS original_language,
        {positive_or_null_sql(json_number("doc", "budget"))} AS budget_usd,
        {positive_or_null_sql(json_number("doc", "runtime"))} AS runtime_minutes,
        NULL::DOUBLE AS worldwide_revenue_usd, {FLAT_LISTS}
    FROM (SELECT *, from_json(doc, '{_NESTED_FIELDS_SCHEMA}') AS r FROM screened WHERE status = 'accepted')
)
"""

SCREENED_REQUESTS = f"""
WITH {_SCREENED_CTE}
SELECT request_id, status, film_id, title, accepted.release_date, original_language, budget_usd,
    runtime_minutes
FROM screened LEFT JOIN accepted USING (request_id)
"""

REQUEST_INPUTS = f"""
WITH {_SCREENED_CTE}
SELECT request_id, film_id, {", ".join(f"i.{name}" for name in PRODUCTION_FEATURES)}
FROM ({model_features_sql("accepted", "films", "request_id")}) i JOIN accepted USING (request_id)
"""

ARTIFACT_VERDICTS = f"""
SELECT *, count(*) FILTER (verdict = 'ok') OVER (PARTITION BY run_id) = 3 AS run_usable
FROM (
    SELECT run_id, expected_kind, CASE
        WHEN (kind = expected_kind AND kind IN ('revenue_regression', 'blockbuster_classification',
            'profitability_classification')) IS NOT TRUE THEN 'kind'
        WHEN (artifact_version = 2 AND schema_version = '2.0') IS NOT TRUE THEN 'version'
        WHEN features IS DISTINCT FROM {list(PRODUCTION_FEATURES)} THEN 'features'
        WHEN feature_dtypes IS DISTINCT FROM {list(map(input_type, PRODUCTION_FEATURES))}
            THEN 'dtypes'
        WHEN (fitted_features = features AND isfinite(intercept) AND len(terms) > 0
            AND len(terms) = len([t FOR t IN terms
                IF list_contains(features, t.feature) AND isfinite(t.fill) AND isfinite(t.weight)])
            ) IS NOT TRUE THEN 'model'
        WHEN (CASE WHEN kind = 'revenue_regression'
            THEN target_transform = 'log1p'
                AND isfinite(prediction_cap_usd) AND prediction_cap_usd > 0
                AND isfinite(interval_half_width_usd) AND interval_half_width_usd >= 0
                AND interval_coverage > 0 AND interval_coverage < 1
            ELSE isfinite(calibrator_slope) AND isfinite(calibrator_intercept)
                AND decision_threshold BETWEEN 0 AND 1
                AND (kind <> 'blockbuster_classification' OR blockbuster_threshold_usd = 4e8)
            END) IS NOT TRUE THEN 'task_fields'
        ELSE 'ok' END AS verdict
    FROM model_artifacts
)
"""

_NUMERIC_INPUT_EXPRS = ", ".join(
    "NULL" if n in CATEGORICAL_FEATURES else n for n in PRODUCTION_FEATURES
)
_TEXT_INPUT_EXPRS = ", ".join(f"{name}::VARCHAR" for name in PRODUCTION_FEATURES)

LINEAR_MODEL_SCORES = f"""
WITH models AS (
    SELECT * FROM model_artifacts
    WHERE run_id = (SELECT max(run_id) FROM ({ARTIFACT_VERDICTS}) WHERE run_usable)
), cells AS (
    SELECT request_id, unnest({list(PRODUCTION_FEATURES)}) AS feature,
        unnest([{_NUMERIC_INPUT_EXPRS}]) AS number, unnest([{_TEXT_INPUT_EXPRS}]) AS text
    FROM ({REQUEST_INPUTS})
), outputs AS (
    SELECT *, exp(least(greatest(total + intercept, 0), ln(1 + prediction_cap_usd))) - 1 AS dollars,
        1 / (1 + exp(-calibrator_slope / (1 + exp(-total - intercept)) - calibrator_intercept))
            AS probability
    FROM (
        SELECT request_id, kind, sum(weight * coalesce(
            CASE WHEN category IS NULL THEN number ELSE (text = category)::INT END, fill)) AS total
        FROM cells JOIN (SELECT kind, unnest(terms, recursive := true) FROM models) USING (feature)
        GROUP BY ALL
    ) JOIN models USING (kind)
)
SELECT request_id, film_id, title, r.run_id, r.dollars AS predicted_revenue_usd,
    greatest(r.dollars - r.interval_half_width_usd, 0) AS prediction_lower_usd,
    r.dollars + r.interval_half_width_usd AS prediction_upper_usd,
    b.probability AS blockbuster_probability,
    (b.probability >= b.decision_threshold)::INT AS blockbuster_prediction,
    p.probability AS profitability_probability,
    (p.probability >= p.decision_threshold)::INT AS profitability_prediction
FROM ({SCREENED_REQUESTS}) JOIN outputs r USING (request_id)
    JOIN outputs b USING (request_id) JOIN outputs p USING (request_id)
WHERE r.kind = 'revenue_regression' AND b.kind = 'blockbuster_classification'
    AND p.kind = 'profitability_classification'
"""

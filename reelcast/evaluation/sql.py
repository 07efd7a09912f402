"""What the evaluation queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from reelcast.analysis.sql import GENRE_LIST
from reelcast.evaluation.delivery import NUMERIC_COLUMNS
from reelcast.features.sql import in_bin_sql, quartile_bins_sql
from reelcast.ingest.sql import finite_or_null_sql

# The error measures of rows with the columns actual and predicted.
ERROR_METRICS = """
    avg(abs(predicted - actual)) AS mae_usd, sqrt(avg((predicted - actual) ** 2)) AS rmse_usd,
    CASE WHEN min(actual) < max(actual)
        THEN 1 - avg((predicted - actual) ** 2) / var_pop(actual) END AS r2
"""
_CLASSIFICATION_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_rate,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_rate,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""
_VALID_SCORES = (
    "SELECT * FROM fold_scores WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1"
)

_CAPPED_PREDICTIONS = """
SELECT model_name, train_end, worldwide_revenue_usd AS actual,
    exp(least(greatest(log_prediction, 0), ceiling)) - 1 AS predicted,
    log_prediction < 0 OR log_prediction > ceiling AS clipped
FROM fold_forecasts LEFT JOIN (
    SELECT train_end, ln(1 + 2 * max(worldwide_revenue_usd)) AS ceiling
    FROM (SELECT DISTINCT train_end FROM fold_forecasts)
        JOIN films ON year(release_date) <= train_end
    GROUP BY train_end
) USING (train_end)
WHERE NOT isnan(log_prediction)
"""

FOLD_REGRESSION_METRICS = f"""
SELECT model_name, train_end, (train_end + 1) || '-' || (train_end + 2) AS validation_years,
    count(*) AS row_count, count(*) FILTER (clipped) AS clipped_count, {ERROR_METRICS}
FROM ({_CAPPED_PREDICTIONS}) GROUP BY model_name, train_end
"""

REGRESSION_MODEL_RANKING = f"""
SELECT model_name, count(*)::INT AS fold_count, avg(mae_usd) AS mean_mae_usd,
    stddev_samp(mae_usd) AS std_mae_usd, avg(rmse_usd) AS mean_rmse_usd, avg(r2) AS mean_r2,
    (row_number() OVER (ORDER BY mean_mae_usd, model_name))::INT AS model_rank,
    model_rank = 1 AS is_selected, mean_mae_usd - min(mean_mae_usd) OVER () AS mae_gap_usd
FROM ({FOLD_REGRESSION_METRICS}) GROUP BY model_name
"""

RESIDUAL_INTERVALS = f"""
WITH residuals AS (SELECT *, abs(predicted - actual) AS residual FROM ({_CAPPED_PREDICTIONS}))
SELECT model_name, count(*) AS residual_count, half_width_usd,
    avg((residual <= half_width_usd)::INT) AS coverage,
    avg(predicted + half_width_usd - greatest(0, predicted - half_width_usd)) AS mean_width_usd
FROM residuals JOIN (
    SELECT model_name,
        list_sort(list(residual))[(9 * (count(*) - 1) + 9) // 10 + 1] AS half_width_usd
    FROM residuals GROUP BY model_name
) USING (model_name)
GROUP BY model_name, half_width_usd
"""


def _ranking_metrics_sql(scores: str, group: str) -> str:
    """ROC area as a rank sum and average precision as a mean over positives, per mixed group."""
    return f"""
    SELECT {group}, count(*) AS row_count, sum(actual)::BIGINT AS positive_count,
        (sum(mean_rank * actual) - positive_count * (positive_count + 1) / 2)
            / positive_count / (row_count - positive_count) AS roc_auc,
        avg(precision_here) FILTER (actual = 1) AS pr_auc
    FROM (
        SELECT *, avg(actual) OVER (pool ORDER BY probability DESC) AS precision_here,
            (rank() OVER (pool ORDER BY probability) + count(*) OVER (pool ORDER BY probability))
                / 2 AS mean_rank
        FROM {scores} WINDOW pool AS (PARTITION BY {group})
    )
    GROUP BY {group} HAVING min(actual) < max(actual)
    """


CLASSIFIER_SELECTION = f"""
WITH usable AS ({_VALID_SCORES}), folds AS (
    SELECT *, avg(pr_auc) OVER (PARTITION BY task, model_name) AS mean_pr_auc
    FROM ({_ranking_metrics_sql("usable", "task, model_name, train_end")}) JOIN (
        SELECT task, model_name, train_end, avg((probability - actual) ** 2) AS brier
        FROM usable GROUP BY ALL
    ) USING (task, model_name, train_end)
)
SELECT *, model_name = first_value(model_name)
    OVER (PARTITION BY task ORDER BY round(mean_pr_auc, 9) DESC, model_name) AS is_selected
FROM folds
"""

THRESHOLD_SWEEP = f"""
SELECT task, model_name, step_no::INT AS step_no, threshold,
    count(*) FILTER (probability >= threshold AND actual = 1) AS tp,
    count(*) FILTER (probability >= threshold AND actual = 0) AS fp,
    count(*) FILTER (probability < threshold AND actual = 1) AS fn,
    count(*) FILTER (probability < threshold AND actual = 0) AS tn, {_CLASSIFICATION_METRICS}
FROM (
    SELECT *, step_no::DOUBLE / 200 AS threshold
    FROM (SELECT *, unnest(range(201)) AS step_no FROM ({_VALID_SCORES}))
)
GROUP BY task, model_name, step_no, threshold
"""

THRESHOLD_SELECTION = f"""
SELECT g.*, threshold, precision_rate, recall_rate, f1
FROM (
    SELECT task, model_name,
        CASE WHEN NOT bool_and(actual IN (0, 1) AND coalesce(probability BETWEEN 0 AND 1, false))
            THEN 'invalid_input' WHEN max(actual) = 0 THEN 'no_positives' ELSE 'chosen' END
            AS status,
        count(*) AS row_count
    FROM fold_scores GROUP BY task, model_name
) g LEFT JOIN (
    SELECT * FROM ({THRESHOLD_SWEEP}) WHERE 5 * tp >= 4 * (tp + fn)
    QUALIFY row_number() OVER (
        PARTITION BY task, model_name ORDER BY precision_rate DESC, f1 DESC, threshold) = 1
) best ON best.task = g.task AND best.model_name = g.model_name AND status = 'chosen'
"""

EVALUATED_FORECASTS = f"""
SELECT *, {finite_or_null_sql("worldwide_revenue_usd")} AS actual,
    {finite_or_null_sql("predicted_revenue_usd")} AS predicted, predicted - actual AS error,
    CASE WHEN actual > 4e8 THEN 'Blockbuster (>$400M)'
        WHEN actual > 2.5e8 THEN 'High Grossing ($250M-$400M)'
        WHEN actual > -1 THEN 'Regular (<$250M)' END AS revenue_band,
    coalesce(actual BETWEEN prediction_lower_usd AND prediction_upper_usd
        AND NOT isnan(prediction_upper_usd), false) AS covered
FROM forecasts
"""
FORECASTS_WITH_VALID_ERROR = (
    f"(SELECT * FROM ({EVALUATED_FORECASTS}) WHERE error IS NOT NULL)"
)

ACTUAL_VERSUS_PREDICTED = f"""
SELECT model_version, film_id, title, release_year, actual AS worldwide_revenue_usd,
    predicted AS predicted_revenue_usd, error AS signed_error_usd,
    abs(error) AS absolute_error_usd, revenue_band, covered
FROM ({EVALUATED_FORECASTS})
"""

REVENUE_SCORECARD = f"""
SELECT model_version, count(*) AS movie_count, {ERROR_METRICS},
    avg(abs(baseline - actual)) AS baseline_mae_usd,
    100 * (1 - mae_usd / nullif(baseline_mae_usd, 0)) AS mae_improvement_pct,
    avg(covered::INT) AS interval_coverage,
    avg({finite_or_null_sql("prediction_upper_usd")} - {finite_or_null_sql("prediction_lower_usd")}) AS mean_width_usd
FROM (
    SELECT *, (SELECT median(worldwide_revenue_usd) FROM films WHERE year(release_date) <= 2021)
        AS baseline
    FROM {FORECASTS_WITH_VALID_ERROR}
)
GROUP BY model_version
"""

BLOCKBUSTER_SCORECARD = f"""
WITH decisions AS (
    SELECT model_version, (worldwide_revenue_usd > 4e8)::INT AS actual,
        blockbuster_probability AS probability, blockbuster_predicted AS called
    FROM forecasts
    WHERE isfinite(worldwide_revenue_usd) AND probability BETWEEN 0 AND 1 AND called IN (0, 1)
)
SELECT model_version, tn, fp, fn, tp, accuracy, {_CLASSIFICATION_METRICS}, roc_auc, pr_auc, brier
FROM (
    SELECT model_version,
        count(*) FILTER (actual = 0 AND called = 0) AS tn,
        count(*) FILTER (actual = 0 AND called = 1) AS fp,
        count(*) FILTER (actual = 1 AND called = 0) AS fn,
        count(*) FILTER (actual = 1 AND called = 1) AS tp,
        avg((actual = called)::INT) AS accuracy, avg((probability - actual) ** 2) AS brier
    FROM decisions GROUP BY model_version
) LEFT JOIN ({_ranking_metrics_sql("decisions", "model_version")}) USING (model_version)
"""

ERROR_BY_GENRE = f"""
SELECT model_version, genre, count(DISTINCT film_id) AS movie_count, avg(abs(error)) AS mae_usd,
    avg(error) AS mean_signed_error_usd
FROM (SELECT *, unnest({GENRE_LIST}) AS genre FROM {FORECASTS_WITH_VALID_ERROR}) GROUP BY ALL
"""

ERROR_BY_REVENUE_BAND = f"""
SELECT model_version, revenue_band, count(*) AS movie_count, avg(abs(error)) AS mae_usd,
    median(actual) AS median_actual_revenue_usd, median(predicted) AS median_predicted_revenue_usd,
    avg(covered::INT) AS interval_coverage
FROM {FORECASTS_WITH_VALID_ERROR} WHERE revenue_band IS NOT NULL GROUP BY ALL
"""

ERROR_BY_YEAR = f"""
SELECT model_version, release_year, count(*) AS movie_count, avg(abs(error)) AS mae_usd
FROM {FORECASTS_WITH_VALID_ERROR} WHERE release_year IS NOT NULL GROUP BY ALL
"""

ERROR_BY_BUDGET = f"""
WITH budgeted AS (SELECT * FROM {FORECASTS_WITH_VALID_ERROR} WHERE isfinite(budget_usd))
SELECT model_version, band_index, low AS budget_low_usd, high AS budget_high_usd,
    count(*) AS movie_count, avg(abs(error)) AS mae_usd
FROM budgeted JOIN ({quartile_bins_sql("budgeted", "budget_usd", "model_version")})
    ON grp = model_version AND {in_bin_sql("budget_usd")}
GROUP BY ALL
"""

LARGEST_ERRORS = " UNION ALL ".join(f"""(
    SELECT model_version, '{direction}' AS direction,
        (row_number() OVER (PARTITION BY model_version
            ORDER BY error {order}, film_id NULLS LAST, actual, title NULLS LAST))::INT
            AS error_rank,
        film_id, title, worldwide_revenue_usd, predicted_revenue_usd, error AS signed_error_usd
    FROM {FORECASTS_WITH_VALID_ERROR} QUALIFY error_rank <= 10
    )""" for direction, order in (("over", "DESC"), ("under", "ASC")))


def _mismatch_sql(number: str) -> str:
    return f"""NOT coalesce(isfinite(s.{number}) AND isfinite(p.{number})
        AND abs(s.{number} - p.{number}) <= 0.01 + 1e-9 * abs(p.{number}), false)"""


def _table_checks(label: str, table: str) -> dict[str, str]:
    return {
        f"{label}_keys": f"""
            CASE WHEN count(*) = 0 THEN 1 ELSE count(*) - count(DISTINCT film_id) END
            FROM {table} s WHERE true""",
        f"{label}_titles": f"""
            count(*) FROM {table} s LEFT JOIN films f ON f.film_id = s.film_id
            WHERE (f.film_id IS NULL OR f.title IS DISTINCT FROM s.title)""",
    }


_ALL_FINITE = f"coalesce({' AND '.join(f'isfinite(s.{number})' for number in NUMERIC_COLUMNS)}, false)"
_CHECKS = {
    **_table_checks("forecast", "forecasts"),
    **_table_checks("published", "published_forecasts"),
    "population": """
        count(*) FROM (
            SELECT model_version, film_id FROM (
                SELECT DISTINCT model_version, film_id FROM forecasts
                UNION ALL SELECT DISTINCT model_version, film_id FROM published_forecasts
            ) GROUP BY ALL HAVING count(*) = 1
        ) s WHERE film_id IS NOT NULL""",
    "finite": f"count(*) FROM forecasts s WHERE NOT {_ALL_FINITE}",
    "test_years": """
        count(*) FROM forecasts s WHERE coalesce(release_year, 0) NOT BETWEEN 2022 AND 2024""",
    "interval": f"""
        count(*) FROM forecasts s WHERE {_ALL_FINITE} AND NOT (prediction_lower_usd >= 0
            AND predicted_revenue_usd BETWEEN prediction_lower_usd AND prediction_upper_usd)""",
    "probability": f"""
        count(*) FROM forecasts s WHERE {_ALL_FINITE} AND blockbuster_probability NOT BETWEEN 0 AND 1""",
    "values": f"""
        count(DISTINCT film_id)
        FROM forecasts s JOIN published_forecasts p USING (model_version, film_id)
        WHERE {_ALL_FINITE} AND ({" OR ".join(map(_mismatch_sql, NUMERIC_COLUMNS))})""",
}
_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT model_version, '{name}' AS check_name,
        (SELECT {count} AND s.model_version = v.model_version) AS violations FROM versions v"""
    for name, count in _CHECKS.items()
)

DELIVERY_CHECKS = f"""
WITH versions AS (
    SELECT model_version FROM forecasts UNION SELECT model_version FROM published_forecasts
)
SELECT *, violations = 0 AS passed FROM ({_VIOLATIONS})
"""

_ONE_TO_ONE_MATCHES = """
    counts JOIN forecasts s USING (model_version, film_id)
    JOIN published_forecasts p USING (model_version, film_id)
    WHERE saved_rows = 1 AND published_rows = 1
"""
_NUMERIC_MISMATCHES = " UNION ALL ".join(
    f"""SELECT model_version, film_id, '{number}', 1, 1, {finite_or_null_sql(f"s.{number}")},
        {finite_or_null_sql(f"p.{number}")} FROM {_ONE_TO_ONE_MATCHES} AND {_mismatch_sql(number)}"""
    for number in NUMERIC_COLUMNS
)

RECONCILIATION = f"""
WITH counts AS (
    SELECT model_version, film_id, count(*) FILTER (saved) AS saved_rows,
        count(*) FILTER (NOT saved) AS published_rows
    FROM (
        SELECT model_version, film_id, true AS saved FROM forecasts
        UNION ALL SELECT model_version, film_id, false FROM published_forecasts
    )
    WHERE film_id IS NOT NULL GROUP BY ALL
)
SELECT model_version, film_id,
    CASE WHEN published_rows = 0 THEN 'not_published' WHEN saved_rows = 0 THEN 'not_saved'
        ELSE 'repeated_key' END AS issue,
    saved_rows, published_rows, NULL::DOUBLE AS saved_value, NULL::DOUBLE AS published_value
FROM counts WHERE saved_rows <> 1 OR published_rows <> 1
UNION ALL
SELECT model_version, film_id, 'title', 1, 1, NULL, NULL
FROM {_ONE_TO_ONE_MATCHES} AND s.title IS DISTINCT FROM p.title
UNION ALL {_NUMERIC_MISMATCHES}
"""

_JSON_ERROR_METRICS = """
    (part ->> 'MAE')::DOUBLE AS mae_usd, (part ->> 'RMSE')::DOUBLE AS rmse_usd,
    (part ->> 'R2')::DOUBLE AS r2
"""

RESULTS_TABLE = f"""
WITH documents AS MATERIALIZED (
    SELECT run_id, try_cast(metrics_json AS JSON) AS doc FROM metric_reports
)
SELECT run_id, 'Regression' AS task, part ->> 'model' AS model_name,
    'validation_' || (part ->> 'validation_years') AS split, {_JSON_ERROR_METRICS}
FROM (SELECT run_id, unnest(doc -> '$.regression_cv[*]') AS part FROM documents)
UNION ALL BY NAME
SELECT run_id, 'Regression' AS task, doc ->> 'selected_revenue_model' AS model_name,
    'final_test' AS split, {_JSON_ERROR_METRICS}
FROM (SELECT *, doc -> 'regression_test' AS part FROM documents) WHERE json_type(part) = 'OBJECT'
UNION ALL BY NAME
SELECT run_id, upper(name[1]) || lower(name[2:]) AS task, part ->> 'selected_model' AS model_name,
    'final_test' AS split,
    (part ->> '$.test.accuracy')::DOUBLE * 100 AS accuracy_pct,
    (part ->> '$.test.precision')::DOUBLE * 100 AS precision_pct,
    (part ->> '$.test.recall')::DOUBLE * 100 AS recall_pct,
    (part ->> '$.test.F1')::DOUBLE * 100 AS f1_pct,
    (part ->> '$.test.ROC_AUC')::DOUBLE * 100 AS roc_auc_pct,
    (part ->> '$.test.PR_AUC')::DOUBLE * 100 AS pr_auc_pct,
    (part ->> '$.test.Brier')::DOUBLE AS brier, (part ->> 'threshold')::DOUBLE AS threshold
FROM (
    SELECT run_id, unnest(json_keys(doc, '$.classification')) AS name,
        unnest(doc -> '$.classification.*') AS part
    FROM documents
)
"""

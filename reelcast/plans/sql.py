"""What the dashboard export returns, stated plainly in DuckDB SQL. The tests compare the two."""

from reelcast.evaluation.sql import REVENUE_SCORECARD

DASHBOARD_HEADLINE = f"""
SELECT model_version, (SELECT count(*) FROM films) AS film_count, '2022-2024' AS test_period,
    movie_count AS test_film_count, mae_usd AS test_mae_usd, baseline_mae_usd,
    mae_improvement_pct, interval_coverage, 4e8 AS blockbuster_threshold_usd
FROM ({REVENUE_SCORECARD}) WHERE model_version = (SELECT max(model_version) FROM forecasts)
"""

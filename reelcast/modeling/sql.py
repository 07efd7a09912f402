"""What the split and preparation queries return, in DuckDB SQL. The tests compare the two."""

from reelcast.evaluation.sql import ERROR_METRICS
from reelcast.features.inputs import CATEGORICAL_FEATURES, PRODUCTION_FEATURES
from reelcast.features.sql import STATIC_FEATURES, model_features_sql

_NUMERIC_INPUTS = [
    name for name in PRODUCTION_FEATURES if name not in CATEGORICAL_FEATURES
]
_SPLITS = "(VALUES (2015, 2017), (2017, 2019), (2019, 2021), (2021, 2024)) s(train_end, last_year)"
_SPLIT_ASSIGNMENTS = f"""
    SELECT film_id, train_end, year(release_date) <= train_end AS trains
    FROM films JOIN {_SPLITS} ON year(release_date) <= last_year
"""

FOLD_CENSUS = f"""
SELECT train_end, CASE WHEN trains THEN 'train' ELSE 'validation' END AS side,
    count(film_id) AS film_count,
    count(*) FILTER (worldwide_revenue_usd > 4e8) AS blockbuster_count,
    count(profitable) AS labelled_count, count(*) FILTER (profitable = 1) AS profitable_count,
    bool_and(count(DISTINCT worldwide_revenue_usd > 4e8) = 2) OVER (PARTITION BY train_end)
        AS blockbuster_usable,
    bool_and(count(DISTINCT profitable) = 2) OVER (PARTITION BY train_end) AS profitability_usable
FROM (SELECT train_end, unnest([true, false]) AS trains FROM {_SPLITS})
    LEFT JOIN ({_SPLIT_ASSIGNMENTS}) USING (train_end, trains) LEFT JOIN films USING (film_id)
GROUP BY train_end, trains
"""

MEDIAN_BASELINE = f"""
WITH sides AS (
    SELECT *, worldwide_revenue_usd AS actual FROM ({_SPLIT_ASSIGNMENTS}) JOIN films USING (film_id)
)
SELECT train_end, train_rows, count(*) AS validation_rows, predicted AS baseline_usd,
    {ERROR_METRICS}
FROM sides JOIN (
    SELECT train_end, count(*) AS train_rows, median(actual) AS predicted
    FROM sides WHERE trains GROUP BY train_end
) USING (train_end)
WHERE NOT trains GROUP BY train_end, train_rows, predicted
"""

NUMERIC_SCALING = f"""
WITH cells AS (
    SELECT train_end, trains, unnest({_NUMERIC_INPUTS}) AS feature,
        unnest([{", ".join(_NUMERIC_INPUTS)}]) AS value
    FROM ({model_features_sql()}) JOIN ({_SPLIT_ASSIGNMENTS}) USING (film_id)
), filled AS (
    SELECT *, coalesce(value, fill_value) AS x FROM cells JOIN (
        SELECT train_end, feature, coalesce(median(value), 0) AS fill_value
        FROM cells WHERE trains GROUP BY ALL
    ) USING (train_end, feature)
)
SELECT train_end, feature, count(*) FILTER (trains AND value IS NULL) AS train_nulls, fill_value,
    center, spread, count(*) FILTER (NOT trains AND value IS NULL) AS validation_nulls,
    avg(((x - center) / spread) ** 2) FILTER (NOT trains) AS validation_mean_square
FROM filled JOIN (
    SELECT train_end, feature, avg(x) AS center,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS spread
    FROM filled WHERE trains GROUP BY ALL
) USING (train_end, feature)
GROUP BY train_end, feature, fill_value, center, spread
"""

CATEGORY_ENCODING = f"""
WITH cells AS (
    SELECT train_end, trains, unnest({list(CATEGORICAL_FEATURES)}) AS feature,
        unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS value
    FROM ({STATIC_FEATURES}) JOIN ({_SPLIT_ASSIGNMENTS}) USING (film_id)
), fills AS (
    SELECT train_end, feature, value AS fill FROM cells WHERE trains
    GROUP BY train_end, feature, value
    QUALIFY row_number() OVER (
        PARTITION BY train_end, feature ORDER BY value IS NULL, count(*) DESC, value) = 1
), counts AS (
    SELECT train_end, feature, coalesce(value, fill) AS category,
        count(*) FILTER (trains) AS train_count, count(*) FILTER (NOT trains) AS validation_count,
        coalesce(value, fill) IS NOT DISTINCT FROM fill AS is_fill
    FROM cells JOIN fills USING (train_end, feature) WHERE category IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN train_count > 0 THEN row_number() OVER (
    PARTITION BY train_end, feature, train_count > 0 ORDER BY category) - 1 END::INT AS indicator_no
FROM counts
"""

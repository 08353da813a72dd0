"""DuckDB SQL equivalents of `models`, excluding results that depend on a random forest or hash."""

from listinglake.queries.common_sql import RUN_TIME, fill_unknown
from listinglake.queries.listings_sql import best_rows, features

_TRAINABLE = fill_unknown(
    "(FROM gold_features WHERE price > 0 AND area > 0)", "city", "district"
)

TRAINING_STATS = """
SELECT count(*) AS total_records, count(DISTINCT city) AS unique_cities,
       avg(price) AS avg_price, stddev_samp(price) AS std_price,
       avg(area) AS avg_area, stddev_samp(area) AS std_area,
       avg(price_per_sqm) AS avg_price_per_sqm,
       count(*) FILTER (price_category = 'Budget') AS budget_count,
       count(*) FILTER (price_category = 'Standard') AS standard_count,
       count(*) FILTER (price_category = 'Premium') AS premium_count,
       count(*) FILTER (price_category = 'Luxury') AS luxury_count
FROM gold_features WHERE price IS NOT NULL AND area IS NOT NULL
"""

TRAINING_MATRIX = f"""
SELECT id,
       coalesce(COLUMNS('^(area|bedrooms|bathrooms|rooms_total|latitude|longitude)$'), 0)::DOUBLE,
       (dense_rank() OVER (ORDER BY city) - 1)::INTEGER AS city_encoded,
       (dense_rank() OVER (ORDER BY district) - 1)::INTEGER AS district_encoded, price
FROM {_TRAINABLE}
"""

INPUT_DRIFT = f"""
WITH readings AS (
    UNPIVOT (
        SELECT processed_at IS NOT NULL AS is_old,
               coalesce(COLUMNS('^(area|.*rooms.*|.*itude|price)$'), 0)::DOUBLE
        FROM (FROM gold_features UNION ALL BY NAME
              FROM {features()} ANTI JOIN gold_features USING (id))
        WHERE price > 0 AND area > 0
    ) ON COLUMNS(* EXCLUDE is_old) INTO NAME input_name VALUE value
), inputs AS (
    SELECT input_name, count(*) FILTER (is_old) AS training_rows,
           count(*) FILTER (NOT is_old) AS recent_rows, avg(value) FILTER (is_old) AS training_mean,
           avg(value) FILTER (NOT is_old) AS recent_mean,
           list(value ORDER BY value) FILTER (is_old) AS sorted
    FROM readings GROUP BY input_name HAVING training_rows > 0
), bins AS (
    SELECT input_name, len([edge FOR edge IN edges IF edge < value]) AS bin,
           greatest(count(*) FILTER (is_old) / max(training_rows), 0.0001) AS old_share,
           greatest(count(*) FILTER (NOT is_old) / max(recent_rows), 0.0001) AS new_share
    FROM readings JOIN (
        SELECT * EXCLUDE sorted,
               [sorted[1 + n * (training_rows - 1) // 10] FOR n IN range(1, 10)] AS edges
        FROM inputs
    ) USING (input_name) GROUP BY ALL
)
SELECT * EXCLUDE sorted,
       (SELECT sum((new_share - old_share) * ln(new_share / old_share)) FROM bins b
        WHERE b.input_name = inputs.input_name AND recent_rows > 0) AS stability_index
FROM inputs
"""

REGISTERED_VERSIONS = f"""
WITH measured AS (
    SELECT model_version, count(*) AS test_samples,
           avg(abs(predicted_price - actual_price)) AS test_mae,
           sqrt(avg((predicted_price - actual_price) ** 2)) AS test_rmse,
           1 - test_rmse ** 2 / nullif(var_pop(actual_price), 0) AS test_r2
    FROM price_predictions GROUP BY model_version
)
SELECT model_version, coalesce(model_name, 'House Price Predictor') AS model_name,
       coalesce(model_type, 'RandomForestRegressor') AS model_type,
       test_samples IS NOT NULL OR is_active AS is_active,
       coalesce(training_date, {RUN_TIME}) AS training_date,
       coalesce(created_at, {RUN_TIME}) AS created_at,
       if(test_samples IS NULL, updated_at, {RUN_TIME}) AS updated_at,
       test_samples, test_mae, test_rmse, test_r2
FROM model_registry FULL JOIN measured USING (model_version)
"""

PREDICTIONS_WITH_BASELINE = f"""
WITH predicted AS (
    SELECT id, price AS actual_price,
           round(coalesce(area * sum(price) OVER peers / sum(area) OVER peers,
                          area * sum(price) OVER rest / sum(area) OVER rest)) AS predicted_price
    FROM {_TRAINABLE}
    WINDOW peers AS (PARTITION BY city, district
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
           rest AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT id, 'baseline' AS model_version, 'DistrictRate' AS model_type, predicted_price,
       actual_price, predicted_price - actual_price AS prediction_error,
       100 * prediction_error / actual_price AS prediction_error_pct, {RUN_TIME} AS predicted_at
FROM predicted WHERE predicted_price IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (features_used) FROM price_predictions WHERE model_version <> 'baseline'
"""

ACCURACY_BY_CITY = """
SELECT model_version, coalesce(city, 'Unknown') AS city, count(*) AS prediction_count,
       avg(miss) AS mae, sqrt(avg(miss ** 2)) AS rmse,
       sum(predicted_price) / sum(actual_price) AS bias_ratio,
       median(100 * miss / actual_price) AS median_abs_pct_error
FROM (SELECT *, abs(predicted_price - actual_price) AS miss FROM price_predictions)
LEFT JOIN gold_features USING (id) WHERE actual_price > 0 GROUP BY ALL
"""

VERSION_COMPARISON = """
WITH misses AS (SELECT *, abs(predicted_price - actual_price) AS miss FROM price_predictions)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_listings,
       avg(a.miss) AS mae_a, avg(b.miss) AS mae_b, count(*) FILTER (a.miss < b.miss) AS wins_a,
       count(*) FILTER (a.miss > b.miss) AS wins_b, count(*) FILTER (a.miss = b.miss) AS ties
FROM misses a JOIN misses b ON a.id = b.id AND a.model_version < b.model_version GROUP BY ALL
"""

BARGAINS = """
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY price / predicted_price, id)::INTEGER
           AS sort_position,
       id, district, price, predicted_price, price / predicted_price AS price_ratio
FROM gold_features JOIN price_predictions USING (id)
WHERE model_version = 'v1.0.0' AND city IS NOT NULL AND price > 0 AND predicted_price > price
  AND id NOT IN (SELECT property_id FROM anomaly_alerts WHERE NOT is_resolved)
QUALIFY sort_position <= 10
"""

TRAINABLE_LISTINGS = (
    f"SELECT id, price, count(*) OVER () >= 100 AS can_train FROM {_TRAINABLE}"
)

LISTINGS_TO_VALUE = (
    "SELECT id, city, district, area, price FROM silver_listings WHERE area > 0"
)

OTHER_VERSIONS_IMPORTANCE = (
    "SELECT * FROM feature_importance WHERE model_version <> 'v1.0.0'"
)

BACKTEST_MONTHS = f"""
WITH listings AS (FROM {best_rows()} WHERE area > 0)
SELECT strftime(posted_date, '%Y-%m') AS year_month, count(*) AS listing_count,
       avg(price) AS avg_price,
       avg(abs(price - (SELECT avg(price) FROM listings WHERE posted_date < '2025-07-01')))
           AS baseline_mae
FROM listings WHERE posted_date >= '2025-07-01' GROUP BY year_month
"""

"""DuckDB reference SQL for the queries in `alerts`."""

from listinglake.queries.common_sql import RUN_TIME, fill_unknown


def unpivot_measures(listings: str) -> str:
    return f"""(
        SELECT *, upper(measure) || '_OUTLIER' AS anomaly_type
        FROM (UNPIVOT (FROM {listings}) ON price, price_per_sqm INTO NAME measure VALUE value)
        WHERE city IS NOT NULL
    )"""


def baselines(features: str = "gold_features") -> str:
    return f"""(
        SELECT city, measure, count(*) AS listing_count, avg(value) AS mean_value,
               if(count(DISTINCT value) = 1, 0, stddev_samp(value)) AS std_value
        FROM {unpivot_measures(features)} GROUP BY ALL HAVING count(*) >= 5
    )"""


def scored(listings: str, features: str = "gold_features") -> str:
    return f"""(
        SELECT *, id AS property_id, mean_value AS expected_value, value AS actual_value,
               abs(value - mean_value) / std_value AS anomaly_score,
               if(anomaly_score > 4, 'HIGH', 'MEDIUM') AS severity
        FROM {unpivot_measures(listings)} JOIN {baselines(features)} USING (city, measure)
        WHERE std_value > 0
    )"""


def new_alerts(features: str = "gold_features") -> str:
    return f"""(
        WITH listings AS MATERIALIZED (FROM {features})
        SELECT property_id, anomaly_type, anomaly_score, expected_value, actual_value,
               printf('%s deviates %.1f std deviations from city average',
                      if(measure = 'price', 'Price', 'Price per sqm'), round(anomaly_score, 1))
                   AS description,
               severity, {RUN_TIME} AS detected_at, false AS is_resolved
        FROM {scored("listings", "listings")}
        ANTI JOIN anomaly_alerts USING (property_id, anomaly_type) WHERE anomaly_score > 3
    )"""


CITY_BASELINES = f"""
SELECT *, mean_value - 3 * std_value AS lower_limit, mean_value + 3 * std_value AS upper_limit
FROM {baselines()}
"""

_CLIPPING_PASSES = "".join(f""",
pass_{n} AS (
    SELECT city, value, coalesce(removed_in, if(
        abs(value - avg(value) FILTER (removed_in IS NULL) OVER (PARTITION BY city))
        / nullif(stddev_samp(value) FILTER (removed_in IS NULL) OVER (PARTITION BY city), 0) > 3,
        {n}, NULL)) AS removed_in
    FROM pass_{n - 1}
)""" for n in range(1, 11))

CLIPPED_BASELINES = f"""
WITH pass_0 AS (
    SELECT city, price_per_sqm AS value, NULL::INTEGER AS removed_in
    FROM gold_features WHERE city IS NOT NULL AND price_per_sqm IS NOT NULL
){_CLIPPING_PASSES}
SELECT city, count(*) AS total_count, count(kept) AS kept_count,
       coalesce(max(removed_in), 0) AS rounds, avg(kept) AS mean_value,
       if(count(DISTINCT kept) = 1, 0, stddev_samp(kept)) AS std_value, max(kept) AS max_kept
FROM (SELECT *, if(removed_in IS NULL, value, NULL) AS kept FROM pass_10)
GROUP BY city HAVING count(*) >= 5
"""

UNREPORTED_OUTLIERS = f"SELECT * EXCLUDE (detected_at, is_resolved) FROM {new_alerts()}"

NEW_PRICE_ALERTS = f"SELECT * FROM {new_alerts()} WHERE anomaly_type = 'PRICE_OUTLIER'"

NEW_PRICE_PER_SQM_ALERTS = f"""
SELECT * FROM {new_alerts()} WHERE anomaly_type = 'PRICE_PER_SQM_OUTLIER'
"""

RECHECKED_ALERTS = f"""
SELECT alert_id, property_id, anomaly_type, s.anomaly_score AS current_score,
       if(NOT a.is_resolved AND current_score <= 3, true, a.is_resolved) AS is_resolved,
       if(NOT a.is_resolved AND current_score <= 3, {RUN_TIME}, a.resolved_at) AS resolved_at
FROM anomaly_alerts a LEFT JOIN {scored("gold_features")} s USING (property_id, anomaly_type)
"""

OPEN_ALERT_SUMMARY = """
SELECT *, row_number() OVER (ORDER BY anomaly_type, severity)::INTEGER AS sort_position
FROM (SELECT anomaly_type, severity, count(*) AS alert_count, avg(anomaly_score) AS avg_score
      FROM anomaly_alerts WHERE NOT is_resolved GROUP BY ALL)
"""

RANKED_OPEN_ALERTS = """
SELECT * EXCLUDE (is_resolved, resolved_at),
       rank() OVER (ORDER BY severity DESC, detected_at DESC) AS sort_position
FROM anomaly_alerts WHERE NOT is_resolved
"""

ALERT_RATES = f"""
WITH unresolved AS (FROM anomaly_alerts WHERE NOT is_resolved)
SELECT city, district, count(*) AS listing_count,
       count(*) FILTER (id IN (SELECT property_id FROM unresolved)) AS flagged_listings,
       count(*) FILTER (id IN (SELECT property_id FROM unresolved WHERE severity = 'HIGH'))
           AS high_listings,
       count(*) FILTER (id IN (
           SELECT property_id FROM unresolved WHERE anomaly_type = 'PRICE_OUTLIER' INTERSECT
           SELECT property_id FROM unresolved WHERE anomaly_type = 'PRICE_PER_SQM_OUTLIER'
       )) AS both_type_listings,
       flagged_listings / listing_count AS flagged_share
FROM {fill_unknown("gold_features", "city", "district")} GROUP BY city, district
"""

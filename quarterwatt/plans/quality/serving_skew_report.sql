WITH served AS (
    UNPIVOT {streamed_minute_inputs} ON COLUMNS('^(forecast|dam)_') INTO NAME feature VALUE served_value
), stored AS (
    UNPIVOT {minute_feature_refresh} ON COLUMNS('^(forecast|dam)_') INTO NAME feature VALUE stored_value
), pairs AS (
    SELECT zone_id, feature, served_value - stored_value AS difference
    FROM served LEFT JOIN stored USING (zone_id, datetime_utc, feature)
)
SELECT zone_id, feature, count(*) AS served_rows, count(difference) AS pair_count,
    count(*) FILTER (abs(difference) > 0.005) AS differing_pairs,
    avg(difference) AS bias, avg(abs(difference)) AS mean_abs_diff, max(abs(difference)) AS max_abs_diff
FROM pairs
GROUP BY zone_id, feature

SELECT table_name, zone_id,
    CASE table_name WHEN 'imbalance_forecast' THEN 8 ELSE 7 END AS column_count,
    count(*) AS row_count,
    count(DISTINCT datetime_utc) AS stamp_count,
    min(datetime_utc) AS first_stamp,
    max(datetime_utc) AS last_stamp
FROM {price_loads}
WHERE table_name <> 'dam_latest'
GROUP BY table_name, zone_id

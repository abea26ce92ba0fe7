SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, datetime_utc) AS bucket_start,
    count(*) AS row_count, count(price) AS price_count, avg(price) AS forecast_price
FROM {price_loads}
WHERE table_name = 'imbalance_forecast' AND datetime_utc IS NOT NULL
GROUP BY ALL

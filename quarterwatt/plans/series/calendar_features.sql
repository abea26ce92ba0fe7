SELECT row_id, zone_id, datetime_utc,
    date_trunc('minute', datetime_utc) AS minute_start,
    time_bucket(INTERVAL 15 MINUTE, datetime_utc) AS bucket_start,
    bucket_start + INTERVAL 15 MINUTE AS next_start,
    bucket_start + INTERVAL 30 MINUTE AS next_end,
    hour(datetime_utc)::INTEGER AS hour,
    minute(datetime_utc)::INTEGER AS minute,
    (isodow(datetime_utc) - 1)::INTEGER AS dayofweek,
    month(datetime_utc)::INTEGER AS month,
    quarter(datetime_utc)::INTEGER AS quarter,
    (isodow(datetime_utc) > 5)::INTEGER AS is_weekend
FROM imbalance_forecast

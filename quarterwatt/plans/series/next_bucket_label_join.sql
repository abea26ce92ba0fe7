SELECT f.zone_id, f.datetime_utc, f.price AS forecast_price, f.target_timestamp, a.price AS target_actual_price
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, datetime_utc) + INTERVAL 15 MINUTE AS target_timestamp
    FROM {current_forecasts}
) AS f
LEFT JOIN {current_actuals} AS a ON a.zone_id = f.zone_id AND a.datetime_utc = f.target_timestamp

WITH known AS (
    SELECT *, avg(price_eur_mwh) OVER (PARTITION BY zone_id ORDER BY datetime_utc ROWS 14 PRECEDING) AS level
    FROM {filled_series_features} JOIN {current_forecasts} USING (zone_id, datetime_utc)
)
SELECT request_id, r.zone_id, cutoff, target_time, price AS current_price, level AS forecast_price,
    hour(target_time)::INTEGER AS hour,
    minute(target_time)::INTEGER AS minute,
    (isodow(target_time) - 1)::INTEGER AS day_of_week,
    month(target_time)::INTEGER AS month,
    rolling_mean_15, rolling_std_15, lag_1, lag_2, lag_3
FROM {timed_requests} AS r
ASOF JOIN known ON known.zone_id = r.zone_id AND known.datetime_utc <= r.cutoff

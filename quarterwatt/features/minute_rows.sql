-- Every row of the series `forecasts` with its features and label, given the series `actuals` and `dam`.
SELECT f.zone_id, f.datetime_utc, f.price AS forecast_price,
    time_bucket(INTERVAL 15 MINUTE, f.datetime_utc) + INTERVAL 15 MINUTE AS target_timestamp,
    a.price AS target_actual_price,
    d.price AS dam_price,
    hour(f.datetime_utc)::INTEGER AS hour,
    minute(f.datetime_utc)::INTEGER AS minute,
    (isodow(f.datetime_utc) - 1)::INTEGER AS dayofweek,
    month(f.datetime_utc)::INTEGER AS month,
    quarter(f.datetime_utc)::INTEGER AS quarter,
    (isodow(f.datetime_utc) > 5)::INTEGER AS is_weekend,
    lag(f.price, 1) OVER series AS forecast_price_lag_1min,
    lag(f.price, 15) OVER series AS forecast_price_lag_15min,
    CASE WHEN count(f.price) OVER five = 5 THEN avg(f.price) OVER five END AS forecast_rolling_mean_5min,
    CASE WHEN count(f.price) OVER fifteen = 15 THEN stddev_samp(f.price) OVER fifteen END AS forecast_rolling_std_15min,
    f.price - d.price AS forecast_vs_dam
FROM forecasts AS f
ASOF LEFT JOIN dam AS d ON d.zone_id = f.zone_id AND d.datetime_utc <= f.datetime_utc
LEFT JOIN actuals AS a
    ON a.zone_id = f.zone_id AND a.datetime_utc = time_bucket(INTERVAL 15 MINUTE, f.datetime_utc) + INTERVAL 15 MINUTE
WINDOW series AS (PARTITION BY f.zone_id ORDER BY f.datetime_utc),
    five AS (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    fifteen AS (series ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)

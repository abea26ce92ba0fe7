WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc) - 1 AS position,
        count(*) OVER (PARTITION BY zone_id) AS zone_rows
    FROM {minute_feature_table}
)
SELECT zone_id, datetime_utc, target_actual_price AS label,
    [
        forecast_price, dam_price, dayofweek, month, quarter, is_weekend, forecast_price_lag_1min,
        forecast_price_lag_15min, forecast_rolling_mean_5min, forecast_rolling_std_15min, forecast_vs_dam
    ] AS features,
    CASE
        WHEN position < floor(zone_rows * 0.7::DOUBLE) THEN 'train'
        WHEN position < floor(zone_rows * 0.85::DOUBLE) THEN 'validation'
        ELSE 'test'
    END AS split
FROM numbered

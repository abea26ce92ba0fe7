WITH filled AS (
    SELECT zone_id, datetime_utc, actual_price,
        last_value(dam_price IGNORE NULLS) OVER series AS dam_price,
        last_value(forecast_price IGNORE NULLS) OVER series AS forecast_price
    FROM {outer_align}
    WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc)
), lagged AS (
    SELECT *,
        hour(datetime_utc)::INTEGER AS hour,
        (isodow(datetime_utc) - 1)::INTEGER AS weekday,
        month(datetime_utc)::INTEGER AS month,
        (isodow(datetime_utc) > 5)::INTEGER AS is_weekend,
        lag(actual_price, 1) OVER series AS actual_price_lag1,
        lag(actual_price, 2) OVER series AS actual_price_lag2,
        lag(actual_price, 3) OVER series AS actual_price_lag3,
        lag(actual_price, 4) OVER series AS actual_price_lag4,
        lag(dam_price, 1) OVER series AS dam_price_lag1,
        lag(dam_price, 2) OVER series AS dam_price_lag2,
        lag(dam_price, 3) OVER series AS dam_price_lag3,
        lag(dam_price, 4) OVER series AS dam_price_lag4,
        lag(forecast_price, 1) OVER series AS forecast_price_lag1,
        lag(forecast_price, 2) OVER series AS forecast_price_lag2,
        lag(forecast_price, 3) OVER series AS forecast_price_lag3,
        lag(forecast_price, 4) OVER series AS forecast_price_lag4
    FROM filled
    WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc)
)
SELECT * FROM lagged WHERE COLUMNS(*) IS NOT NULL

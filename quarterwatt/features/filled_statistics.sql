-- The filled features of the series `prices`.
WITH unfilled AS (
    SELECT *,
        avg(price) OVER recent AS rolling_mean_15,
        stddev_samp(price) OVER recent AS rolling_std_15,
        lag(price, 1) OVER series AS lag_1,
        lag(price, 2) OVER series AS lag_2,
        lag(price, 3) OVER series AS lag_3
    FROM prices
    WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc), recent AS (series ROWS 14 PRECEDING)
)
SELECT zone_id, datetime_utc,
    coalesce(last_value(price IGNORE NULLS) OVER series, 0) AS price_eur_mwh,
    hour(datetime_utc)::INTEGER AS hour,
    minute(datetime_utc)::INTEGER AS minute,
    (isodow(datetime_utc) - 1)::INTEGER AS day_of_week,
    month(datetime_utc)::INTEGER AS month,
    coalesce(last_value(rolling_mean_15 IGNORE NULLS) OVER series, 0) AS rolling_mean_15,
    coalesce(last_value(rolling_std_15 IGNORE NULLS) OVER series, 0) AS rolling_std_15,
    coalesce(last_value(lag_1 IGNORE NULLS) OVER series, 0) AS lag_1,
    coalesce(last_value(lag_2 IGNORE NULLS) OVER series, 0) AS lag_2,
    coalesce(last_value(lag_3 IGNORE NULLS) OVER series, 0) AS lag_3
FROM unfilled
WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc)

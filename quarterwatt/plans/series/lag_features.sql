SELECT zone_id, datetime_utc, price AS price_eur_mwh,
    lag(price, 1) OVER series AS lag_1,
    lag(price, 2) OVER series AS lag_2,
    lag(price, 3) OVER series AS lag_3,
    lag(price, 4) OVER series AS lag_4,
    lag(price, 15) OVER series AS lag_15
FROM {current_forecasts}
WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc)

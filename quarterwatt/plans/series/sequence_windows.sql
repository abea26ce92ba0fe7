SELECT zone_id, datetime_utc,
    min(datetime_utc) OVER earlier AS window_start, list(price) OVER earlier AS inputs, price AS label
FROM {current_forecasts}
WHERE price IS NOT NULL
WINDOW earlier AS (PARTITION BY zone_id ORDER BY datetime_utc ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 60

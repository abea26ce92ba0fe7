SELECT zone_id, datetime_utc, price AS price_eur_mwh,
    CASE WHEN count(price) OVER five = 5 THEN avg(price) OVER five END AS mean_5,
    CASE WHEN count(price) OVER fifteen = 15 THEN stddev_samp(price) OVER fifteen END AS std_15
FROM {current_forecasts}
WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc),
    five AS (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    fifteen AS (series ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)

SELECT datetime_utc, row_number() OVER series - 1 AS position, price,
    lag(price, 1) OVER series AS lag_1,
    lag(price, 15) OVER series AS lag_15,
    CASE WHEN count(price) OVER five = 5 THEN avg(price) OVER five END AS mean_5,
    CASE WHEN count(price) OVER fifteen = 15 THEN stddev_samp(price) OVER fifteen END AS std_15,
    last_value(price IGNORE NULLS) OVER series AS price_filled
FROM (SELECT datetime_utc, max(price) AS price FROM {current_forecasts} GROUP BY datetime_utc)
WINDOW series AS (ORDER BY datetime_utc),
    five AS (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    fifteen AS (series ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)

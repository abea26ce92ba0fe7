SELECT zone_id, count(*)::INTEGER AS row_count, count(price)::INTEGER AS price_count,
    min(datetime_utc) AS first_stamp, max(datetime_utc) AS last_stamp, avg(price) AS mean_price
FROM (
    SELECT * FROM {current_forecasts} QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc DESC) <= 15
)
GROUP BY zone_id

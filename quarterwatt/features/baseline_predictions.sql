SELECT * FROM (
    SELECT r.*, f.price AS current_price, d.price AS predicted_price
    FROM {timed_requests} AS r
    ASOF LEFT JOIN {current_forecasts} AS f ON f.zone_id = r.zone_id AND f.datetime_utc <= r.cutoff
    ASOF LEFT JOIN {current_dam} AS d ON d.zone_id = r.zone_id AND d.datetime_utc <= r.target_time
)
WHERE current_price + predicted_price IS NOT NULL

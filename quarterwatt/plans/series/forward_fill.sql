SELECT zone_id, datetime_utc, price AS price_eur_mwh,
    last_value(price IGNORE NULLS) OVER series AS price_filled,
    max(datetime_utc) FILTER (price IS NOT NULL) OVER series AS filled_from,
    coalesce(price_filled, 0) AS price_or_zero
FROM {current_forecasts}
WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc)

SELECT zone_id, datetime_utc,
    row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc DESC)::INTEGER AS recency,
    price AS price_eur_mwh
FROM {current_actuals}
QUALIFY recency <= 48

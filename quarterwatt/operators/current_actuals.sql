SELECT zone_id, datetime_utc, CASE WHEN isfinite(price_eur_mwh) THEN price_eur_mwh END AS price
FROM imbalance_actual
WHERE datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, datetime_utc ORDER BY row_id DESC) = 1

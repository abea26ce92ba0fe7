SELECT table_name, zone_id, datetime_utc, row_id, price AS price_eur_mwh
FROM {price_loads}
WHERE table_name <> 'dam_latest' AND datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, zone_id ORDER BY datetime_utc DESC, row_id DESC) = 1

SELECT zone_id, dataset, datetime_utc, price_eur_mwh, poll_id
FROM {json_records_extract}
WHERE datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, dataset, datetime_utc ORDER BY poll_id, position) = 1

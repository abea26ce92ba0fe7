WITH latest AS (
    SELECT * RENAME (position AS place) FROM {json_records_extract}
    WHERE dataset IN ('forecast', 'actual_live')
    QUALIFY poll_id = max(poll_id) OVER (PARTITION BY zone_id, dataset)
)
SELECT zone_id, dataset,
    (row_number() OVER (PARTITION BY poll_id ORDER BY datetime_utc DESC, place) - 1)::INTEGER AS position,
    poll_id,
    datetime_utc,
    datetime_utc::DATE AS date_utc,
    hour(datetime_utc)::INTEGER AS hour_utc,
    minute(datetime_utc)::INTEGER AS minute_utc,
    second(datetime_utc)::INTEGER AS second_utc,
    price_eur_mwh
FROM latest
WHERE datetime_utc IS NOT NULL
QUALIFY position < 10

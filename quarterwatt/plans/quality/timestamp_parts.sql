SELECT DISTINCT row_id, zone_id, datetime_utc,
    datetime_utc::DATE AS date_utc,
    hour(datetime_utc)::INTEGER AS hour_utc,
    minute(datetime_utc)::INTEGER AS minute_utc,
    second(datetime_utc)::INTEGER AS second_utc,
    CASE WHEN isfinite(raw.price_eur_mwh) THEN raw.price_eur_mwh END AS price_eur_mwh,
    raw.date_utc IS DISTINCT FROM datetime_utc::DATE
        OR raw.hour_utc IS DISTINCT FROM hour(datetime_utc)
        OR raw.minute_utc IS DISTINCT FROM minute(datetime_utc)
        OR raw.second_utc IS DISTINCT FROM second(datetime_utc) AS repaired
FROM imbalance_forecast AS raw
WHERE datetime_utc IS NOT NULL

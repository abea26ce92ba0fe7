SELECT zone_id, datetime_utc, price AS price_eur_mwh, position,
    CASE
        WHEN position < floor(zone_rows * 0.7::DOUBLE) THEN 'train'
        WHEN position < floor(zone_rows * 0.85::DOUBLE) THEN 'validation'
        ELSE 'test'
    END AS split,
    CASE WHEN position < floor(zone_rows * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS holdout
FROM {numbered_forecasts}

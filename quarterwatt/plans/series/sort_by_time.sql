SELECT row_id, zone_id, datetime_utc, price AS price_eur_mwh,
    row_number() OVER (ORDER BY datetime_utc, row_id) - 1 AS position,
    row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc, row_id) - 1 AS zone_position,
    row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc DESC, row_id DESC) - 1 AS zone_position_desc
FROM (SELECT DISTINCT * FROM {price_loads} WHERE table_name = 'imbalance_forecast' AND datetime_utc IS NOT NULL)

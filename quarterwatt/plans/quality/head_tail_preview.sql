WITH numbered AS {numbered_forecasts}
SELECT zone_id, 'head' AS section, datetime_utc, position, price AS price_eur_mwh FROM numbered WHERE position < 10
UNION ALL
SELECT zone_id, 'tail', datetime_utc, position, price FROM numbered WHERE position >= zone_rows - 5

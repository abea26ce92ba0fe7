WITH delivered AS MATERIALIZED {csv_history_load},
forecasts AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM delivered WHERE dataset = 'forecast'),
actuals AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM delivered WHERE dataset = 'actual'),
dam AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM delivered WHERE dataset = 'dam')
SELECT * FROM {minute_rows} WHERE COLUMNS(*) IS NOT NULL

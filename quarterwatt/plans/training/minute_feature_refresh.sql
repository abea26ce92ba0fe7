WITH merged AS MATERIALIZED {feed_history_upsert},
forecasts AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM merged WHERE dataset = 'forecast'),
actuals AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM merged WHERE dataset = 'actual'),
dam AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM {dam_latest_merge})
SELECT * FROM {minute_rows} WHERE COLUMNS(*) IS NOT NULL

-- The rows that the streaming forecast scores.
WITH forecasts AS (
    SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM {stream_feed_ingest} WHERE dataset = 'forecast'
),
actuals AS {current_actuals},
dam AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM {dam_latest_merge})
SELECT * FROM {minute_rows} WHERE COLUMNS(* EXCLUDE (target_actual_price)) IS NOT NULL

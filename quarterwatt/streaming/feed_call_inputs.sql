-- What each call to the forecast feed gives the model. Every call stands in for a zone of its own.
WITH calls AS (SELECT DISTINCT poll_id, zone_id, polled_at FROM feed_polls WHERE dataset = 'forecast'),
records AS (SELECT * FROM {json_records_extract} WHERE dataset = 'forecast' AND position < 20),
forecasts AS (
    SELECT poll_id AS zone_id, datetime_utc, first(price_eur_mwh ORDER BY position) AS price
    FROM records WHERE datetime_utc IS NOT NULL GROUP BY ALL
),
actuals AS (SELECT * FROM forecasts WHERE false),
dam AS (
    SELECT poll_id AS zone_id, datetime_utc,
        first(CASE WHEN isfinite(price_eur_mwh) THEN price_eur_mwh END ORDER BY row_id DESC) AS price
    FROM calls JOIN dam_latest USING (zone_id) WHERE datetime_utc IS NOT NULL GROUP BY ALL
),
newest AS (
    SELECT zone_id AS poll_id, * EXCLUDE (zone_id, target_actual_price) FROM {minute_rows}
    QUALIFY datetime_utc = max(datetime_utc) OVER (PARTITION BY zone_id)
)
SELECT *,
    CASE
        WHEN poll_id NOT IN (SELECT poll_id FROM records) THEN 'failed'
        WHEN poll_id IN (SELECT poll_id FROM newest WHERE COLUMNS(*) IS NOT NULL) THEN 'predicted'
        ELSE 'incomplete'
    END AS status
FROM calls LEFT JOIN newest USING (poll_id)

WITH neighbours AS (
    SELECT table_name, zone_id,
        lag(datetime_utc) OVER (PARTITION BY table_name, zone_id ORDER BY datetime_utc) AS gap_start,
        datetime_utc AS gap_end,
        CASE table_name WHEN 'imbalance_forecast' THEN 60000000 ELSE 900000000 END AS cadence
    FROM {price_loads}
    WHERE table_name <> 'dam_latest' AND datetime_utc IS NOT NULL
)
SELECT * EXCLUDE (cadence), (epoch_us(gap_end) - epoch_us(gap_start)) // cadence - 1 AS missing_steps
FROM neighbours
WHERE missing_steps > 0

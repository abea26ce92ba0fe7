SELECT *,
    row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc) - 1 AS position,
    count(*) OVER (PARTITION BY zone_id) AS zone_rows
FROM {current_forecasts}

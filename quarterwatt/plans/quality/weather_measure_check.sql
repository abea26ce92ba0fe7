WITH readings AS (
    SELECT *, list_position([
        'temperature_2m', 'wind_speed_10m', 'shortwave_radiation', 'cloud_cover',
        'precipitation', 'relative_humidity_2m', 'surface_pressure'
    ], measure) AS place
    FROM {current_weather} UNPIVOT INCLUDE NULLS (reading FOR measure IN (COLUMNS(* EXCLUDE (zone_id, datetime_utc))))
), copies AS (
    SELECT zone_id, later.measure, earlier.measure AS original, earlier.place
    FROM readings AS later JOIN readings AS earlier USING (zone_id, datetime_utc)
    WHERE earlier.place < later.place AND later.reading IS NOT NULL
    GROUP BY ALL
    HAVING bool_and(later.reading IS NOT DISTINCT FROM earlier.reading) AND count(DISTINCT later.reading) > 1
)
SELECT zone_id, measure, count(reading) AS value_count, min(reading) = max(reading) AS is_constant, copy_of
FROM readings
LEFT JOIN (SELECT zone_id, measure, arg_min(original, place) AS copy_of FROM copies GROUP BY ALL)
    USING (zone_id, measure)
GROUP BY zone_id, measure, copy_of

SELECT file_id, line_no::INTEGER AS line_no, zone_id,
    stamps[list_position(header, 'date')] AS datetime_utc,
    numbers[list_position(header, 'temperature_2m')] AS temperature_2m,
    numbers[list_position(header, 'wind_speed_10m')] AS wind_speed_10m,
    numbers[list_position(header, 'shortwave_radiation')] AS shortwave_radiation,
    numbers[list_position(header, 'cloud_cover')] AS cloud_cover,
    numbers[list_position(header, 'precipitation')] AS precipitation,
    numbers[list_position(header, 'relative_humidity_2m')] AS relative_humidity_2m,
    numbers[list_position(header, 'surface_pressure')] AS surface_pressure
FROM {delivered_lines}
WHERE dataset = 'weather' AND datetime_utc IS NOT NULL

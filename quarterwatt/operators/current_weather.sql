SELECT zone_id, datetime_utc,
    CASE WHEN isfinite(temperature_2m) THEN temperature_2m END AS temperature_2m,
    CASE WHEN isfinite(wind_speed_10m) THEN wind_speed_10m END AS wind_speed_10m,
    CASE WHEN isfinite(shortwave_radiation) THEN shortwave_radiation END AS shortwave_radiation,
    CASE WHEN isfinite(cloud_cover) THEN cloud_cover END AS cloud_cover,
    CASE WHEN isfinite(precipitation) THEN precipitation END AS precipitation,
    CASE WHEN isfinite(relative_humidity_2m) THEN relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN isfinite(surface_pressure) THEN surface_pressure END AS surface_pressure
FROM weather_forecast
WHERE datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, datetime_utc ORDER BY row_id DESC) = 1

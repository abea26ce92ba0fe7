SELECT zone_id, datetime_utc,
    (temperature_2m - min(temperature_2m) OVER whole)
        / coalesce(nullif(max(temperature_2m) OVER whole - min(temperature_2m) OVER whole, 0), 1)
        AS temperature_2m,
    (wind_speed_10m - min(wind_speed_10m) OVER whole)
        / coalesce(nullif(max(wind_speed_10m) OVER whole - min(wind_speed_10m) OVER whole, 0), 1)
        AS wind_speed_10m,
    (shortwave_radiation - min(shortwave_radiation) OVER whole)
        / coalesce(nullif(max(shortwave_radiation) OVER whole - min(shortwave_radiation) OVER whole, 0), 1)
        AS shortwave_radiation,
    (cloud_cover - min(cloud_cover) OVER whole)
        / coalesce(nullif(max(cloud_cover) OVER whole - min(cloud_cover) OVER whole, 0), 1)
        AS cloud_cover,
    (precipitation - min(precipitation) OVER whole)
        / coalesce(nullif(max(precipitation) OVER whole - min(precipitation) OVER whole, 0), 1)
        AS precipitation,
    (relative_humidity_2m - min(relative_humidity_2m) OVER whole)
        / coalesce(nullif(max(relative_humidity_2m) OVER whole - min(relative_humidity_2m) OVER whole, 0), 1)
        AS relative_humidity_2m,
    (surface_pressure - min(surface_pressure) OVER whole)
        / coalesce(nullif(max(surface_pressure) OVER whole - min(surface_pressure) OVER whole, 0), 1)
        AS surface_pressure
FROM {current_weather}
WINDOW whole AS (PARTITION BY zone_id)

SELECT a.zone_id, a.datetime_utc, a.price AS actual_price,
    w.datetime_utc AS weather_time, w.* EXCLUDE (zone_id, datetime_utc)
FROM {current_actuals} AS a
LEFT JOIN {current_weather} AS w
    ON w.zone_id = a.zone_id AND w.datetime_utc BETWEEN a.datetime_utc - INTERVAL 60 MINUTE AND a.datetime_utc
QUALIFY row_number() OVER (PARTITION BY a.zone_id, a.datetime_utc ORDER BY w.datetime_utc DESC) = 1

WITH errors AS (
    SELECT a.zone_id,
        f.price - a.price AS last_forecast,
        d.price - a.price AS day_ahead,
        lag(a.price) OVER (PARTITION BY a.zone_id ORDER BY a.datetime_utc) - a.price AS last_actual
    FROM {current_actuals} AS a
    ASOF LEFT JOIN {current_forecasts} AS f ON f.zone_id = a.zone_id AND f.datetime_utc < a.datetime_utc
    ASOF LEFT JOIN {current_dam} AS d ON d.zone_id = a.zone_id AND d.datetime_utc <= a.datetime_utc
), complete AS (
    SELECT * FROM errors WHERE COLUMNS(*) IS NOT NULL
)
SELECT zone_id, baseline, count(*) AS row_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (UNPIVOT complete ON last_forecast, day_ahead, last_actual INTO NAME baseline VALUE error)
GROUP BY zone_id, baseline

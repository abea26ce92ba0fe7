SELECT hour(target_timestamp)::INTEGER AS target_hour, (15 - minute(datetime_utc) % 15)::INTEGER AS lead_minutes,
    count(*) AS pair_count, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM {published_errors}
GROUP BY ALL

SELECT zone_id, target_timestamp::DATE AS target_date,
    count(*) AS pair_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM {published_errors}
GROUP BY ALL
